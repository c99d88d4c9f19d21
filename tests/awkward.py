"""Generate a small edge-case dataset.

All data is synthetic, including the corrupted files and request bodies. It is deliberately skewed: a third
of the vectors are identical, and one file, one ID and one label are heavily overrepresented.
"""

import gzip
import json
import struct
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from semblance.model.network import SHAPES
from tests.brute_force import predict_png_pixel

START = datetime(2025, 3, 8)
_VECTOR_TYPE = pa.list_(pa.float32())
_COLUMN_TYPES = {
    "embedding": _VECTOR_TYPE,
    "query_vector": _VECTOR_TYPE,
    "weights": _VECTOR_TYPE,
    "shape": pa.list_(pa.int32()),
    "filter_label": pa.int32(),
    "num_results": pa.int32(),
}
_INVALID_VECTORS = [
    [],
    [0.5] * 255,
    [0.5] * 257,
    *([0.5] * 255 + [invalid] for invalid in (None, np.nan, np.inf, -np.inf)),
]


def make_idx_file(
    records: np.ndarray, count: int | None = None, members: int = 1
) -> bytes:
    """Build a gzipped IDX file from a 3-D array of images or a 1-D array of labels."""
    header = [
        2051 if records.ndim == 3 else 2049,
        len(records) if count is None else count,
        *records.shape[1:],
    ]
    data = struct.pack(f">{len(header)}I", *header) + records.astype(np.uint8).tobytes()
    return b"".join(
        gzip.compress(part.tobytes())
        for part in np.array_split(np.frombuffer(data, np.uint8), members)
    )


def make_png_file(
    pixels: np.ndarray,
    filters=(0, 1, 2, 3, 4),
    depth_and_kind=(8, 0, 0, 0, 0),
    comment=b"",
    chunks=1,
) -> bytes:
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    padded = np.pad(pixels, ((1, 0), (1, 0))).tolist()
    scanlines = bytearray()
    for r, c in np.ndindex(pixels.shape):
        filter_type = filters[r % len(filters)]
        predicted = predict_png_pixel(
            filter_type % 5, padded[r + 1][c], padded[r][c + 1], padded[r][c]
        )
        scanlines += bytes(
            [filter_type] * (c == 0) + [(padded[r + 1][c + 1] - predicted) % 256]
        )
    idat_parts = np.array_split(
        np.frombuffer(zlib.compress(scanlines), np.uint8), chunks
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR", struct.pack(">II5B", *pixels.shape[::-1], *depth_and_kind)
            ),
            encode_chunk(b"tEXt", b"Comment\0" + comment) if comment else b"",
            *(encode_chunk(b"IDAT", part.tobytes()) for part in idat_parts),
            encode_chunk(b"IEND", b""),
        ]
    )


def make_class_images(rng: np.random.Generator, labels) -> np.ndarray:
    """Generate noisy images with a bright horizontal bar whose position encodes the label."""
    images = rng.integers(0, 90, (len(labels), 28, 28))
    for image, label in zip(images, labels):
        image[2 * (label % 10) : 2 * (label % 10) + 3] += 165
    return images


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    rng = np.random.default_rng(seed)
    tables = (
        _make_image_tables(rng)
        | _make_delivery_tables(rng)
        | _vectors(rng)
        | _make_request_tables(rng)
        | _make_model_tables(rng)
    )
    for name, (columns, rows) in tables.items():
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        values = dict(zip(columns.split(), zip(*shuffled)))
        arrays = {
            column: pa.array(values[column], _COLUMN_TYPES.get(column))
            for column in sorted(values)
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_image_tables(rng: np.random.Generator) -> dict:
    def make_pixel_table(ids: list[int], labels: list[int]) -> tuple:
        images = make_class_images(rng, labels)
        images[0], images[1], images[3::7] = 0, 255, images[2]
        columns = " ".join(["image_id label", *(f"pixel_{i}" for i in range(784))])
        return columns, [
            (*key, *image.ravel().tolist()) for *key, image in zip(ids, labels, images)
        ]

    pixels = rng.integers(0, 256, (28, 28))
    valid_png = make_png_file(pixels)
    invalid_pngs = [
        b"",
        valid_png[:-1],
        valid_png[:-12],
        valid_png[:60] + b"?" + valid_png[61:],
        b"<html>404</html>",
        make_png_file(pixels[:27]),
    ]
    invalid_pngs += [
        make_png_file(pixels, depth_and_kind=header)
        for header in [(8, 2, 0, 0, 0), (8, 0, 0, 0, 1)]
    ]
    invalid_pngs += [make_png_file(pixels, filters=[5])]
    files = {
        f"images/train/{i}.png": make_png_file(
            rng.integers(0, 256, (28, 28)), rng.permutation(5)
        )
        for i in range(12, 50)
    }
    files |= {
        f"images/train/{i}.png": content for i, content in enumerate(invalid_pngs)
    }
    files |= {
        "images/test/0.png": make_png_file(pixels, comment=b"x" * 5000, chunks=3),
        "images/test/1.png": b"",
    }
    names = [
        "007.png",
        "7.PNG",
        "7.png\n",
        "7xpng",
        "-3.png",
        "_7.png",
        ".7.png.crc",
        "a:b*[1].png",
        "1" * 19 + ".png",
    ]
    names += ["9" * 18 + ".png", "٧.png", "../7.png", "%", "deep/er/7.png"]
    files |= dict.fromkeys(
        [
            *(f"images/test/{name}" for name in names),
            "/images/test/2.png",
            "images/val/1.png",
        ],
        valid_png,
    )
    return {
        "train_pixels": make_pixel_table(
            [*range(79), 2**40], [2] * 45 + [3, 1, 7, 0] * 8 + [9, 255, 255]
        ),
        "test_pixels": make_pixel_table(list(range(14)), [2, 3, 1, 7] * 3 + [4, 255]),
        "png_files": (
            "path modified_at content",
            [(path, START, content) for path, content in files.items()],
        ),
    }


def _make_delivery_tables(rng: np.random.Generator) -> dict:
    labels = rng.choice([2, 3, 1, 200], 300)
    images = make_class_images(rng, labels)
    files = {
        "big images.gz": make_idx_file(images, members=3),
        "_big-labels": make_idx_file(labels),
        "a/images.gz": make_idx_file(images[:-5:-1]),
        "a/labels.gz": make_idx_file(labels[:-5:-1]),
        "none/images.gz": make_idx_file(images[:0]),
        "none/labels.gz": make_idx_file(labels[:0]),
        "small.gz": make_idx_file(images[:4, :3, :2]),
        "cut.gz": make_idx_file(images[:4])[:-3],
        "trailing.gz": make_idx_file(images[:4]) + b"junk",
        "short.gz": make_idx_file(images[:3], count=4),
        "long.gz": make_idx_file(labels[:5], count=4),
        "huge.gz": make_idx_file(labels[:4], count=2**32 - 1),
        "magic.gz": gzip.compress(struct.pack(">II", 2050, 0)),
        "empty.gz": b"",
        "page.gz": b"<html>503</html>",
    }
    entries = [
        ("big images.gz", "_big-labels", "train", 0, 290),
        ("none/images.gz", "none/labels.gz", "test", 0, 0),
    ]
    entries += [
        (
            "a/images.gz",
            "a/labels.gz",
            ("train", "test")[i % 2],
            280 + i % 23,
            i % 7 - 1,
        )
        for i in range(150)
    ]
    entries += [
        (path, "a/labels.gz", "train", 5, 2) for path in [*files, "A/images.gz"]
    ]
    entries += [
        ("a/images.gz", path, "test", 2**40, 2)
        for path in [*files, "gone", "a", "", "x" * 300, "a\0"]
    ]
    return {
        "idx_files": (
            "path modified_at content",
            [(path, START, content) for path, content in files.items()],
        ),
        "idx_manifest": (
            "entry_id image_file label_file split first_id row_count",
            [(3 * i, *entry) for i, entry in enumerate(entries)],
        ),
    }


def _vectors(rng: np.random.Generator) -> dict:
    def sample_vector() -> list[float]:
        """Sample a vector with few distinct values in few dimensions to produce exact distance ties."""
        return [1.0, *(rng.integers(-2, 3, 4) / 4).tolist(), *[0.0] * 251]

    duplicate_vector = sample_vector()
    boundary_vectors = [
        [0.0] * 256,
        [-0.0] * 256,
        [2.0**100] + [0.0] * 255,
        [2.0**-100] + [0.0] * 255,
    ]
    stored = {
        i: duplicate_vector if i % 3 == 0 else sample_vector()
        for i in [*range(5, 90), -3, 2**40, 2**62]
    }
    stored |= dict(
        zip(
            range(50, 70),
            [*_INVALID_VECTORS, *boundary_vectors, [2 * x for x in duplicate_vector]],
        )
    )
    staged = [
        (i, sample_vector() if i % 4 == 0 else vector)
        for i, vector in stored.items()
        if i % 11
    ]
    staged += [
        (None, duplicate_vector),
        (None, None),
        (7, None),
        (9, sample_vector()),
        (13, _INVALID_VECTORS[4]),
        (99, [None, np.nan]),
    ]
    staged += [(100, duplicate_vector)] * 30 + [
        (101, boundary_vectors[0]),
        (101, boundary_vectors[1]),
        (57, boundary_vectors[1]),
    ]

    changes = []
    change_sequences = [
        ["delete"],
        ["insert"],
        ["delete", "insert"],
        ["update_preimage", "update_postimage"],
        ["update_preimage"],
    ]
    for version in range(1, 60):
        image_id = 42 if version % 3 == 0 else int(rng.integers(0, 100))
        for change_type in change_sequences[rng.integers(5)]:
            vector = (
                _INVALID_VECTORS[version % 7] if version % 8 == 0 else sample_vector()
            )
            committed_at = START + timedelta(
                hours=2 * version + (40 if version % 9 == 0 else 0)
            )
            changes += [(image_id, vector, change_type, 7 * version, committed_at)] * (
                1 + version % 2
            )

    searches = [
        (
            search_id,
            [
                sample_vector(),
                duplicate_vector,
                boundary_vectors[0],
                sample_vector(),
                [None, *_INVALID_VECTORS][search_id % 8],
            ][search_id % 5],
            [None, None, None, 42, 51, 85, 1234][rng.integers(7)],
            [None, None, 2, 9, 255, 77, -(2**31)][rng.integers(7)],
            [None, ["embedding"], ["Embedding", None], [None, "embedding"], []][
                rng.integers(5)
            ],
            [None, 1, 7, 40, 2**31 - 1, 0, -1][rng.integers(7)],
            START,
        )
        for search_id in range(120)
    ]
    embedding_rows = [(i, rng.integers(0, 2, 3).tolist()) for i in range(35, 50)]
    embedding_rows += [
        (1, None),
        (2, []),
        (3, [1, 0]),
        (4, [1, None, 0]),
        (5, [1, np.nan, 0]),
    ]
    return {
        "image_embeddings": ("image_id embedding", list(stored.items())),
        "staged_embeddings": ("image_id embedding", staged),
        "embedding_changes": (
            "image_id embedding change_type commit_version committed_at",
            changes,
        ),
        "search_requests": (
            "search_id query_vector filter_image_id filter_label result_columns num_results received_at",
            searches,
        ),
        "embeddings": ("vec_id embedding", embedding_rows),
    }


def _make_request_tables(rng: np.random.Generator) -> dict:
    def make_body(*records, **json_options) -> str:
        return json.dumps({"dataframe_records": records}, **json_options)

    bodies = [
        make_body(
            *({"image_id": int(i)} for i in rng.integers(-5, 100, rng.integers(4)))
        )
        for _ in range(150)
    ]
    bodies += [make_body({"image_id": 42})] * 80 + [
        None,
        "",
        "[]",
        '{"dataframe_records": {}}',
        make_body({"image_id": 8})[:-1],
    ]
    bodies += [
        make_body({"image_id": value}, {"image_id": 8}, indent=1)
        for value in ("9", 9.0, None, True, [9], 2**63, 2**62)
    ]
    bodies += [
        make_body(
            7,
            None,
            [{"image_id": 9}],
            {"Image_Id": 9},
            {"note": 'Zoë "\\', "image_id": 10},
        ),
        make_body() + " x",
    ]
    request_log = []
    for request_id, body in enumerate(bodies):
        received_at = START + timedelta(hours=int(rng.integers(-24, 144)))
        row = (
            request_id,
            received_at,
            received_at + timedelta(days=request_id % 3),
            [None, 1001, request_id % 9][request_id % 3],
            body,
        )
        request_log += [row] * (40 if request_id == 150 else 1 + (request_id % 10 == 0))
    return {
        "recommend_requests": (
            "request_id received_at logged_at caller_id body",
            request_log,
        )
    }


def _make_model_tables(rng: np.random.Generator) -> dict:
    model_versions = [
        ("shop.vision.lookalike", "9", "b"),
        ("shop.vision.lookalike", "10", None),
    ]
    model_versions += [
        ("Shop.vision.lookalike", "77", "c"),
        ("shop.vision.lookalike ", "999999999", "d"),
    ]
    tensors = [
        (
            version,
            layer,
            shape,
            rng.normal(
                0,
                1 / np.sqrt(np.prod(shape[:-1])) if shape[:-1] else 0.02,
                np.prod(shape),
            ),
        )
        for version in ("9", "10")
        for layer, shape in SHAPES.items()
    ]
    return {
        "model_versions": (
            "model_name version run_id created_at",
            [(*entry, START) for entry in model_versions],
        ),
        "model_weights": ("version layer shape weights", tensors),
    }
