"""Brute-force reference implementations that share no code with the library."""

import gzip
import json
import math
import re
import struct
import zlib
from collections import defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

TRAINED_CLASSES = (2, 3, 1, 7, 9, 6, 8)


def is_valid_vector(vector) -> bool:
    return (
        vector is not None
        and len(vector) == 256
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def nearest(
    queries: dict, corpus: dict, k: int, cosine=False, others_only=False, zero_below=0.0
) -> dict:
    """Return the ``k`` nearest neighbors of each query as (distance, ID) pairs."""
    ids = np.array(list(corpus), np.int64)
    matrix = np.array(list(corpus.values()), np.float64)
    neighbors = {query_id: [] for query_id in queries}
    for query_id, vector in queries.items() if corpus else ():
        vector = np.asarray(vector, np.float64)
        if cosine:
            norm_products = np.linalg.norm(matrix, axis=1) * np.linalg.norm(vector)
            distances = 1 - (matrix * vector).sum(axis=1) / np.where(
                norm_products > 0, norm_products, 1
            )
        else:
            distances = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
        distances[distances < zero_below] = 0
        order = np.lexsort((ids, distances))[: k + 1]
        neighbors[query_id] = [
            (float(distances[i]), int(ids[i]))
            for i in order
            if not (others_only and ids[i] == query_id)
        ][:k]
    return neighbors


def to_ranked_rows(neighbors: dict) -> list[tuple]:
    """Flatten neighbors into (query ID, rank, neighbor ID, distance) rows."""
    return [
        (query_id, rank, id_, d)
        for query_id, entries in neighbors.items()
        for rank, (d, id_) in enumerate(entries, 1)
    ]


def to_id_lists(neighbors: dict) -> dict:
    return {
        query_id: [id_ for _, id_ in entries] for query_id, entries in neighbors.items()
    }


def embed(weights: dict, images: list) -> np.ndarray:
    """Run the network's forward pass on full images in double precision."""
    x = np.array(images, np.float64).reshape(-1, 28, 28, 1) / 255
    for layer in ("conv1", "conv2", "conv3"):
        kernel, out_size = weights[f"{layer}_kernel"].astype(np.float64), x.shape[1] - 2
        y = sum(
            x[:, i : i + out_size, j : j + out_size] @ kernel[i, j]
            for i in range(3)
            for j in range(3)
        )
        y = np.maximum(y + weights[f"{layer}_bias"], 0)
        pooled_size = out_size // 2
        x = (
            y[:, : 2 * pooled_size, : 2 * pooled_size]
            .reshape(len(y), pooled_size, 2, pooled_size, 2, y.shape[-1])
            .max(axis=(2, 4))
        )
    z = (x @ weights["dense_kernel"] + weights["dense_bias"])[:, 0, 0]
    return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-300)


def embed_all(weights: dict, images: dict) -> dict:
    return dict(zip(images, embed(weights, list(images.values()))))


def mine_pairs(vectors: np.ndarray, labels: list) -> list[tuple[list, list]]:
    """Return the indices of each anchor's hard positives and hard negatives."""
    pairs = []
    for anchor, similarity in enumerate((vectors @ vectors.T).tolist()):
        same_class = [
            i
            for i, label in enumerate(labels)
            if label == labels[anchor] and i != anchor
        ]
        other_class = [i for i, label in enumerate(labels) if label != labels[anchor]]
        max_negative_sim = max((similarity[i] for i in other_class), default=-math.inf)
        min_positive_sim = min((similarity[i] for i in same_class), default=math.inf)
        positives = [i for i in same_class if similarity[i] < max_negative_sim + 0.1]
        pairs.append(
            (
                positives,
                [i for i in other_class if similarity[i] > min_positive_sim - 0.1],
            )
        )
    return pairs


def batch_loss(vectors: np.ndarray, labels: list, pairs: list | None = None) -> float:
    total = 0.0
    for similarity, (positives, negatives) in zip(
        vectors @ vectors.T, pairs or mine_pairs(vectors, labels)
    ):
        total += math.log(1 + np.exp(-2 * (similarity[positives] - 0.5)).sum()) / 2
        total += math.log(1 + np.exp(50 * (similarity[negatives] - 0.5)).sum()) / 50
    return total / len(labels)


def consecutive_batches(labels: dict, classes) -> list[list[int]]:
    batches = defaultdict(list)
    for class_label in classes:
        for position, image_id in enumerate(
            sorted(key for key, label in labels.items() if label == class_label)
        ):
            batches[position // 20].append(image_id)
    return list(batches.values())


def mean_loss(vectors: dict, labels: dict, classes=range(10)) -> float:
    batches = consecutive_batches(labels, classes)
    losses = [
        batch_loss(np.array([vectors[i] for i in ids]), [labels[i] for i in ids])
        for ids in batches
    ]
    return float(np.mean(losses))


def separation(
    vectors: dict, labels: dict, classes=TRAINED_CLASSES
) -> tuple[float, float]:
    """Return nearest-centroid accuracy and the gap between mean intra-class and inter-class cosine similarity."""
    ids = [key for key in vectors if labels[key] in classes]
    matrix = np.array([vectors[key] for key in ids])
    y_true = np.array([labels[key] for key in ids])
    unique_labels = np.unique(y_true)
    centroids = np.array(
        [matrix[y_true == label].mean(axis=0) for label in unique_labels]
    )
    y_pred = unique_labels[
        (matrix @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(axis=1)
    ]
    cosines = matrix @ matrix.T
    same_class = y_true[:, None] == y_true
    return (y_pred == y_true).mean(), cosines[
        same_class & ~np.eye(len(ids), dtype=bool)
    ].mean() - cosines[~same_class].mean()


def nearest_centroid_accuracy(cells: list[int], vectors: list) -> float:
    matrix, (unique_cells, assignments) = np.array(vectors), np.unique(
        cells, return_inverse=True
    )
    distances = np.array(
        [
            np.linalg.norm(matrix - matrix[assignments == i].mean(axis=0), axis=1)
            for i in range(len(unique_cells))
        ]
    )
    return (
        distances[assignments, np.arange(len(assignments))] <= distances.min(axis=0)
    ).mean()


def predict_png_pixel(filter_type: int, left: int, up: int, upper_left: int) -> int:
    """Return the pixel value predicted by a PNG scanline filter."""
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def decode_png_pixels(content: bytes | None, width: int = 28) -> list[int] | None:
    try:
        assert content[:8] == b"\x89PNG\r\n\x1a\n"
        chunks, remaining = defaultdict(bytes), content[8:]
        while b"IEND" not in chunks:
            (size,) = struct.unpack_from(">I", remaining)
            assert struct.unpack_from(">I", remaining, 8 + size)[0] == zlib.crc32(
                remaining[4 : 8 + size]
            )
            chunks[remaining[4:8]] += remaining[8 : 8 + size]
            remaining = remaining[12 + size :]
        scanlines = zlib.decompress(chunks[b"IDAT"])
        assert struct.unpack(">IIBBBBB", chunks[b"IHDR"]) == (width, 28, 8, 0, 0, 0, 0)
        assert len(scanlines) == 28 * (width + 1)
        padded = [[0] * (width + 1) for _ in range(29)]
        for r in range(28):
            filter_type, *filtered_bytes = scanlines[
                r * (width + 1) : (r + 1) * (width + 1)
            ]
            for c, value in enumerate(filtered_bytes):
                padded[r + 1][c + 1] = (
                    value
                    + predict_png_pixel(
                        filter_type, padded[r + 1][c], padded[r][c + 1], padded[r][c]
                    )
                ) % 256
        return [value for row in padded[1:] for value in row[1:]]
    except (AssertionError, IndexError, TypeError, struct.error, zlib.error):
        return None


def parse_image_key(path: str) -> tuple[str, int] | None:
    match = re.fullmatch(r"images/(train|test)/(0|[1-9][0-9]{0,17})\.png", path)
    return match and (match[1], int(match[2]))


def decode_idx_records(content: bytes) -> tuple[tuple, list[list[int]]] | None:
    """Decode a gzipped IDX file into (record shape, records), or None if invalid. The shape is empty for labels."""
    try:
        data = gzip.decompress(content)
        magic, count = struct.unpack_from(">II", data)
        shape = struct.unpack_from({2051: ">II", 2049: ""}[magic], data, 8)
    except (OSError, EOFError, KeyError, struct.error, zlib.error):
        return None
    body = data[8 + 4 * len(shape) :]
    size = math.prod(shape)
    return (
        (shape, [list(body[i * size : (i + 1) * size]) for i in range(count)])
        if len(body) == count * size
        else None
    )


def parse_record_ids(body: str | None) -> list[int | None] | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    records = parsed.get("dataframe_records") if isinstance(parsed, dict) else None
    if not isinstance(records, list):
        return None
    values = [
        record.get("image_id") if isinstance(record, dict) else None
        for record in records
    ]
    return [
        value if type(value) is int and -(2**63) <= value < 2**63 else None
        for value in values
    ]


class Catalogue:
    """A dataset loaded into plain Python objects for computing expected results."""

    def __init__(self, folder: str):
        self.folder = folder

    @cache
    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cache
    def labels(self, split: str) -> dict:
        return {row["image_id"]: row["label"] for row in self.table(f"{split}_pixels")}

    @cache
    def pictures(self, split: str) -> dict:
        return {
            row["image_id"]: [row[f"pixel_{i}"] for i in range(784)]
            for row in self.table(f"{split}_pixels")
        }

    @cache
    def files(self, table_name: str) -> dict:
        return {row["path"]: row["content"] for row in self.table(table_name)}

    @cached_property
    def decoded_files(self) -> dict:
        """Decoded pixels of each PNG with a valid path, keyed by (split, ID). Unreadable files map to None."""
        files = self.files("png_files")
        return {
            parse_image_key(path): decode_png_pixels(files[path])
            for path in files
            if parse_image_key(path)
        }

    @cached_property
    def models(self) -> dict:
        models = defaultdict(dict)
        for row in self.table("model_weights"):
            models[int(row["version"])][row["layer"]] = np.reshape(
                row["weights"], row["shape"]
            )
        return dict(sorted(models.items()))

    @property
    def latest_model(self) -> dict:
        return self.models[max(self.models)]

    @cache
    def embedded(self, split: str, version: int | None = None) -> dict:
        return embed_all(
            self.models[version] if version else self.latest_model, self.pictures(split)
        )

    def embedded_files(self, split: str) -> dict:
        valid_images = {
            key[1]: pixels
            for key, pixels in self.decoded_files.items()
            if key[0] == split and pixels
        }
        return embed_all(self.latest_model, valid_images)

    @cached_property
    def corpus(self) -> dict:
        rows = self.table("image_embeddings")
        return {
            row["image_id"]: row["embedding"]
            for row in rows
            if is_valid_vector(row["embedding"])
        }

    @cached_property
    def changed_corpus(self) -> dict:
        vectors = dict(self.corpus)
        change_order = ["delete", "insert", "update_postimage"]
        changes = [
            row
            for row in self.table("embedding_changes")
            if row["change_type"] in change_order
        ]
        for row in sorted(
            changes,
            key=lambda row: (
                row["commit_version"],
                change_order.index(row["change_type"]),
            ),
        ):
            vectors[row["image_id"]] = (
                None if row["change_type"] == "delete" else row["embedding"]
            )
        return {
            image_id: vector
            for image_id, vector in vectors.items()
            if is_valid_vector(vector)
        }

    @cached_property
    def asked(self) -> set[tuple[int, int]]:
        """Distinct (request ID, requested image ID) pairs."""
        request_log = self.table("recommend_requests")
        return {
            (row["request_id"], id_)
            for row in request_log
            for id_ in parse_record_ids(row["body"]) or []
            if id_ is not None
        }

    @cached_property
    def deliveries(self) -> tuple[list[tuple], dict]:
        """Validation results per manifest entry, and (entry ID, label, pixels) per loaded (split, image ID)."""
        parsed = {
            path: decode_idx_records(content) or (None, None)
            for path, content in self.files("idx_files").items()
        }
        validation_results, loaded_images = [], {}
        for entry in sorted(
            self.table("idx_manifest"), key=lambda entry: entry["entry_id"]
        ):
            image_shape, images = parsed.get(entry["image_file"], (None, None))
            label_shape, labels = parsed.get(entry["label_file"], (None, None))
            counts = len(images) if image_shape == (28, 28) else None, (
                len(labels) if label_shape == () else None
            )
            error_checks = {
                "missing_file": not {entry["image_file"], entry["label_file"]}
                <= parsed.keys(),
                "bad_images": counts[0] is None,
                "bad_labels": counts[1] is None,
                "unequal_counts": counts[0] != counts[1],
                "bad_row_count": not 0 <= entry["row_count"] <= (counts[0] or 0),
            }
            status = next(
                (error for error, failed in error_checks.items() if failed), "ok"
            )
            validation_results.append(
                (entry["entry_id"], entry["split"], status, *counts)
            )
            for i in range(entry["row_count"] if status == "ok" else 0):
                loaded_images[entry["split"], entry["first_id"] + i] = (
                    entry["entry_id"],
                    labels[i][0],
                    images[i],
                )
        return validation_results, loaded_images
