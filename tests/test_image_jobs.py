"""Tests for the IDX and PNG jobs, checked against reference decoders."""

import gzip
import struct
from collections import Counter

import numpy as np

from semblance.layout import SPLITS
from semblance.plans import images
from semblance.session import ship_package
from semblance.sources import files, idx
from tests import brute_force
from tests.helpers import assert_same_rows, collect_by_key


def test_reads_all_records_from_valid_idx_files(spark, either):
    expected = {}
    for path, content in either.files("idx_files").items():
        shape, records = brute_force.decode_idx_records(content) or ((), [])
        metadata = ("image", *shape) if shape else ("label", None, None)
        expected |= {
            (path, index): (*metadata, record) for index, record in enumerate(records)
        }
    assert collect_by_key(images.read_idx_records(spark, either.folder), 2) == expected


def test_files_are_decompressed_once_and_trailing_corruption_yields_no_rows(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: a file spanning several buffers, copies of it corrupted at the very end, and zero-size images.
    body = (
        struct.pack(">iiii", 2051, 100, 300, 300)
        + np.random.default_rng(0).bytes(9000) * 1000
    )
    valid_gzip = gzip.compress(body, 1)
    empty = struct.pack(">iiii", 2051, 300, 0, 28)
    contents = {
        "whole": valid_gzip,
        "cut": valid_gzip[:-3],
        "short": gzip.compress(body[:-1], 1),
        "empty": gzip.compress(empty),
    }
    contents |= {
        "long": valid_gzip + gzip.compress(b"x"),
        "not empty": gzip.compress(empty + b"x"),
    }
    log_path = tmp_path / "opened"

    def make_logging_openers(batch):
        for path, opener in zip(batch["path"].to_pylist(), files.openers(batch)):

            def log_and_open(path=path, opener=opener):
                with log_path.open("a") as log_file:
                    log_file.write(f"{path}\n")
                return opener()

            yield log_and_open

    ship_package(spark)
    monkeypatch.setattr(idx, "openers", make_logging_openers)
    decoded = idx.read_idx(
        spark.createDataFrame(contents.items(), "path string, content binary")
    )
    assert collect_by_key(decoded.records.groupBy("path").count()) == {
        "whole": 100,
        "empty": 300,
    }
    assert collect_by_key(decoded.damaged) == {"cut": "bad_gzip"} | dict.fromkeys(
        ["short", "long", "not empty"], "wrong_size"
    )
    assert (
        bytes(
            decoded.records.filter("path = 'whole' AND record_index = 99")
            .first()
            .record_values
        )
        == body[-90_000:]
    )
    assert Counter(log_path.read_text().splitlines()) == Counter(contents.keys())


def test_validation_reports_first_error_per_entry(spark, either):
    assert_same_rows(
        images.validate_deliveries(spark, either.folder), either.deliveries[0]
    )


def test_prepared_tables_contain_latest_delivery_per_image(spark, either):
    expected = {key: delivery[1:] for key, delivery in either.deliveries[1].items()}
    assert (
        collect_by_key(images.prepare_image_tables(spark, either.folder), 2) == expected
    )


def test_exported_files_are_lossless(spark, either):
    exported = collect_by_key(images.export_png_files(spark, either.folder), 2)
    assert exported.keys() == {
        (split, image_id) for split in SPLITS for image_id in either.labels(split)
    }
    for (split, image_id), (path, png, pixels) in exported.items():
        assert path == f"images/{split}/{image_id}.png"
        assert (
            brute_force.decode_png_pixels(png)
            == pixels
            == either.pictures(split)[image_id]
        )


def test_every_file_is_decoded_or_flagged(spark, either):
    expected = {}
    for path in either.files("png_files"):
        key = brute_force.parse_image_key(path)
        pixels = either.decoded_files.get(key)
        expected[path] = (
            (*key, "ok" if pixels else "unreadable", pixels)
            if key
            else (None, None, "bad_name", None)
        )
    assert collect_by_key(images.read_png_files(spark, either.folder)) == expected


def test_repair_writes_only_missing_or_unreadable_files(spark, either):
    expected = {}
    for split in SPLITS:
        for image_id, pixels in either.pictures(split).items():
            stored = either.decoded_files.get((split, image_id))
            action = (
                "kept"
                if stored
                else (
                    "replaced" if (split, image_id) in either.decoded_files else "added"
                )
            )
            expected[split, image_id] = (action, stored or pixels)
    assert collect_by_key(images.repair_png_folder(spark, either.folder), 2) == expected
