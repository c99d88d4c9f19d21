import gzip
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
from pyspark.errors import PythonException

from semblance.llm import jobs, ranges, warc
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    read_column_by_id,
    make_dirty_df,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic payloads and a URL that mimic WARC record delimiters and headers.
DELIMITER_TEXTS = ["a\r\n\r\nb", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
PLAIN_TEXTS = [
    prose(0, 300_000),
    *(prose(seed, 60) for seed in range(200)),
    *["same"] * 100,
]
HTML = dict(enumerate([*EDGE_CASE_TEXTS, *DELIMITER_TEXTS, *PLAIN_TEXTS], -3))
URLS = {-3: None, -2: "", -1: "http://é.example/a b\r\nWARC-Type: revisit"}


def make_pages_df(spark, num_partitions=3):
    rows = [
        (page_id, URLS.get(page_id, f"http://h{page_id * 7 % 40:02d}.example/"), html)
        for page_id, html in HTML.items()
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA).repartition(num_partitions)


def expected_records(
    html: dict[int, str | None], min_revisit_bytes: int = 0
) -> dict[int, tuple]:
    first_id_by_payload, records = {}, {}
    for page_id, text in sorted(html.items()):
        payload = (text or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records[page_id] = (
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_reference,
        )
    return records


def summarize_records(records: dict[int, dict]) -> dict[int, tuple]:
    fields = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return {
        page_id: tuple(row[name] for name in fields) for page_id, row in records.items()
    }


def files(directory) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(directory.iterdir())
        if file.is_file()
    }


@pytest.mark.parametrize("least", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    warc.write_archive(
        make_dirty_df(make_pages_df(spark), "page_id"),
        str(tmp_path),
        shard_bytes=200_000,
        min_revisit_bytes=least,
    )
    records = collect_by_id(warc.read_archive(spark, str(tmp_path)), "page_id")
    assert summarize_records(records) == expected_records(HTML, least)
    assert all(
        row["payload"] == (HTML[page_id] or "").encode()
        for page_id, row in records.items()
        if row["refers_to"] is None
    )
    escaped_url = "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20revisit"
    assert [records[page_id]["url"] for page_id in URLS] == [
        "about:blank",
        "",
        escaped_url,
    ]


def test_files_are_sorted_rolled_over_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    settings = {"shard_bytes": 500_000, "max_file_bytes": 5000}
    manifest = warc.write_archive(
        make_pages_df(spark, 1), str(tmp_path / "one"), **settings
    ).collect()
    warc.write_archive(make_pages_df(spark, 7), str(tmp_path / "other"), **settings)
    output_files = files(tmp_path / "one")
    assert output_files == files(tmp_path / "other")
    assert {row.path: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(content), sha256(content).hexdigest())
        for name, content in output_files.items()
    }
    assert all(row.bytes <= 5000 or row.records == 1 for row in manifest)
    assert 1 < len({name.split("-")[1] for name in output_files}) < len(output_files)
    lines = b"".join(map(gzip.decompress, output_files.values())).split(b"\r\n")
    uri_headers = [
        line for line in lines if line.startswith(b"WARC-Target-URI: http://h")
    ]
    assert len(uri_headers) == len(HTML) - len(URLS) and uri_headers == sorted(
        uri_headers
    )


def test_sorts_by_full_url_and_two_level_range_bounds_produce_identical_files(
    spark, tmp_path, monkeypatch
):
    rows = [
        (
            page_id,
            f"http://h.example/{'x' * 400}/{page_id * 37 % 500:03d}",
            f"page {page_id % 450}",
        )
        for page_id in range(500)
    ]
    long_url_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert (
        warc.write_archive(long_url_df, str(tmp_path / "one"), shard_bytes=100).count()
        > 30
    )
    monkeypatch.setattr(ranges, "_BROADCAST_BYTES", 3000)
    warc.write_archive(long_url_df, str(tmp_path / "two"), shard_bytes=100)
    assert files(tmp_path / "one") == files(tmp_path / "two")
    lines = (
        b"".join(map(gzip.decompress, files(tmp_path / "two").values()))
        .decode()
        .split("\r\n")
    )
    assert [
        line[17:] for line in lines if line.startswith("WARC-Target-URI")
    ] == sorted(url for _, url, _ in rows)


def test_reads_only_manifest_files_and_raises_on_corruption(spark, tmp_path):
    (manifest_entry,) = warc.write_archive(
        make_pages_df(spark), str(tmp_path)
    ).collect()
    content = (tmp_path / manifest_entry.path).read_bytes()
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(content)
    assert warc.read_archive(spark, str(tmp_path)).count() == len(HTML)
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark), str(tmp_path))

    # Deliberately corrupt the file: first a payload, then a URL.
    for original, corrupted in [(b"same", b"sane"), (b"h07.example", b"h99.example")]:
        (tmp_path / manifest_entry.path).write_bytes(
            gzip.compress(gzip.decompress(content).replace(original, corrupted), 1)
        )
        with pytest.raises(PythonException, match="damaged"):
            warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        warc.write_archive(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
        ).count()
        == 0
    )
    assert warc.read_archive(spark, str(tmp_path)).count() == 0


def test_job_reads_back_every_page(spark, data_dir):
    records = collect_by_id(jobs.archived_pages(spark, data_dir), "page_id")
    assert summarize_records(records) == expected_records(
        read_column_by_id(data_dir, "pages", "page_id", "html")
    )
