"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "start",
    "end",
    "bytes",
    "digest",
    "row",
    "spans",
    "ids",
    "key",
    "count",
    "block",
    "edited",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's 12 o'clock!! WE'LL see, they've said...",
    "İstanbul ΟΔΥΣΣΕΥΣ ẞ ǅ e\u0301 \u0301 x\u0323\u0307. \u1100\u1161\u11a8",
    "漢字かな交じり文" * 300,
    "🙂👩\u200d👩\u200d👧 " * 90,
    "\ufeffno\u00a0break \u00a0 em\u2003 space\u3000 \u0085 next\x1c\x00 nul",
    "before<|endoftext|>after <|startoftext|>. <|ENDOFTEXT|>",
    "x" * 5000,
    " " * 3000 + "late",
    "again and " * 700,
]


def prose(seed: int, words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mé", "nur", "ti", "vos", "el", "ßa", "pri", "dun"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_documents_df(
    spark: SparkSession,
    texts: dict[int, str | None] | list[str | None],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame with one language and three sources."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", None if text is None else len(text))
        for doc_id, text in items
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def make_dirty_df(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-id copy of each row, plus columns that collide with the operators' internal ones."""
    duplicated_df = rows.union(rows).union(
        rows.withColumn(key, F.lit(None).cast("long"))
    )
    return duplicated_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_column_by_id(
    data_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    """Read one column of a Parquet table into a dict keyed by id."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=[key_column, value_column]
    )
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def collect_by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    records = rows.toArrow().to_pylist()
    records_by_id = {row[key]: row for row in records}
    assert len(records_by_id) == len(records)
    return records_by_id
