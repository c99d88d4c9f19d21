"""Jobs that run each corpus operator on a full table in a dataset directory and summarize the output with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.llm import (
    best_fit,
    bpe,
    html_text,
    jaccard_join,
    one_bit_search,
    packing,
    periodic_runs,
    prefix_trie,
    quality,
    secret_scan,
    suffix_dedup,
    warc,
)
from semblance.llm.corpus import deduplicate_by_id
from semblance.operators.joins import hint_sort_merge
from semblance.scratch import new_folder
from semblance.session import ship_package
from semblance.sources import filesystem

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is small and has too few files to use every core."""
    ship_package(spark)
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df, (num_files, size_bytes) = spark.read.parquet(
        path
    ), filesystem.get_storage_usage(spark, path)
    return (
        df.repartition(num_cores)
        if 2 * num_files < num_cores and size_bytes < _SMALL_TABLE_BYTES
        else df
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and summarize the remaining text."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE ids and decode them again."""
    return bpe.encode(read_table(spark, data_dir, "documents"), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates and count each document's matches with word 5-gram Jaccard similarity of at least 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = new_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model trained on documents labelled good, and flag whether to keep it."""
    trusted_ids = quality.select_trusted_ids(read_table(spark, data_dir, "labels"))
    return quality.classify(read_table(spark, data_dir, "documents"), trusted_ids)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = deduplicate_by_id(read_table(spark, data_dir, "pages"), "page_id")
    texts = pages.select(
        "page_id", "url", html_text.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return one_bit_search.search(
        one_bit_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return counts per base kind and the spans of all matches."""
    docs = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in secret_scan.RULES]
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def format_spans(condition: Column) -> Column:
        span = F.concat_ws(":", "kind", "start", "end").alias("span")
        entry = F.when(
            condition,
            F.struct("start", F.array_position(F.lit(kinds), F.col("kind")), span),
        )
        return F.array_join(F.sort_array(F.collect_list(entry))["span"], ",")

    matches = (
        deduplicate_by_id(docs)
        .select("doc_id")
        .join(hint_sort_merge(secret_scan.find_secrets(docs)), "doc_id", "left")
    )
    return matches.groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(F.col("kind").isin(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("kind").isNotNull()).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences that each match the source distribution of the corpus."""
    pieces = packing.pack(read_table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def looping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeating words and its text with the repetitions removed."""
    return periodic_runs.find_runs(read_table(spark, data_dir, "documents"))


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into sequences of at most 2,048 tokens, splitting only documents that exceed that limit."""
    pieces = best_fit.split_documents(read_table(spark, data_dir, "documents"))
    return best_fit.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).pieces


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the text saved in its subtree."""
    turns = prefix_trie.order_turns(read_table(spark, data_dir, "conversations"))
    return prefix_trie.with_ending_digests(prefix_trie.build_trie(turns)).drop(
        "node", "parent"
    )


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trie of conversation turns that stores each shared prefix once."""
    conversations = read_table(spark, data_dir, "conversations")
    turns = prefix_trie.order_turns(conversations)
    return prefix_trie.with_last_turns(
        prefix_trie.build_trie(turns).nodes, turns, conversations
    )


def whole_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are a duplicate or a prefix of another conversation."""
    return prefix_trie.drop_prefix_conversations(
        read_table(spark, data_dir, "conversations")
    )
