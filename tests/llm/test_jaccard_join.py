import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from semblance.llm import jaccard_join, jobs
from semblance.llm.components import connected_components
from semblance.steps import IntermediateTables
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)


def brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster id and link count by computing Jaccard similarity for all pairs."""
    words = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in words.items()
    }
    parent = {doc_id: doc_id for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for left, right in combinations(texts, 2):
        intersection_size = len(shingles[left] & shingles[right])
        if (
            intersection_size
            / (len(shingles[left]) + len(shingles[right]) - intersection_size)
            >= threshold
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_root, max_root = sorted([find_root(left), find_root(right)])
            parent[max_root] = min_root
    return {doc_id: (find_root(doc_id), link_counts[doc_id]) for doc_id in texts}


def classes(result_df) -> dict[int, tuple[int, int]]:
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_id(result_df).items()
    }


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9), (1, 0.999)]
)
def test_chooses_fewest_bands_that_meet_target_recall(threshold, recall):
    num_bands, rows_per_band = jaccard_join.choose_bands(threshold, recall, 160)
    assert num_bands * rows_per_band <= 160
    assert (
        1 - (1 - threshold**rows_per_band) ** num_bands
        >= recall
        > 1 - (1 - threshold**rows_per_band) ** (num_bands - 1)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_join.choose_bands(0.1, 0.999, 8)


def test_clusters_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    long_text = prose(0, 100_000)
    chain = [make_numbered_words(1000 + 8 * step, 104) for step in range(20)]
    random.Random(1).shuffle(chain)
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(21, 83),
    ]
    texts += ["A  b", "a B\n", long_text, long_text + " more"]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert expected[texts.index(make_numbered_words(0, 104))][1] == 1
    assert (
        classes(
            jaccard_join.cluster_near_duplicates(
                make_dirty_df(make_documents_df(spark, texts))
            )
        )
        == expected
    )


def test_finds_all_links_when_near_duplicate_group_exceeds_cell_size(spark):
    rng = random.Random(2)
    base_words = make_numbered_words(0, 100).split()
    edits = [set(rng.sample(range(100), rng.choice([1, 1, 2]))) for _ in range(1100)]
    near_duplicates = [
        " ".join(
            f"e{n}" if i in positions else word for i, word in enumerate(base_words)
        )
        for n, positions in enumerate(edits)
    ]
    texts = [*near_duplicates, *[near_duplicates[7]] * 300]
    assert classes(
        jaccard_join.cluster_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_clusters_without_link_counts_match_brute_force_when_hub_has_few_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_CELL_TEXTS", 4)
    monkeypatch.setattr(jaccard_join, "_CELLS_PER_SALT", 2)
    chains = [
        make_numbered_words(1000 * chain + 10 * step, 104)
        for chain in range(3)
        for step in range(8)
    ]
    pairs = [
        f"{make_numbered_words(5000, 80)} {make_numbered_words(6000 + 100 * (n // 2), 25)} end{n}"
        for n in range(60)
    ]
    texts = random.Random(4).sample(chains + pairs, len(chains + pairs))
    result = collect_by_id(
        jaccard_join.cluster_near_duplicates(
            make_documents_df(spark, texts), count_links=False
        )
    )
    expected = {
        doc_id: class_id
        for doc_id, (class_id, _) in brute_force_clusters(
            dict(enumerate(texts))
        ).items()
    }
    assert {
        doc_id: row["class_id"] for doc_id, row in result.items()
    } == expected and len({*expected.values()}) == 33


def test_tiles_of_skewed_bucket_are_spread_across_tasks(spark):
    entries_df = spark.range(403).selectExpr("id AS doc_id", "id div 400 AS bucket")
    with IntermediateTables(spark, "test") as intermediates:
        verifier = jaccard_join._CandidateVerifier(
            entries_df, entries_df, 0.8, 5, intermediates
        )
        tiles_df = verifier._tiles(
            entries_df.selectExpr("doc_id", "doc_id AS cell"), entries_df, entries_df
        )
        tiles_pdf = (
            tiles_df.select("cell", "other", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
    assert (
        len(tiles_pdf)
        == len(tiles_pdf.drop_duplicates(["cell", "other"]))
        == 400**2 + 3**2
    )
    assert tiles_pdf["task"].value_counts().max() < 0.6 * len(tiles_pdf)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    docs_df = make_dirty_df(
        make_documents_df(
            spark,
            {
                5: prose(1, 200),
                3: prose(1, 200) + " end",
                9: prose(2, 200),
                4: None,
                8: "",
            },
        )
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_id(deduplicated_df).keys() == {3, 4, 9}


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
    )


def test_connected_components_on_long_path_with_shuffled_ids(spark):
    nodes = random.Random(3).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        [501, 500]
    ]
    with IntermediateTables(spark, "test") as intermediates:
        result = connected_components(
            spark.createDataFrame(edges, "node long, parent long"), intermediates
        ).collect()
    assert sorted(map(tuple, result)) == [
        *((node, 0) for node in range(1, 100)),
        (501, 500),
    ]


def test_job_matches_brute_force(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "doc_id", "text")
    assert classes(jobs.similar_documents(spark, data_dir)) == brute_force_clusters(
        texts
    )
