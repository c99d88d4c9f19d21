import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from semblance.llm import count_tables, jobs, kneser_ney, quality
from tests.helpers import capture_io_metrics
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney that follows the recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.discounts = {}
        self.followers = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts, self.discounts[n] = (
                Counter(counts.values()),
                kneser_ney.FALLBACK_DISCOUNTS,
            )
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                if (
                    min(
                        estimates := [
                            k
                            - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                            for k in (1, 2, 3)
                        ]
                    )
                    > 0
                ):
                    self.discounts[n] = estimates
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        words = [" begin"] * (self.order - 1) + (text or "").split() + [" end"]
        return [
            tuple(words[start : start + self.order])
            for start in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram: tuple, words: int = 1) -> float:
        lower_order_prob = (
            self.probability(ngram[1:], words)
            if len(ngram) > 1
            else 1 / max(len(self.followers[()]) + 1, words)
        )
        if not (next_word_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = [0, *self.discounts[len(ngram)]]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text: str | None, order: int, words: int = 1) -> float:
        ngram_counts = Counter(ngram[-order:] for ngram in self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram, words))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def make_multilingual_documents(spark, texts: dict[str | None, list]):
    """Build a documents DataFrame in which each language's IDs start at a multiple of 100."""
    rows = [
        (100 * k + n, text, lang, "s", 0)
        for k, lang in enumerate(texts)
        for n, text in enumerate(texts[lang])
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def passes_quality_filters(row) -> bool:
    return row["keep"] and not row["is_repetitive"]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([prose(seed, 100, 60) for seed in range(20)], 3)
    for context in [("lo", "lo"), (" begin", " begin"), ("unknown", "mé")]:
        total = sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order, words", [(1, 1), (3, 1), (4, 100)])
def test_perplexities_match_reference_with_and_without_broadcast(spark, order, words):
    training = {
        "a": [prose(seed, 150, 900) for seed in range(30)] + ["", "lo"],
        None: ["lo mé lo", "mé mé"],
    }
    model = kneser_ney.train(make_multilingual_documents(spark, training), order, words)
    reference_models = {
        lang or "": ReferenceKneserNeyModel(texts, order)
        for lang, texts in training.items()
    }

    texts = [*EDGE_CASE_TEXTS, training["a"][0], prose(99, 300, 900), "lo mé lo"]
    docs = make_multilingual_documents(spark, dict.fromkeys(["a", None, "new"], texts))
    scores, broadcast_scores = (
        collect_by_id(kneser_ney.perplexities(docs, model, order, hot_grams))
        for hot_grams in (0, 300)
    )
    assert scores == broadcast_scores and len(scores) == 3 * len(texts)
    for doc_id, row in scores.items():
        reference = reference_models.get(row["lang"])
        text = texts[doc_id % 100]
        expected = (
            [reference.perplexity(text, order, words), reference.perplexity(text, 1)]
            if reference
            else [None, None]
        )
        assert [row["perplexity"], row["word_perplexity"]] == (
            pytest.approx(expected, rel=1e-5) if reference else expected
        )
        counts = Counter((text or "").split()).values()
        assert row["repetition"] == pytest.approx(
            sum(count * math.log(count) for count in counts), abs=1e-3
        )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_leave_one_out_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SHARD", 1000)
    trusted = [
        *(prose(seed, 150, 900) for seed in range(12)),
        "lo " * 300,
        "lo mé " * 300,
        "zz",
    ]
    trusted += trusted[:2]
    texts = [*trusted, trusted[5], prose(99, 300, 900), None]
    settings = quality.Calibration(order=order)
    docs = make_multilingual_documents(
        spark, {"a": texts, "lone": [trusted[0], "lo mé"]}
    )
    result = collect_by_id(
        quality.classify(
            docs, docs.filter(f"doc_id < {len(trusted)} OR doc_id = 100"), settings
        )
    )
    for doc_id, text in enumerate(texts):
        reference = ReferenceKneserNeyModel(
            [other for other in trusted if other != text], order
        )
        expected = [
            reference.perplexity(text, order, settings.min_vocabulary),
            reference.perplexity(text, 1),
        ]
        assert [
            result[doc_id]["perplexity"],
            result[doc_id]["word_perplexity"],
        ] == pytest.approx(expected, rel=1e-9)
    assert [
        (result[doc_id]["keep"], result[doc_id]["is_judged"]) for doc_id in (100, 101)
    ] == [(True, False)] * 2


def test_scores_are_independent_of_shard_count(spark, monkeypatch):
    docs = make_documents_df(spark, [prose(seed, 300, 900) for seed in range(20)])
    baseline = collect_by_id(
        kneser_ney.perplexities(docs, kneser_ney.train(docs.filter("doc_id < 10")))
    )
    for name, size in {
        "_KEYS_PER_SHARD": 5000,
        "_WORDS_PER_SHARD": 300,
        "_CHUNK_BYTES": 2000,
    }.items():
        monkeypatch.setattr(kneser_ney, name, size)
    assert (
        collect_by_id(
            kneser_ney.perplexities(
                docs, kneser_ney.train(docs.filter("doc_id < 10")), hot_grams=50
            )
        )
        == baseline
    )


def test_scoring_shuffles_texts_but_not_model(spark, tmp_path):
    model = kneser_ney.train(
        make_documents_df(spark, [prose(seed, 5000, 900) for seed in range(20)])
    )
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        scores = collect_by_id(
            kneser_ney.perplexities(
                make_documents_df(spark, ["lo mé lo"]), model, hot_grams=0
            )
        )
    assert scores[0]["perplexity"] > 1 and io_metrics["shuffled_bytes"] < 50_000


def test_scores_are_independent_of_number_of_passes(spark, monkeypatch):
    docs = make_documents_df(
        spark, [*(prose(seed, 300, 900) for seed in range(20)), None]
    )
    baseline = collect_by_id(
        kneser_ney.perplexities(docs, kneser_ney.train(docs.filter("doc_id < 10")))
    )
    sizes = {
        "_WORDS_PER_SHARD": 500,
        "_SHARDS_PER_TURN": 2,
        "_BYTES_PER_TURN": 1,
        "_MOST_TURNS": 3,
    }
    for name, size in (sizes | {"_KEYS_PER_SHARD": 300, "_CHUNK_BYTES": 2000}).items():
        monkeypatch.setattr(kneser_ney, name, size)
    assert (
        collect_by_id(
            kneser_ney.perplexities(
                docs, kneser_ney.train(docs.filter("doc_id < 10")), hot_grams=50
            )
        )
        == baseline
    )


def test_keys_and_texts_are_not_shuffled_in_the_same_step(spark, monkeypatch):
    docs = make_documents_df(spark, [prose(seed, 300, 900) for seed in range(5)])
    plans = []
    original_saved = kneser_ney.saved

    def capture_plan_and_save(scores, purpose):
        plans.append(scores._jdf.queryExecution().optimizedPlan().toString())
        return original_saved(scores, purpose)

    monkeypatch.setattr(kneser_ney, "saved", capture_plan_and_save)
    assert (
        len(
            collect_by_id(
                kneser_ney.perplexities(docs, kneser_ney.train(docs), hot_grams=0)
            )
        )
        == 5
    )
    assert plans and not any(
        "MapInArrow" in plan or "FlatMapGroupsInArrow" in plan for plan in plans
    )


def test_score_is_independent_of_other_documents_in_batch(spark):
    docs = make_documents_df(
        spark, [*(prose(seed, 9000, 900) for seed in range(12)), None]
    ).coalesce(1)
    docs = docs.withColumn("copies", (F.col("doc_id") % 3 > 0).cast("int"))
    model = kneser_ney.train(docs.filter("copies = 1"))
    batch_scores = collect_by_id(
        kneser_ney.perplexities(docs, model, left_out="copies")
    )
    for doc_id in (9, 10):
        single_score_df = kneser_ney.perplexities(
            docs.filter(F.col("doc_id") == doc_id), model, left_out="copies"
        )
        assert collect_by_id(single_score_df) == {doc_id: batch_scores[doc_id]}


@pytest.mark.parametrize("count, size", [(255, 4), (2**30 - 1, 4), (2**40, 8)])
def test_counts_use_compact_dtype_and_sum_without_overflow(count, size):
    keys = np.array([7, 2, 7, 7], np.uint64)
    counts = count_tables.decode_counts(
        count_tables.pack(np.zeros(4, np.int32), keys, np.tile([count, 1], (4, 1))), 2
    )
    distinct_keys, sums = count_tables.sum_by_key(keys, counts)
    assert counts.itemsize == size
    assert (distinct_keys.tolist(), sums.tolist()) == (
        [2, 7],
        [[count, 1], [3 * count, 3]],
    )


def test_drops_low_quality_text_and_keeps_clean_text_even_if_seen_in_training(spark):
    clean = [prose(seed, 200, 500) for seed in range(80)]
    # Synthetic low-quality texts.
    low_quality = [
        None,
        "",
        " \n",
        "lo " * 300,
        "%%% ".join(prose(1, 200).split()),
        prose(2, 200).upper(),
    ]
    texts = [
        *clean,
        *clean[:10],
        prose(500, 200_000, 500),
        prose(501, 150, 500),
        *low_quality,
    ]
    other_language_df = spark.createDataFrame(
        [(900, "zz zz", "zz", None, None), (901, "zz", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs = make_dirty_df(make_documents_df(spark, texts).union(other_language_df))
    filtered_df = quality.filter_clean_documents(docs, spark.range(80).toDF("doc_id"))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_by_id(filtered_df).keys() == {
        *range(len(texts) - len(low_quality)),
        900,
        901,
    }


def test_rejects_repetitive_text_despite_normal_perplexity(spark):
    clean = [prose(seed, 200, 500) for seed in range(80)]
    # Synthetic low-quality texts: short phrases of ordinary words, repeated 50 times.
    phrases = [prose(seed, 8, 500) for seed in range(100, 120)]
    texts = [*clean, *phrases, *(f"{words} " * 50 for words in phrases)]
    result = collect_by_id(
        quality.classify(
            make_documents_df(spark, texts), spark.range(80).toDF("doc_id")
        )
    )
    assert [
        doc_id for doc_id in sorted(result) if passes_quality_filters(result[doc_id])
    ] == [*range(100)]
    assert any(row["keep"] and row["is_repetitive"] for row in result.values())


def test_rejects_low_quality_text_in_low_resource_language(spark):
    # The low-quality texts are synthetic.
    low_resource_texts = [
        *(prose(seed, 300, 500) for seed in range(200, 210)),
        prose(1, 300).upper(),
        "lo " * 300,
    ]
    docs = make_multilingual_documents(
        spark,
        {
            "common": [prose(seed, 200, 500) for seed in range(80)],
            "rare": low_resource_texts,
            "none": ["X"],
        },
    )
    result = collect_by_id(quality.classify(docs, spark.range(104).toDF("doc_id")))
    assert [doc_id for doc_id in sorted(result) if not result[doc_id]["keep"]] == [
        110,
        111,
    ]
    assert [doc_id for doc_id, row in result.items() if not row["is_judged"]] == [200]


def test_thresholds_and_predictions_match_reference_regardless_of_partitioning(spark):
    texts = {"a": [prose(seed, 20 + 3 * seed, 300 + 40 * seed) for seed in range(70)]}
    texts["b"] = [prose(seed, 150, 100 << seed % 9) for seed in range(100, 120)]
    docs = make_multilingual_documents(spark, texts)
    settings = quality.Calibration(quantile=0.8, tolerance=1.01, prior_documents=10)
    result, multi_partition_result = (
        collect_by_id(quality.classify(docs.repartition(n), docs, settings))
        for n in (1, 5)
    )
    assert result == multi_partition_result

    def quantile(values: list[float], q: float) -> float:
        return sorted(round(value * 1024) / 1024 for value in values)[
            math.ceil(q * len(values)) - 1
        ]

    def length_weight(row: dict) -> float:
        return row["n_words"] / (row["n_words"] + 64)

    held_out = [result[doc_id] for doc_id in collect_by_id(docs)]
    by_lang = {lang: [row for row in held_out if row["lang"] == lang] for lang in texts}
    expected_ids = {*result}
    for metric, bound, q, sign in [
        ("perplexity", "max", 0.8, 1),
        ("word_perplexity", "min", 1 - 0.8, -1),
    ]:
        median = {
            lang: quantile([math.log(row[metric]) for row in rows], 0.5)
            for lang, rows in by_lang.items()
        }
        deviations = {
            lang: [
                length_weight(row) * (math.log(row[metric]) - median[lang])
                for row in by_lang[lang]
            ]
            for lang in texts
        }
        for doc_id, row in result.items():
            lang_deviations = deviations[row["lang"]]
            smoothed_quantile = (
                len(lang_deviations) * quantile(lang_deviations, q)
                + 10 * quantile(sum(deviations.values(), []), q)
            ) / (len(lang_deviations) + 10)
            margin = smoothed_quantile * math.sqrt(
                1 + 1 / len(lang_deviations)
            ) + sign * math.log(1.01)
            expected = math.exp(median[row["lang"]] + margin / length_weight(row))
            assert row[f"{bound}_{metric}"] == pytest.approx(expected)
            expected_ids -= {doc_id} if sign * row[metric] > sign * expected else set()
    assert (
        expected_ids == {doc_id for doc_id, row in result.items() if row["keep"]}
        and 20 < len(expected_ids) < 80
    )


def test_thresholds_are_inclusive(spark):
    columns = ["perplexity", "word_perplexity", "own_perplexity"]
    columns += [
        "n_words",
        "max_perplexity",
        "min_word_perplexity",
        "min_own_perplexity",
    ]
    assert passes_quality_filters(
        quality.apply_thresholds(
            spark.range(1).select(*(F.lit(7.0).alias(name) for name in columns))
        ).first()
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_no_thresholds_apply_without_trusted_documents(spark, texts):
    result = quality.classify(
        make_documents_df(spark, texts), spark.range(0).toDF("doc_id")
    )
    assert [(row.perplexity, row.keep) for row in result.collect()] == [
        (None, True)
    ] * len(texts)


def test_trusted_documents_are_high_quality_and_not_toxic(spark):
    rows = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, None, 0), (5, 1, None)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert quality.select_trusted_ids(labels).agg(
        F.sort_array(F.collect_list("doc_id"))
    ).first()[0] == [1, 5]


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    result = collect_by_id(
        quality.classify(
            docs, quality.select_trusted_ids(labels.filter("doc_id % 4 > 0"))
        )
    )
    assert (
        result.keys()
        == read_column_by_id(data_dir, "documents", "doc_id", "text").keys()
    )
    ground_truth = read_column_by_id(data_dir, "labels", "doc_id", "quality")
    held_out = [
        result[doc_id]
        for doc_id, label in ground_truth.items()
        if label == 1 and doc_id % 4 == 0
    ]
    high_quality_passed = [
        passes_quality_filters(row) for row in held_out if row["n_words"]
    ]
    low_quality_passed = [
        passes_quality_filters(result[doc_id])
        for doc_id, label in ground_truth.items()
        if label == 0 and result[doc_id]["max_perplexity"]
    ]
    assert sum(high_quality_passed) >= 0.98 * len(high_quality_passed) > 0
    assert (
        sum(low_quality_passed) <= 0.15 * len(low_quality_passed) and low_quality_passed
    )
