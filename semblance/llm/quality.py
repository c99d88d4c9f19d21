"""Quality filtering by perplexity under a per-language model trained on trusted text (Wenzek et al. 2020).

Low-quality text either differs from the trusted text, giving high perplexity, or repeats a few common words, giving
low perplexity. The lower threshold uses the model's lowest order, so a text is not rejected just because the model has
memorized a near-duplicate of it.

Repeating medium-frequency words gives normal perplexity under the model. Such texts are flagged separately by their
low self-perplexity, computed from their own word counts as in a cache model (Kuhn and De Mori 1990).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.llm import kneser_ney
from semblance.llm.corpus import join_aggregate, select_texts, exclude_documents
from semblance.operators.joins import broadcast_if_small, hint_sort_merge
from semblance.steps import IntermediateTables, saved

_LANGUAGE_BYTES = 128

# Log values are rounded to multiples of 1 / _BINS, so a bounded-size histogram gives their exact quantiles.
_BINS = 1024


@dataclass(frozen=True)
class Calibration:
    """Settings for training the model and calibrating thresholds on each language's trusted documents.

    All trusted documents are used for both. The upper threshold is the ``quantile`` of their perplexities times
    ``tolerance``. The lower thresholds are the ``1 - quantile`` quantiles of their word perplexities and
    self-perplexities divided by ``tolerance``. To avoid leakage, a trusted text is scored with its own counts and those
    of its duplicates left out.

    Quantiles of small samples are noisy, so each language's is shrunk toward the pooled quantile of all languages,
    which has a weight of ``prior_documents``. Both are measured relative to the language's own median.

    Scores of short texts are noisy too, so every text is smoothed with ``prior_words`` distinct pseudo-words at the
    language's median perplexity. Otherwise the shortest texts would dominate the quantiles.
    """

    order: int = 3
    min_vocabulary: int = 1 << 13
    quantile: float = 0.99
    tolerance: float = 1.3
    prior_words: int = 64
    prior_documents: int = 100


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as good quality and not labelled as toxic."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def classify(
    docs: DataFrame, trusted_ids: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Return each document's ``kneser_ney.perplexities``, their thresholds, and ``keep`` and ``is_repetitive`` flags.

    ``trusted_ids`` lists the ``doc_id`` of clean documents. Null texts and texts with no words are rejected. All others
    are scored in full and kept if within the thresholds (inclusive). A language with fewer than two distinct trusted
    texts has no thresholds: its texts are kept, but ``is_judged`` is false. A null language forms its own group,
    reported as an empty string. Empty input returns no rows. The standard ``doc_id`` rule applies, and other columns
    are ignored.
    """
    texts = select_texts(docs, "lang").withColumn(
        "lang", F.coalesce(F.col("lang").cast("string"), F.lit(""))
    )
    digest = F.unhex(F.sha2(F.concat(F.sha2("lang", 256), "text"), 256)).alias("digest")
    with IntermediateTables(docs.sparkSession, "quality") as steps:
        digests = steps.save(
            texts.filter("text != ''").select("doc_id", "lang", digest)
        )
        train_digests = steps.save(
            digests.join(
                hint_sort_merge(trusted_ids.select("doc_id")), "doc_id", "left_semi"
            )
        )
        n_langs = train_digests.select("lang").distinct().count()
        train_ids = train_digests.select("doc_id")
        train_texts = texts.join(
            broadcast_if_small(train_ids, train_digests.count()), "doc_id", "left_semi"
        )
        model = kneser_ney.train(
            train_texts, calibration.order, calibration.min_vocabulary, kept_in=steps
        )

        copy_counts = join_aggregate(
            digests,
            train_digests.groupBy("digest").agg(F.count("*").alias("copies")),
            "digest",
            steps,
        )
        copy_counts = steps.save(copy_counts.select("doc_id", "copies"))
        texts_with_counts = texts.join(
            broadcast_if_small(copy_counts, copy_counts.count()), "doc_id", "left"
        )
        scores = kneser_ney.perplexities(
            texts_with_counts, model, calibration.order, left_out="copies"
        )
        smoothed_length = F.col("n_words") + calibration.prior_words
        scores = scores.withColumn(
            "own_perplexity",
            smoothed_length / F.exp(F.try_divide("repetition", smoothed_length)),
        )

        held_out = scores.filter("n_words > 0 AND perplexity > 0").join(
            hint_sort_merge(train_ids), "doc_id", "left_semi"
        )
        thresholds = saved(
            _compute_thresholds(steps.save(held_out), n_langs, calibration, steps),
            "quality-limits",
        )

    weight = _document_weight(calibration)
    with_thresholds = scores.join(
        broadcast_if_small(thresholds, n_langs, _LANGUAGE_BYTES), "lang", "left"
    ).select(
        *scores.columns,
        F.exp(F.col("median") + F.try_divide("most_excess", weight)).alias(
            "max_perplexity"
        ),
        F.exp(F.col("word_median") + F.try_divide("least_word_excess", weight)).alias(
            "min_word_perplexity"
        ),
        "min_own_perplexity",
    )
    return apply_thresholds(with_thresholds)


def apply_thresholds(scores: DataFrame) -> DataFrame:
    """Compute the quality flags. This is the last step of ``classify`` and can be rerun on its output with new thresholds."""
    within_thresholds = (
        "perplexity <= max_perplexity AND word_perplexity >= min_word_perplexity"
    )
    flags = {
        "is_judged": "n_words = 0 OR max_perplexity IS NOT NULL",
        "is_repetitive": "nvl(own_perplexity < min_own_perplexity, false)",
        "keep": f"n_words > 0 AND nvl({within_thresholds}, true)",
    }
    return scores.withColumns(
        {name: F.expr(condition) for name, condition in flags.items()}
    )


def filter_clean_documents(
    docs: DataFrame, trusted_ids: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Return the documents that ``classify`` keeps and does not flag as repetitive, preserving all columns."""
    return exclude_documents(
        docs,
        classify(docs, trusted_ids, calibration).filter("is_repetitive OR NOT keep"),
    )


def _document_weight(calibration: Calibration) -> Column:
    """Return the weight of a document's observed words relative to the prior."""
    return F.try_divide("n_words", F.col("n_words") + calibration.prior_words)


def _compute_thresholds(
    held_out: DataFrame,
    n_langs: int,
    calibration: Calibration,
    steps: IntermediateTables,
) -> DataFrame:
    """Compute each language's median log perplexities, allowed deviations from them, and minimum self-perplexity."""
    upper_q = calibration.quantile
    lower_q = 1 - calibration.quantile
    specs = {
        f"{prefix}median": (F.ln(f"{prefix}perplexity"), 0.5)
        for prefix in ("", "word_")
    }
    medians = broadcast_if_small(
        steps.save(_compute_quantiles(held_out, specs).drop("documents")),
        n_langs,
        _LANGUAGE_BYTES,
    )
    residual, word_residual = (
        _document_weight(calibration) * (value - F.col(median))
        for median, (value, _) in specs.items()
    )
    tail_specs = {
        "most": (residual, upper_q),
        "least": (word_residual, lower_q),
        "least_own": (F.ln("own_perplexity"), lower_q),
    }
    with_pooled_group = held_out.join(medians, "lang").withColumn(
        "lang", F.explode(F.array("lang", F.lit(None)))
    )
    quantiles = steps.save(_compute_quantiles(with_pooled_group, tail_specs))

    pooled = quantiles.filter("lang IS NULL").first() or dict.fromkeys(tail_specs, 0)
    n_docs = F.col("documents")
    lang_weight = n_docs / (n_docs + calibration.prior_documents)
    upper, word_lower, self_lower = (
        lang_weight * F.col(name) + (1 - lang_weight) * pooled[name]
        for name in tail_specs
    )
    # The median of a small sample is itself uncertain, so widen the thresholds as for a prediction interval.
    scale = F.sqrt(1 + 1 / n_docs)
    log_tolerance = math.log(calibration.tolerance)
    return quantiles.join(medians, "lang").select(
        *medians.columns,
        (scale * upper + log_tolerance).alias("most_excess"),
        (scale * word_lower - log_tolerance).alias("least_word_excess"),
        # Self-perplexity grows with text length, so cap the threshold at that of the prior words alone.
        (
            F.least(F.exp(self_lower), F.lit(calibration.prior_words))
            / calibration.tolerance
        ).alias("min_own_perplexity"),
    )


def _compute_quantiles(
    rows: DataFrame, specs: dict[str, tuple[Column, float]]
) -> DataFrame:
    """Compute the ``documents`` count and discrete quantiles per ``lang``. ``specs`` maps names to (value, probability)."""
    metrics = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(probability).alias("share"),
            F.rint(value * _BINS).alias("bin"),
        )
        for name, (value, probability) in specs.items()
    ]
    histogram = (
        rows.select("lang", F.inline(F.array(metrics)))
        .groupBy("lang", "name", "share", "bin")
        .count()
    )
    by_metric = Window.partitionBy("lang", "name")
    counts = {
        "documents": F.sum("count").over(by_metric),
        "reached": F.sum("count").over(by_metric.orderBy("bin")),
    }
    upper_bins = (
        histogram.repartition("lang")
        .withColumns(counts)
        .filter("reached >= share * documents")
    )
    return upper_bins.groupBy("lang", "documents").agg(
        *(
            (F.min(F.when(F.col("name") == name, F.col("bin"))) / _BINS).alias(name)
            for name in specs
        )
    )
