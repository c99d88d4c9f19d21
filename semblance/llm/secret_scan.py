"""Credential detection and redaction using only built-in Spark functions.

Each rule runs only on the candidate documents returned by the trigram index. A rule whose pattern has no required
trigrams scans all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.llm.corpus import (
    merge_spans,
    collect_spans,
    select_texts,
    apply_span_edits,
)
from semblance.llm.trigram_index import (
    ANY_TEXT,
    build_index,
    search_index,
    build_trigram_query,
)
from semblance.operators.joins import broadcast_if_small
from semblance.steps import saved

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least ``min_length``
    characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus other well-known credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/=-]{20,}"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan full texts and return each match as ``doc_id``, ``kind``, and ``start`` and exclusive ``end`` in code points.

    Matches of different kinds may overlap. Null and empty texts have no matches. ``index`` is the saved output of
    ``build_index`` for the same documents. If omitted, only the postings the rules need are built. The standard
    ``doc_id`` rule applies, and other columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    texts = select_texts(docs)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != ANY_TEXT
    }
    match_dfs = []
    if queries:
        candidates = saved(
            search_index(build_index(texts) if index is None else index, queries),
            "candidates",
        )
        candidates = broadcast_if_small(
            candidates, candidates.count(), 32 * (len(queries) + 1)
        )
        indexed_rules = [rule for rule in rules if rule.kind in queries]
        match_cols = [
            F.when(F.array_contains("names", rule.kind), _match_lengths(rule))
            for rule in indexed_rules
        ]
        match_dfs.append(_locate_matches(texts.join(candidates, "doc_id"), match_cols))
    if match_cols := [
        _match_lengths(rule) for rule in rules if rule.kind not in queries
    ]:
        match_dfs.append(_locate_matches(texts, match_cols))
    return reduce(DataFrame.union, match_dfs)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span matched by ``find_secrets`` with ``mask``, preserving all columns."""

    def mask_spans(text: Column, spans: Column) -> Column:
        # UTF-32 can be sliced in constant time, whereas locating a code point in UTF-8 requires a linear scan.
        def split_around_spans(utf32_bytes: Column) -> Column:
            def decode_slice(start: Column, end: Column) -> Column:
                content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
                return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")

            return F.zip_with(
                F.array_prepend(spans["end"], 0),
                F.array_append(spans["start"], F.length(text)),
                decode_slice,
            )

        return F.when(
            spans.isNotNull(),
            F.array_join(
                F.transform(F.array(F.encode(text, "UTF-32")), split_around_spans)[0],
                mask,
            ),
        )

    return apply_span_edits(
        docs,
        saved(collect_spans(merge_spans(find_secrets(docs, rules))), "secrets"),
        mask_spans,
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match in ``text``, its capture group and the preceding gap, or null if none match."""
    pattern = F.lit(rule.pattern)
    substrings = {
        "gap": F.split("text", pattern),
        "size": F.regexp_extract_all("text", pattern, 0),
        "group_size": F.regexp_extract_all("text", pattern, rule.group),
    }
    lengths = F.arrays_zip(
        *(
            F.transform(strings, F.length).alias(name)
            for name, strings in substrings.items()
        )
    )
    match_info = F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("least"),
        lengths.alias("sizes"),
    )
    return F.when(F.regexp_like("text", pattern), match_info)


def _locate_matches(texts: DataFrame, match_cols: list[Column]) -> DataFrame:
    """Compute match offsets from a running sum of gap and match lengths, and drop matches that are too short."""
    by_rule = texts.select("doc_id", F.inline(F.array(match_cols)))
    by_match = by_rule.select(
        "doc_id", "kind", "least", F.posexplode("sizes").alias("number", "match")
    )
    window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = by_match.withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.size")).over(window)
    )
    return with_offsets.filter("match.group_size >= least").selectExpr(
        "doc_id", "kind", "end - match.size AS start", "end"
    )
