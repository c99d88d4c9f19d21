"""Inverted trigram index that narrows a regex search to a few candidate documents (Cox 2012).

Indexing and search use only built-in Spark functions. A trigram is three bytes of the lowercased text. Each posting
list is split into one 64-bit bitmap per block of document ids, which avoids hot keys and turns Boolean queries into
bitwise operations. The index is a regular table: once it is saved, later rules can search it without reading the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as opcodes
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAGE_BYTES = 1024
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


type Query = str | AllOf | AnyOf

ANY_TEXT = AllOf(frozenset())


def build_index(texts: DataFrame) -> DataFrame:
    """Build the posting lists. Bit ``i`` of ``docs`` is set if ``doc_id = 64 * block + i`` contains the ``trigram``."""
    lowercased = texts.selectExpr(
        "shiftright(doc_id, 6) AS block",
        "shiftleft(1L, int(doc_id & 63)) AS bit",
        "binary(lower(text)) AS bytes",
    )
    starts_expr = f"sequence(1, greatest(length(bytes) - 2, 1), {_PAGE_BYTES})"
    pages_expr = (
        f"transform({starts_expr}, start -> substring(bytes, start, {_PAGE_BYTES + 2}))"
    )
    positions = lowercased.selectExpr(
        "block", "bit", f"explode({pages_expr}) AS page"
    ).filter("length(page) > 2")
    positions = positions.selectExpr(
        "*", "explode(sequence(1, length(page) - 2)) AS place"
    )
    trigrams = positions.selectExpr(
        "string(substring(page, place, 3)) AS trigram", "block", "bit"
    )
    return trigrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("docs"))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches at least one query, with the ``names`` of the queries it matches."""
    if not queries or ANY_TEXT in queries.values():
        raise ValueError("the index can only answer queries that need a trigram")
    query_trigrams = sorted(set().union(*map(_collect_trigrams, queries.values())))
    bitmap_cols = {trigram: f"docs{i}" for i, trigram in enumerate(query_trigrams)}
    bitmaps = [
        F.bit_or(F.when(F.col("trigram") == trigram, F.col("docs")).otherwise(0)).alias(
            column
        )
        for trigram, column in bitmap_cols.items()
    ]

    def compile_query(query: Query) -> Column:
        if isinstance(query, str):
            return F.col(bitmap_cols[query])
        is_conjunction = isinstance(query, AllOf)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if is_conjunction else a.bitwiseOR(b),
            map(compile_query, query.terms),
        )

    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(*bitmaps)
    )
    query_results = [
        F.struct(F.lit(name).alias("name"), compile_query(query).alias("docs"))
        for name, query in queries.items()
    ]
    hits = blocks.select("block", F.inline(F.array(query_results))).filter("docs != 0")
    hits = hits.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "getbit(docs, bit) = 1"
    )
    return hits.groupBy(F.expr("block * 64 + bit").alias("doc_id")).agg(
        F.collect_list("name").alias("names")
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every matching text satisfies, or ``ANY_TEXT`` if the pattern requires no trigrams.

    The pattern must use only regex syntax common to Java and Python.
    """
    return _build_sequence_query(regex_syntax.parse(pattern))


def _build_sequence_query(nodes: list) -> Query:
    """Require one literal expansion of each run of expandable regex nodes. Other nodes add their own conditions."""
    conditions, run_literals = [], {""}
    for node in nodes:
        expansions = _expand_literals([node])
        if expansions is None or len(run_literals) * len(expansions) > _MAX_EXPANSIONS:
            conditions.append(_literals_to_query(run_literals))
            run_literals = {""}
        if expansions is not None:
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in expansions
            }
            continue
        match node:
            case opcodes.SUBPATTERN, (*_, subpattern):
                conditions.append(_build_sequence_query(subpattern))
            case opcodes.BRANCH, (_, branches):
                conditions.append(
                    _any_of([_build_sequence_query(branch) for branch in branches])
                )
            case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT, (
                min_count,
                _,
                subpattern,
            ) if min_count:
                conditions.append(_build_sequence_query(subpattern))
    return _all_of([*conditions, _literals_to_query(run_literals)])


def _expand_literals(nodes: list) -> set[str] | None:
    """Return all lowercased strings the regex nodes can match, or None if they are not a small set of ASCII strings."""
    literals = {""}
    for node in nodes:
        match node:
            case opcodes.LITERAL, code if code < 128:
                alternatives = [{chr(code).lower()}]
            case opcodes.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
                alternatives = [
                    _expand_literals([(opcodes.LITERAL, code)])
                    for code in range(low, high + 1)
                ]
            case opcodes.IN, members:
                alternatives = [_expand_literals([member]) for member in members]
            case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT, _:
                alternatives = [{""}]
            case opcodes.SUBPATTERN, (*_, subpattern):
                alternatives = [_expand_literals(subpattern)]
            case opcodes.BRANCH, (_, branches):
                alternatives = [_expand_literals(branch) for branch in branches]
            case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT, (
                min_count,
                max_count,
                subpattern,
            ) if (
                max_count <= _MAX_EXPANSIONS
            ):
                alternatives = [
                    _expand_literals([*subpattern] * count)
                    for count in range(min_count, max_count + 1)
                ]
            case _:
                return None
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for alternative in alternatives
            for suffix in alternative
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def _literals_to_query(literals: set[str]) -> Query:
    return _any_of(
        [
            _all_of([literal[i : i + 3] for i in range(len(literal) - 2)])
            for literal in literals
        ]
    )


def _all_of(queries: list[Query]) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if isinstance(query, AllOf) else [query])
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: list[Query]) -> Query:
    if ANY_TEXT in queries:
        return ANY_TEXT
    return queries[0] if len(set(queries)) == 1 else AnyOf(frozenset(queries))


def _collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.terms))
    )
