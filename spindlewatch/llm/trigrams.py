"""A trigram inverted index over texts, and translation of regular expressions into Boolean trigram queries.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false positives, but
never false negatives. The index and queries are case-insensitive.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import sanitized_text

# Larger character classes and sets of exact strings are not enumerated, which only makes the query less selective.
MAX_CLASS_SIZE = 8
MAX_SPELLINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query that combines ``terms`` with AND if ``needs_all`` is true, and with OR otherwise."""

    needs_all: bool
    terms: frozenset["str | TrigramQuery"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, has_trigram: Callable[[str], Column]) -> Column:
        """Build the query's Boolean column, using ``has_trigram`` to test whether a text contains a trigram."""
        conditions = (
            has_trigram(term) if isinstance(term, str) else term.holds(has_trigram)
            for term in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


ANY_TEXT = TrigramQuery(True, frozenset())


def all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return _combine_terms(True, [term for term in terms if term != ANY_TEXT])


def any_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    terms = list(terms)
    return ANY_TEXT if ANY_TEXT in terms else _combine_terms(False, terms)


def _combine_terms(needs_all: bool, terms: list[str | TrigramQuery]) -> TrigramQuery:
    if len(set(terms)) == 1 and isinstance(terms[0], TrigramQuery):
        return terms[0]
    return TrigramQuery(needs_all, frozenset(terms))


def text_key() -> Column:
    """Return the hash key of a row in the index. Colliding rows share their postings, so no matches are lost."""
    return F.xxhash64("doc_id", "text")


def trigram_index(documents: DataFrame) -> DataFrame:
    """Build ``(trigram, text_key)`` postings for the distinct byte trigrams of each lowercased text.

    Materialise the index to search the same corpus repeatedly. If left lazy, it computes only the postings that a
    search needs, because Spark pushes the search filter down below the shuffle.
    """
    return (
        documents.select(
            text_key().alias("text_key"),
            F.explode(F.array(F.lower(sanitized_text()))).alias("folded"),
        )
        .select("text_key", F.col("folded").cast("binary").alias("bytes"))
        .withColumn(
            "place", F.expr("explode(sequence(1, greatest(1, length(bytes) - 2)))")
        )
        .select(F.expr("substring(bytes, place, 3)").alias("trigram"), "text_key")
        .filter("length(trigram) = 3")
        .distinct()
    )


def search(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return each ``text_key`` matching any query, with one Boolean column per query. No query may be ``ANY_TEXT``."""
    trigram = F.col("trigram").cast("string")
    has_trigram = partial(F.array_contains, "present")
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    return (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("text_key")
        .agg(F.collect_set(trigram).alias("present"))
        .select(
            "text_key",
            *(query.holds(has_trigram).alias(name) for name, query in queries.items()),
        )
        .filter(reduce(or_, map(F.col, queries)))
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that matches the Java regex ``pattern``.

    Returns ``ANY_TEXT`` if no trigram is required, or if the pattern uses syntax that Python parses differently.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _analyse_sequence(_parser.parse(pattern, re.ASCII)).query()
    except (re.error, ValueError, FutureWarning):
        return ANY_TEXT


@dataclass(frozen=True)
class _MatchInfo:
    """The exact strings a subpattern can match (``spellings``) or, if unknown, a query its matches must satisfy."""

    spellings: frozenset[str] | None = None
    required: TrigramQuery = ANY_TEXT

    def query(self) -> TrigramQuery:
        if self.spellings is None:
            return self.required
        return any_of(
            all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in self.spellings
        )


_EMPTY = _MatchInfo(frozenset([""]))


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    completed, current = [], _EMPTY
    for part in (_analyse_node(*node) for node in nodes):
        if part.spellings is None:
            completed += [current, part]
            current = _EMPTY
        elif len(current.spellings) * len(part.spellings) > MAX_SPELLINGS:
            completed.append(current)
            current = part
        else:
            current = _MatchInfo(
                frozenset(
                    left + right
                    for left in current.spellings
                    for right in part.spellings
                )
            )
    return (
        _MatchInfo(required=all_of(part.query() for part in [*completed, current]))
        if completed
        else current
    )


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(branch.spellings is not None for branch in branches):
        return _MatchInfo(frozenset().union(*(branch.spellings for branch in branches)))
    return _MatchInfo(required=any_of(branch.query() for branch in branches))


def _analyse_node(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_character_class([(opcode, value)])
        case syntax.IN:
            return _analyse_character_class(value)
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if max_count <= 3:
                return _analyse_alternation(
                    [
                        _analyse_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _MatchInfo(
                required=_analyse_sequence(list(body) * min(min_count, 3)).query()
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return _MatchInfo()


def _analyse_character_class(members: list[tuple]) -> _MatchInfo:
    if len(members) > 1 and (syntax.LITERAL, ord("[")) in members:
        raise ValueError("Java may read this as a nested class")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _MatchInfo()
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(first < ord(" ") or last > ord("~") for first, last in ranges):
        return _MatchInfo()
    lowercase_chars = frozenset(
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    )
    return (
        _MatchInfo(lowercase_chars)
        if len(lowercase_chars) <= MAX_CLASS_SIZE
        else _MatchInfo()
    )
