"""Detect and redact credentials in text using only Spark expressions.

A trigram index prefilters the candidate texts for each rule, and only those are matched against the rule's
regular expression. A rule without required trigrams is matched against every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import (
    bind,
    prefix_scan,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from spindlewatch.llm.joins import MAX_BROADCAST_ROWS
from spindlewatch.llm.trigrams import (
    ANY_TEXT,
    search,
    text_key,
    trigram_index,
    trigram_query,
)
from spindlewatch.session import checkpoint_dataframe

PLACEHOLDER = "[REDACTED]"
SPAN_FIELDS = ("kind", "start", "end")


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    Non-overlapping matches are found from left to right. Matches whose capture ``group`` has fewer than
    ``min_length`` characters are then dropped. The span of a secret is the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic credential patterns: an assignment, an access key id and a long hexadecimal number.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A PEM key is matched through its END line, regardless of escaping or indentation. If that line is missing, the
# match extends over consecutive headers, long Base64 runs and short Base64 runs that end a line.
_KEY_LABEL = r"[A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_KEY_LINE = r"""[A-Z][A-Za-z-]{1,20}: [^\r\n\\"']*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"'])"""
_TRUNCATED_KEY = rf"""(?:(?:\\++[nrt]?+|[\s"',+#*>])*+(?:{_KEY_LINE}))*+"""
# The publicly documented formats of common tokens and keys.
RULES = (
    *BASE_RULES,
    SecretRule(
        "github", r"(?<!\w)(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]{3,}@"),
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
    ),
)


def with_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans, to rows with ``doc_id`` and ``text``.

    Offsets are 0-based code point positions and ``end`` is exclusive. Spans are sorted by start, then by rule order;
    spans from different rules may overlap. A null or empty text has no secrets. Each row is scanned independently,
    so ids may be null or duplicated. ``index`` may be a precomputed ``trigram_index`` of the same documents. An
    existing ``secrets`` column is replaced, and empty input returns no rows.

    Text is never shuffled. Up to ``max_broadcast_rows`` candidates are broadcast. If the index returns more, the same
    trigram queries are evaluated directly against each row's text instead.
    """
    queries = {
        f"rule_{rank}": trigram_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    prefilters = {name: query for name, query in queries.items() if query != ANY_TEXT}
    flags_col = unique_column_name(documents)

    def evaluate_prefilters(lower_text: Column) -> Column:
        return F.struct(
            *(
                query.holds(lower_text.contains).alias(name)
                for name, query in prefilters.items()
            )
        )

    if prefilters:
        hits = checkpoint_dataframe(
            search(trigram_index(documents) if index is None else index, prefilters)
        )
        if hits.count() <= max_broadcast_rows:
            candidates = F.broadcast(hits.select(F.struct("*").alias(flags_col)))
            documents = documents.join(
                candidates, text_key() == F.col(flags_col)["text_key"], "left"
            )
        else:
            documents = documents.withColumn(
                flags_col, bind(F.lower(sanitized_text()), evaluate_prefilters)
            )

    def find_spans(text: Column) -> Column:
        spans_by_rule = [
            F.when(
                F.col(flags_col)[name] if name in prefilters else F.lit(True),
                _verified_spans(text, rule, rank),
            )
            for rank, (name, rule) in enumerate(zip(queries, rules))
        ]
        sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*(span[name].alias(name) for name in SPAN_FIELDS)),
        )

    return with_fields(
        documents, F.struct(bind(sanitized_text(), find_spans).alias("secrets"))
    ).drop(flags_col)


def _verified_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the rule's spans, or null if nothing matches. End offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            prefix_scan(lengths, lambda acc, length: acc + length), matches, build_span
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        valid_spans = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

    def build_span(end: Column, match: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return bind(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def redacted(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace the ``secrets`` spans in ``text`` with ``placeholder``, merging overlapping and adjacent spans.

    A null text returns null.
    """

    def replace_spans(max_ends: Column) -> Column:
        def redact(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = text.substr(prev_end + 1, span["start"] - prev_end)
            return F.when(
                (i == 0) | (span["start"] > prev_end), F.concat(gap, F.lit(placeholder))
            )

        return F.concat(
            F.array_join(F.transform(secrets, redact), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    return F.when(
        F.size(secrets) > 0,
        bind(prefix_scan(secrets["end"], F.greatest), replace_spans),
    ).otherwise(text)
