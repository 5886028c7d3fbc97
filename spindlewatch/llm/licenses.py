"""Licence detection by sentence matching, in a single projection with no shuffle.

Each text is split into sentences, which are normalised and matched against known licence sentence patterns. The
resulting sequence of pattern names is then matched against ordered rules. Based on German, Manabe and Inoue,
"A Sentence-Matching Method for Automatic License Identification of Source Code Files" (2010).
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import bind, literal, sanitized_text, with_fields
from spindlewatch.llm.license_rules import (
    NEGATED_GRANT,
    GRANTED_UNDER,
    RULES,
    SENTENCES,
    UNKNOWN_SENTENCE,
    USAGES,
    SentencePattern,
    LicenseRule,
)

# Split on terminal punctuation (except in "v. 2") or a line with no letters or digits. Notices are line-wrapped,
# so a newline alone is not a sentence boundary.
SENTENCE_END = r"(?<!\bv)[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"
NEGATION = r"\b(?:not|never|no longer|cannot|\w+n t)(?: be| been| being| yet| (?!only)\w+ly){0,2}"
# Applied in order to a lower-cased sentence: expand short licence names that end a phrase, strip punctuation and
# comment markers, and normalise versions and negated grants.
REWRITES = (
    (r"\b(mit|isc)\b(?![ \t]+\p{L})", "$1 license "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?:\b|(?<=gpl))v ?(?=\d)", " version "),
    (r" +", " "),
    (f"{NEGATION} {GRANTED_UNDER}", NEGATED_GRANT),
)


def with_licenses(
    documents: DataFrame,
    patterns: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licences in ``text`` and add the following columns.

    * ``licenses``: the distinct identifiers of the detected licences, in rule order;
    * ``license_usage``: their most restrictive usage category, or ``unknown`` if none was detected;
    * ``license_sentences``: the names of the matched sentence patterns in text order, as supporting evidence.

    Each row is scanned independently and in full. A null or empty text has no licences. Existing columns with the
    same names are overwritten, and empty input produces empty output.
    """

    def detect_licenses(names: Column) -> Column:
        known_names = F.array_remove(names, UNKNOWN_SENTENCE)
        rule_matches = F.when(
            F.size(known_names) > 0, _matched_rules(names, rules)
        ).otherwise(F.array())
        return bind(
            rule_matches, lambda matches: _license_summary(matches, known_names)
        )

    def label_sentences(text: Column) -> Column:
        def match_sentence(sentence: Column) -> Column:
            names = bind(
                _normalise_sentence(sentence),
                lambda normalised: _match_sentence_names(normalised, patterns),
            )
            return F.when(_has_keyword(sentence, patterns), names).otherwise(
                F.array(F.lit(UNKNOWN_SENTENCE))
            )

        ordered_names = F.flatten(
            F.transform(F.split(text, SENTENCE_END), match_sentence)
        )
        return F.when(_has_keyword(text, patterns), ordered_names).otherwise(F.array())

    normalised_text = F.replace(
        F.lower(sanitized_text()), F.lit("licenc"), F.lit("licens")
    )
    return with_fields(
        documents, bind(bind(normalised_text, label_sentences), detect_licenses)
    )


def _has_keyword(text: Column, patterns: Iterable[SentencePattern]) -> Column:
    keywords = sorted(
        {keyword for pattern in patterns for keyword in pattern.keywords.split()}
    )
    return reduce(or_, map(text.contains, keywords))


def _normalise_sentence(sentence: Column) -> Column:
    return F.trim(
        reduce(
            lambda text, rewrite: F.regexp_replace(text, *rewrite), REWRITES, sentence
        )
    )


def _match_sentence_names(
    normalised: Column, patterns: Sequence[SentencePattern]
) -> Column:
    """Return matching pattern names from left to right. Several may match, as notices often omit full stops."""

    def locate_pattern(sentence_pattern: SentencePattern) -> Column:
        position = F.regexp_instr(
            normalised, F.lit(rf"\b(?:{sentence_pattern.pattern})\b")
        )
        return F.struct(
            position.alias("place"), F.lit(sentence_pattern.name).alias("name")
        )

    matches = F.sort_array(
        F.filter(F.array(*map(locate_pattern, patterns)), lambda x: x["place"] > 0)
    )["name"]
    return bind(
        matches,
        lambda names: F.when(F.size(names) > 0, names).otherwise(
            F.array(F.lit(UNKNOWN_SENTENCE))
        ),
    )


def _matched_rules(names: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence names and return those that match. A match consumes its sentences."""
    rules_schema = "array<struct<license string, strictness int, pattern string, fallback boolean>>"
    rule_records = [
        {
            "license": rule.license,
            "strictness": USAGES.index(rule.usage),
            "pattern": rule.sequence_pattern(),
            "fallback": rule.fallback,
        }
        for rule in rules
    ]

    def make_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matches = acc["rest"], acc["found"]
        is_match = (~rule["fallback"] | (F.size(matches) == 0)) & F.regexp_like(
            remaining, rule["pattern"]
        )
        updated = make_state(
            F.regexp_replace(remaining, rule["pattern"], F.lit("<>")),
            F.array_append(matches, rule),
        )
        return F.when(is_match, updated).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(names, "><"), F.lit(">"))
    return F.aggregate(
        literal(rule_records, rules_schema),
        make_state(sequence, literal([], rules_schema)),
        apply_rule,
    )["found"]


def _license_summary(matches: Column, known_names: Column) -> Column:
    usage = F.get(F.lit(list(USAGES)), F.array_max(matches["strictness"]))
    return F.struct(
        F.array_distinct(matches["license"]).alias("licenses"),
        F.coalesce(usage, F.lit("unknown")).alias("license_usage"),
        known_names.alias("license_sentences"),
    )
