"""Quality rules: a table of thresholds on length, symbol, stop-word and line ratios.

The table is compiled into one expression over the text, so the filter runs in the scan stage, without a shuffle
or a Python UDF. The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import bind, sanitized_text, with_fields

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on was with as be this by at are from or an not have has but they you we
    der die und in den von zu das mit sich für des auf im ist nicht dem eine ein als auch es an aus er sie nach
    de la le et les des un en du est que une pour dans qui au sur par pas avec il ce ne se plus sont à
    de la que el en y los se del las por un con para una no su es al a lo como más pero sus o
""".split()


@dataclass(frozen=True)
class Threshold:
    """A rule requiring ``low <= count / per <= high`` for texts with at least ``min_words`` words.

    ``count`` and ``per`` name count columns of ``with_quality``. Without ``per``, the bounds apply to the raw count.
    A ratio with a zero denominator never fails the rule.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = inf
    min_words: int = 0

    def broken(self, counts: Column) -> Column:
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (counts["n_words"] >= self.min_words) & ~value.between(
            self.low, self.high
        )


# Texts that fail these rules are unusable regardless of language or genre.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", low=3, high=10),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("capitals", "n_capitals", per="word_chars", high=0.4),
    Threshold("few_letters", "n_letter_words", per="n_words", low=0.7),
    Threshold("stutter", "n_echo_words", per="n_words", high=0.3),
    Threshold("few_stop_words", "n_stop_words", per="n_words", low=0.04, min_words=50),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def with_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts for each ``text``, the names of its ``failed_rules``, and a ``kept`` flag set if no rule failed.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored. The counts are:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_capitals`` (characters);
    * words that contain a letter (``n_letter_words``), match ``stop_words`` case-insensitively (``n_stop_words``),
      repeat the previous word (``n_echo_words``) or belong to a repeated 8-word window (``n_repeat_words``);
    * ``n_lines``, and lines that duplicate an earlier line (``n_dup_lines``), start with a bullet
      (``n_bullet_lines``) or end in an ellipsis (``n_ellipsis_lines``).

    Each row is evaluated independently on its full text. A null text is treated as empty, and therefore too short.
    Existing columns with the same names are replaced, and empty input returns no rows.
    """

    def apply_thresholds(counts: Column, names: Iterable[str]) -> Column:
        failed_rules = F.array_compact(
            F.array(*(F.when(rule.broken(counts), rule.name) for rule in thresholds))
        )
        return F.struct(
            *(counts[name].alias(name) for name in names),
            failed_rules.cast("array<string>").alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    def evaluate_quality(text: Column, words: Column, lines: Column) -> Column:
        counts = _text_counts(
            text, words, lines, sorted({word.lower() for word in stop_words})
        )
        counts_struct = F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return bind(
            counts_struct, lambda bound_counts: apply_thresholds(bound_counts, counts)
        )

    return with_fields(documents, _bind_words_and_lines(evaluate_quality))


def _bind_words_and_lines(body: Callable[[Column, Column, Column], Column]) -> Column:
    def split_text(text: Column) -> Column:
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return bind(F.array(words, lines), lambda parts: body(text, parts[0], parts[1]))

    return bind(sanitized_text(), split_text)


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}\S*")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(stop_words))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have no repeated windows, so the exact comparison only runs when there are duplicate window hashes.
    """
    window_count = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), window_count - 1)

    def get_window_items(values: Column, start: Column) -> list[Column]:
        """Index each element directly, since ``slice`` in a lambda would copy the whole array for every window."""
        return [values[start + offset] for offset in range(REPEAT_WINDOW)]

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(*get_window_items(word_hashes, start))
        )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window_items(words, start)).alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        lengths = F.transform(
            repeats,
            lambda start, i: F.least(
                F.get(repeats, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    hashes = bind(F.transform(words, lambda word: F.crc32(word)), hash_windows)
    return (
        F.when(window_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == window_count, 0)
        .otherwise(
            bind(
                bind(
                    F.sort_array(F.transform(starts, build_window)), find_repeat_starts
                ),
                count_covered_words,
            )
        )
    )
