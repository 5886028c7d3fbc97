import random

import regex
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.quality import STOP_WORDS, Threshold, with_quality
from tests.llm import made_up
from tests.llm.made_up import collect_column, prose


def test_quality_metrics_match_hand_computed_values(spark):
    text = "The cat# sat\n\n- go go 42...\n \nThe cat# sat\n😀\u00a0É"
    row = (
        with_quality(made_up.make_documents(spark, [text]))
        .drop("doc_id", "text", "failed_rules")
        .first()
    )
    assert row.asDict() == {
        "n_words": 11,
        "word_chars": 33,
        "n_symbols": 2,
        "n_capitals": 3,
        "n_letter_words": 9,
        "n_stop_words": 2,
        "n_echo_words": 1,
        "n_repeat_words": 0,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
        "kept": False,
    }


def test_repeated_ngram_word_count_matches_brute_force(spark):
    def count_repeated_words(words):
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        return len(
            {
                start + k
                for start, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for k in range(8)
            }
        )

    rng = random.Random(0)
    word_lists = [
        ["a"] * 8,
        ["a"] * 9,
        *(rng.choices("ab", k=rng.randint(0, 60)) for _ in range(200)),
    ]
    metrics_df = with_quality(made_up.make_documents(spark, map(" ".join, word_lists)))
    assert collect_column(metrics_df, "n_repeat_words") == list(
        map(count_repeated_words, word_lists)
    )


def test_quality_metrics_match_reference(spark):
    def compute_metrics(text):
        words = regex.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        return {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_capitals": sum(map(str.isupper, text)),
            "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
            "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
            "n_echo_words": sum(
                word == next_word for word, next_word in zip(words, words[1:])
            ),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_bullet_lines": sum(
                bool(regex.match(r"(?a)\s*[-*•]\s", line)) for line in lines
            ),
            "n_ellipsis_lines": sum(
                line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
            ),
        }

    rng, parts = random.Random(0), [
        *"  \n\n\t\r\v\u00a0#<É😀7…•",
        "The ",
        "und ",
        "go go ",
        "- ",
        "* ",
        "...",
        "\nx\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    rows = sorted(
        with_quality(made_up.make_documents(spark, texts))
        .select("doc_id", *compute_metrics(""))
        .collect()
    )
    assert [row[1:] for row in rows] == [
        tuple(compute_metrics(text).values()) for text in texts
    ]


def test_each_rule_flags_only_its_target_defect(spark):
    # Deliberately corrupted variants of a single synthetic text.
    words = prose(1).split()
    lines = [" ".join(words[start : start + 8]) for start in range(0, 80, 8)]
    texts = {
        "too_short": prose(1, 19),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": " ".join(words) + "#" * 9,
        "capitals": " ".join(words).upper(),
        "few_letters": " ".join([*words, *map(str, range(1000, 1040))]),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": " ".join(words) + "\nsee also" * 4,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "... \r\n".join(lines),
    }
    borderline_valid_texts = [prose(1, 20), " ".join(words) + "#" * 8]
    df = with_quality(
        made_up.make_documents(
            spark, [*texts.values(), *borderline_valid_texts, None, ""]
        )
    )
    assert collect_column(df, "failed_rules") == [
        *([name] for name in texts),
        [],
        [],
        ["too_short"],
        ["too_short"],
    ]


def test_custom_thresholds_overwrite_conflicting_columns_and_preserve_others(spark):
    input_df = made_up.make_documents(spark, ["a b", "a b c"]).withColumns(
        {"kept": F.lit("old"), "a.b": F.lit(1)}
    )
    result_df = with_quality(input_df, [Threshold("too_long", "n_words", high=2)])
    assert collect_column(result_df, "kept") == [True, False]
    assert (
        result_df.columns[:4] == input_df.columns
        and result_df.columns.count("kept") == 1
    )


def test_quality_verdicts_match_labels(spark, medium_data, sample_labels):
    rows = [
        row
        for row in queries.quality_verdicts(spark, medium_data).collect()
        if row.doc_id in sample_labels
    ]
    assert all(
        row.kept == sample_labels[row.doc_id]["quality"]
        for row in rows
        if not row.base_failed
    )
