import hashlib
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from spindlewatch.llm import queries, splices, winnowing
from spindlewatch.llm.winnowing import (
    BASE,
    SPREAD,
    STANDARD_WINNOWING,
    WinnowingSettings,
    fingerprint,
    with_fingerprints,
)
from tests.llm import made_up
from tests.llm.made_up import collect_column, make_documents, prose, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\0",
    "a",
    "Ab",
    "a" * 300,
    "ab" * 150,
    "😀é" * 40,
    *("x" + "y" * n for n in range(20, 68)),
]


def gram_hash(characters):
    value = (
        sum(
            ord(character) * pow(BASE, power, 2**64)
            for power, character in enumerate(characters)
        )
        % 2**64
    )
    return (value ^ value >> 32) * SPREAD % 2**64 >> 1


def reference_fingerprint(text, settings=STANDARD_WINNOWING):
    """Compute a fingerprint naively, hashing each k-gram and scanning each window independently."""
    normalized = [
        (pos, char.lower() if char.isascii() else char)
        for pos, char in enumerate(text or "")
        if char > " "
    ]
    chars = [char for _, char in normalized]
    hashes = [
        gram_hash(chars[i : i + settings.gram])
        for i in range(max(1, len(normalized) - settings.gram + 1))
    ]
    windows = [
        range(len(hashes))[i : i + settings.window]
        for i in range(max(1, len(hashes) - settings.window + 1))
    ]
    selected = (
        sorted({min(reversed(window), key=hashes.__getitem__) for window in windows})
        if normalized
        else []
    )
    return [hashes[i] for i in selected], [normalized[i][0] for i in selected]


def reference_jaccard(left, right):
    left = set(reference_fingerprint(left)[0])
    right = set(reference_fingerprint(right)[0])
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize(
    "settings",
    [
        STANDARD_WINNOWING,
        WinnowingSettings(1, 1),
        WinnowingSettings(2, 7),
        WinnowingSettings(5, 300),
    ],
)
def test_fingerprints_match_reference_across_block_and_step_boundaries(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(winnowing, "WINDOWS_PER_BLOCK", 97)
    monkeypatch.setattr(winnowing, "TEXT_BYTES_PER_STEP", 1500)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 20 * seed).title() for seed in range(12))]
    actual = collect_column(
        with_fingerprints(make_documents(spark, texts), settings), "fingerprint"
    )
    assert actual == [reference_fingerprint(text, settings) for text in texts]


def test_shared_passage_aligns_at_guarantee_threshold_and_never_matches_below_gram_size(
    spark,
):
    rng = random.Random(0)
    settings = STANDARD_WINNOWING

    def pad_randomly(passage, alphabet):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(2)
        )
        return prefix + passage + suffix, len(prefix)

    cases = []
    for length in [settings.guarantee, settings.gram - 1] * 100:
        passage = "".join(rng.choices("klmnoé😀", k=length))
        cases.append(
            (length, *pad_randomly(passage, "abcde"), *pad_randomly(passage, "vwxyz"))
        )
    pairs_df = table(
        spark, cases, "length int, one string, at int, other string, other_at int"
    )
    matches = winnowing.matching_positions(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    for row in pairs_df.withColumn("found", matches).collect():
        assert bool(row.found) == (row.length == settings.guarantee)
        for position, other_position in row.found:
            assert (
                0
                <= position - row.at
                == other_position - row.other_at
                <= row.length - settings.gram
            )


def test_fingerprint_covers_entire_long_text(spark):
    text = prose(1, 200_000).replace(" ", "")
    (actual,) = collect_column(
        with_fingerprints(make_documents(spark, [text])), "fingerprint"
    )
    positions = [-1, *actual.positions, len(text) - STANDARD_WINNOWING.gram + 1]
    assert all(
        0 < end - start <= STANDARD_WINNOWING.window
        for start, end in zip(positions, positions[1:])
    )
    assert actual.hashes[-5:] == reference_fingerprint(text[-500:])[0][-5:]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, fingerprint int, hashes int"
    df = table(
        spark, [(None, "A b", 1, 2), (None, "A b", 1, 2), (None, "ab\n", 1, 2)], schema
    )
    assert [row[2:] for row in with_fingerprints(df).collect()] == [
        (([gram_hash("ab")], [0]), 2)
    ] * 3
    assert with_fingerprints(df.limit(0)).collect() == []


def test_splices_adjacent_texts_across_partitions_with_null_and_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(splices, "TEXT_BYTES_PER_TASK", (100, 1000))
    rows = [(None if i % 50 == 0 else i // 3, f"é{i}" * (i % 7)) for i in range(600)]
    sorted_rows = sorted(
        set(rows), key=lambda row: (-1 if row[0] is None else row[0], digest(row[1]))
    )
    spliced_df = splices.spliced_texts(
        table(spark, rows + rows[:300], "doc_id long, text string")
    )
    assert sorted(
        spliced_df.select("doc_id", "text", "next_text").collect(),
        key=lambda row: str(tuple(row)),
    ) == sorted(
        ((*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)), key=str
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_winnowed_fingerprints_query_matches_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[:8],
        *(prose(seed, 30 + seed % 50) for seed in range(40)),
        prose(39, 69),
    ]
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    actual = sorted(
        queries.winnowed_fingerprints(
            spark, made_up.write_corpus({"documents": rows}, tmp_path)
        ).collect()
    )
    assert len(actual) == len(texts)
    for index, row in enumerate(actual):
        text, next_text = texts[index] or "", texts[index - 1] or ""
        spliced = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        serialized = [
            ",".join(
                f"{pos}:{value:X}" for value, pos in zip(*reference_fingerprint(doc))
            )
            for doc in (text, spliced)
        ]
        assert row[1:5] == (len(text), digest(spliced), *serialized)
        assert row[5:] == (
            reference_jaccard(text, spliced),
            reference_jaccard(text, next_text),
        )


def test_jaccard_is_one_third_for_half_overlap_and_zero_for_unrelated_text(
    spark, medium_data
):
    rows = (
        queries.winnowed_fingerprints(spark, medium_data)
        .select("near_edited", "near_next")
        .collect()
    )
    assert median(row.near_edited for row in rows) == pytest.approx(1 / 3, abs=0.04)
    assert median(row.near_next for row in rows) == 0
