"""The insults in this file are synthetic test data and target fictional creatures."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from spindlewatch.llm.toxicity import (
    PASSAGE_STRIDE,
    STEM_LETTERS,
    TERM_BITS,
    fit_toxicity,
    with_toxicity,
)
from spindlewatch.sources.storage import read_table
from tests.llm import made_up
from tests.llm.made_up import collect_column, prose, table


def fit_model(spark, examples, **options):
    df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(examples)],
        "doc_id long, text string, toxic int",
    )
    return fit_toxicity(df, df, **options)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([2, 5, 9]), 0.3, rng.normal(size=3), rng.normal(size=(4, 3))
    )
    values = rng.normal(size=3)
    rows = SparseRows(
        2, np.ones(4, int), np.array([2, 5, 9, 11]), np.append(values, 7.0)
    )
    interaction_sum = np.triu(
        model.factors.T @ model.factors * np.outer(values, values), 1
    ).sum()
    log_odds = np.array([0.3, 0.3 + model.weights @ values + interaction_sum])
    np.testing.assert_allclose(model.probabilities(rows), 1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_when_single_terms_are_uninformative(spark):
    """Labels follow an XOR pattern: insulting a group or praising cruelty is toxic; the other two pairs are not."""
    rng = random.Random(0)

    def make_example(seed):
        is_negative = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        words = [
            "vile" if is_negative else "lovely",
            "gnomes" if targets_group else "cruelty",
        ]
        return " ".join([prose(seed, 12, "ka lo mi ren"), *words]), int(
            is_negative == targets_group
        )

    train_examples = list(map(make_example, range(1000)))
    held_out_df = table(
        spark, map(make_example, range(1000, 1400)), "text string, toxic int"
    )

    def compute_accuracy(settings):
        rows = with_toxicity(
            held_out_df, fit_model(spark, train_examples, training=settings)
        ).collect()
        return np.mean([(row.toxicity >= 0.5) == row.toxic for row in rows])

    assert compute_accuracy(TrainingSettings()) > 0.95
    assert compute_accuracy(TrainingSettings(factor_rate=0)) < 0.8


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    examples = [
        (prose(seed, 20) + " vile" * (seed % 2), seed % 2) for seed in range(200)
    ]
    model = fit_model(
        spark, [*examples, *examples, (None, 1), ("unsure", None), ("odd", 7)]
    )
    texts = [None, "", "?!", prose(500, 30_000), prose(500, 30_000) + " VILE!" * 3000]
    scored_df = with_toxicity(
        made_up.make_documents(spark, texts).withColumn("toxicity", F.lit("old")), model
    )
    null_score, empty_score, punctuation_score, clean_score, toxic_score = (
        collect_column(scored_df, "toxicity")
    )
    assert 0 <= null_score == empty_score == punctuation_score < 0.5
    assert 0 <= clean_score < 0.5 <= toxic_score <= 1


@pytest.mark.parametrize(
    ("examples", "toxic"), [([], False), ([("a", 0)], False), ([("a", 1)], True)]
)
def test_scores_are_constant_for_empty_or_single_class_training_data(
    spark, examples, toxic
):
    model = fit_model(spark, examples)
    (score,) = set(
        collect_column(
            with_toxicity(made_up.make_documents(spark, ["a", "b c"]), model),
            "toxicity",
        )
    )
    assert (score >= 0.5) == toxic


def test_ranks_held_out_documents_accurately_without_label_leakage(
    spark, medium_data, sample_documents, sample_labels, tmp_path
):
    rows = sorted(queries.toxicity_scores(spark, medium_data).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in rows
    ]
    held_out = {
        row.doc_id: row for row in rows if row.held_out and row.doc_id in sample_labels
    }
    clean, toxic = (
        [row for key, row in held_out.items() if sample_labels[key]["toxic"] == label]
        for label in (0, 1)
    )
    assert (
        np.mean(
            [
                toxic_row.score > clean_row.score
                for toxic_row in toxic
                for clean_row in clean
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row.predicted for row in toxic]) > 0.6
        and np.mean([row.predicted for row in clean]) < 0.03
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (key in held_out)}
        for key, row in sample_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample_documents[::-1]), tmp_path / "documents.parquet"
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == rows


@pytest.fixture(scope="module")
def sample_machine(spark, medium_data):
    return fit_toxicity(
        *(read_table(spark, medium_data, name) for name in ("documents", "labels"))
    )


def reference_toxicity(model, text):
    """Score each passage with an explicit sum of pairwise term interactions and return the highest probability."""
    words = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    window_size = 2 * PASSAGE_STRIDE
    scores = []
    for start in range(0, max(1, len(words) - PASSAGE_STRIDE), PASSAGE_STRIDE):
        terms = (
            term
            for word in words[start : start + window_size]
            for term in {word, word[:STEM_LETTERS]}
        )
        counts = Counter(
            xxhash.xxh3_64_intdigest(term.encode()) % 2**TERM_BITS for term in terms
        )
        feature_mask = np.isin(model.features, list(counts))
        values = np.sqrt(
            [
                counts[term_hash] / window_size
                for term_hash in model.features[feature_mask]
            ]
        )
        factors = model.factors[:, feature_mask] * values
        scores.append(
            model.bias
            + model.weights[feature_mask] @ values
            + np.triu(factors.T @ factors, 1).sum()
        )
    return 1 / (1 + np.exp(-max(scores)))


def test_scores_match_reference(spark, sample_machine, sample_documents):
    texts = ["", *(row["text"] for row in sample_documents[:150])]
    scores = collect_column(
        with_toxicity(made_up.make_documents(spark, texts), sample_machine), "toxicity"
    )
    np.testing.assert_allclose(
        scores, [reference_toxicity(sample_machine, text) for text in texts], atol=1e-5
    )


def test_detects_toxic_text_padded_with_clean_text(
    spark, sample_machine, sample_documents, sample_labels
):
    clean, toxic = (
        [
            row["text"]
            for row in sample_documents
            if sample_labels.get(row["doc_id"], {}).get("toxic") == label
        ]
        for label in (0, 1)
    )
    padding = " ".join(" ".join(clean).split()[:10_000])

    def get_flag_rate(texts):
        scores = collect_column(
            with_toxicity(made_up.make_documents(spark, texts), sample_machine),
            "toxicity",
        )
        return np.mean([score >= 0.5 for score in scores])

    assert get_flag_rate([padding]) == 0
    assert (
        get_flag_rate([f"{padding} {text} {padding}" for text in toxic])
        >= get_flag_rate(toxic) - 0.05
        > 0.85
    )
