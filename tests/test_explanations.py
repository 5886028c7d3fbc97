import numpy as np
import pyarrow as pa
import pytest
from spindlewatch.models.bundle import load_bundles
from spindlewatch.models.inputs import CLASSIFIER
from spindlewatch.queries import scoring
from spindlewatch.sources.storage import read_table
from tests import brute_force


def load_stored_bundle(spark, data_dir, model):
    return load_bundles(read_table(spark, data_dir, "model_bundles"), model)[0]


def test_attribution_error_decreases_with_more_evaluations(spark, small_data):
    errors = {
        row.method: row.relative_error
        for row in scoring.attribution_accuracy(spark, small_data).collect()
    }
    assert 0 < errors["kernel_500"] < errors["kernel_100"] < 0.5
    assert 0 < errors["paired_orders_4"] < errors["paired_orders_1"] < 0.5


def test_permutation_importance_matches_in_memory_reference(
    spark, medium_data, medium_readings
):
    forest = load_stored_bundle(spark, medium_data, "forest")
    df = medium_readings.select(
        "machine_failure",
        *(spec.scaled().alias(spec.feature) for spec in forest.inputs)
    )
    labels, *inputs = (column.to_numpy() for column in df.toArrow().columns)
    inputs = np.array(inputs)
    scorer = forest.scorer()
    rng = np.random.default_rng(0)
    baseline = brute_force.average_precision(labels, scorer(inputs).round(9))

    importances = scoring.permutation_importance(spark, medium_data).collect()
    assert len(importances) == 12
    for row in importances:
        feature_mask = np.array(
            [[spec.predictor == row.feature] for spec in forest.inputs]
        )
        permuted = np.where(feature_mask, rng.permutation(inputs, axis=1), inputs)
        pr_auc_drop = baseline - brute_force.average_precision(labels, scorer(permuted))
        assert row.baseline_pr_auc == pytest.approx(baseline, abs=1e-12)
        assert row.importance_mean == pytest.approx(pr_auc_drop, abs=0.015)
        assert 0 < row.importance_std < 0.015


@pytest.mark.parametrize("model", ["forest", "network"])
def test_swap_scores_match_full_rescoring(spark, small_data, model):
    bundle = load_stored_bundle(spark, small_data, model)
    groups = np.minimum(np.arange(len(bundle.inputs)), 9)
    original, *donors = np.random.default_rng(0).normal(size=(3, len(groups), 1500))
    scorer = bundle.scorer()
    expected = [
        [
            scorer(np.where(groups[:, None] == group, donor, original))
            for group in range(10)
        ]
        for donor in donors
    ]
    np.testing.assert_allclose(
        scorer.with_swaps(original, np.array(donors), groups), expected, atol=1e-12
    )


def test_leaf_set_swap_scores_match_tree_traversal(spark, small_data, monkeypatch):
    forest = load_stored_bundle(spark, small_data, "forest")
    groups = np.minimum(np.arange(len(forest.inputs)), 11)
    thresholds = [
        node["cut"] for tree in forest.trees for node in tree if node["cut"] is not None
    ]
    inputs = np.random.default_rng(0).choice(thresholds, size=(3, len(groups), 1500))
    leaf_set_scores = forest.scorer().with_swaps(inputs[0], inputs[1:], groups)
    monkeypatch.setattr("spindlewatch.models.scorer.MAX_WORDS_PER_TREE", 0)
    np.testing.assert_allclose(
        leaf_set_scores,
        forest.scorer().with_swaps(inputs[0], inputs[1:], groups),
        atol=1e-12,
    )
