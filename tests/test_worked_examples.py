"""Test queries on small tables against hand-calculated expected values."""

import math

import pytest

from spindlewatch.models.bundle import ModelBundle
from spindlewatch.models.inputs import Input
from spindlewatch.models.scoring import machine_risk_ranking, model_metrics
from spindlewatch.queries import evaluation, quality
from tests.made_up import (
    make_feed_rows,
    make_failure,
    make_dataframe,
    reading,
    write_tables,
)

# The feed is deliberately corrupted.
FEED = [
    make_failure(1, "hdf"),
    make_failure(1, "hdf"),
    make_failure(1, "hdf", "pwf", type="M"),
    reading(2, torque_nm=math.nan, twf=2),
    reading(2, torque_nm=None, twf=2),
    reading(None, product_id="H2", type="h"),
    reading(None, product_id="H2", type=None),
]
# Rows are (split, label, score). On the validation split, 0.6 is the highest threshold with minimum cost.
SCORES = [
    ("validation", 1, 0.6),
    ("validation", 0, 0.1),
    ("test", 1, 0.8),
    ("test", 1, 0.5),
    ("test", 0, 0.5),
    ("test", 0, 0.6),
    ("test", 0, 0.0),
    ("test", None, 0.9),
]
LEAF = dict.fromkeys(["input_no", "cut", "low", "high"])
STUMP = [
    {"input_no": 0, "cut": 50.0, "low": 1, "high": 2, "probability": None},
    LEAF | {"probability": 0.25},
    LEAF | {"probability": 0.75},
]
HIGH_TORQUE_ALARM = ModelBundle(
    "forest", [Input("torque_nm", 0.0)], threshold=0.75, trees=[STUMP]
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    score_log = [
        dict(zip(("split", "label", "score"), row), udi=udi, model="m")
        for udi, row in enumerate(SCORES)
    ]
    tables = {
        "reading_feed": make_feed_rows(FEED),
        "score_log": score_log + score_log[2:3],
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        make_failure(1, product_id="A", torque_nm=60.0),
        reading(2, product_id="B", torque_nm=60.0),
        make_failure(3, product_id="A", torque_nm=50.0, tool_wear_min=7),
        reading(4, product_id="C"),
        reading(5, product_id="C"),
    ]
    return make_dataframe(spark, "sensor_readings", rows)


def test_duplicate_keys(spark, data_dir):
    assert sorted(quality.duplicate_keys(spark, data_dir).collect()) == [
        ("event", "1:HDF", 3, 2),
        ("machine", "L1", 2, 2),
        ("reading", "1", 3, 2),
        ("reading", "2", 2, 2),
    ]


def test_constraint_violations(spark, data_dir):
    rules = quality.constraint_violations(spark, data_dir).collect()
    assert len(rules) == 22
    assert sorted(rule for rule in rules if rule[1:] != (0, None)) == [
        ("domain:twf", 2, 4),
        ("domain:type", 1, 6),
        ("not_null:torque_nm", 2, 4),
        ("not_null:type", 1, 7),
        ("not_null:udi", 2, 6),
        ("unique:udi", 3, 2),
    ]


def test_curve_points(spark, data_dir):
    assert sorted(evaluation.curve_points(spark, data_dir).collect(), reverse=True) == [
        ("m", 0.8, 1, 0, 1, 1 / 2, 0, 2 / 5),
        ("m", 0.6, 1, 1, 1 / 2, 1 / 2, 1 / 3, 2 / 5),
        ("m", 0.5, 2, 2, 1 / 2, 1, 2 / 3, 2 / 5),
        ("m", 0.0, 2, 3, 2 / 5, 1, 1, 2 / 5),
    ]


def test_per_class_report(spark, data_dir):
    expected = {"0": (2 / 3, 3), "1": (1 / 2, 2), "accuracy": (3 / 5, 5)}
    expected |= {"macro avg": (7 / 12, 5), "weighted avg": (3 / 5, 5)}
    assert {
        row.entry: row[2:]
        for row in evaluation.per_class_report(spark, data_dir).collect()
    } == {
        entry: pytest.approx((rate, rate, rate, support))
        for entry, (rate, support) in expected.items()
    }


def test_score_histogram(spark, data_dir):
    bins = sorted(evaluation.score_histogram(spark, data_dir).collect())
    expected = [
        (0, 0, 0.0, 0.01, 1, 100 / 3),
        (0, 50, 0.5, 0.01, 1, 100 / 3),
        (0, 59, 0.59, 0.01, 1, 100 / 3),
        (1, 0, 0.5, 0.005, 1, 100),
        (1, 59, 0.795, 0.005, 1, 100),
    ]
    assert len(bins) == 120
    assert [row[1:] for row in bins if row.row_count] == list(
        map(pytest.approx, expected)
    )


def test_machine_risk_ranking(readings):
    assert sorted(machine_risk_ranking(readings, HIGH_TORQUE_ALARM).collect()) == [
        ("A", 3, 7, 2, 0.25, 0, 3),
        ("B", 2, 100, 0, 0.75, 1, 1),
        ("C", 5, 100, 0, 0.25, 0, 2),
    ]


def test_model_metrics(readings):
    (metrics,) = model_metrics(readings, [HIGH_TORQUE_ALARM]).drop("model").collect()
    confusion_matrix = {
        "true_negatives": 2,
        "false_positives": 1,
        "false_negatives": 1,
        "true_positives": 1,
    }
    rates = dict.fromkeys(["precision", "recall", "f1", "false_negative_rate"], 1 / 2)
    aucs = {"roc_auc": 3.5 / 6, "pr_auc": (1 / 2 + 2 / 5) / 2}
    assert metrics.asDict() == pytest.approx(
        {"threshold": 0.75, "business_cost": 11} | confusion_matrix | rates | aucs
    )
