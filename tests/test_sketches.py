"""Test that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest
from spindlewatch.operators import sketches
from spindlewatch.sources.storage import read_table


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)


def assert_ranks_within_tolerance(estimates, source_pdf):
    for row in estimates:
        values = source_pdf[source_pdf.machine_failure == row.machine_failure][
            row.feature
        ].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert row.estimate is None
            continue
        assert np.sum(values < row.estimate) <= (row.fraction + 0.001) * len(values) + 1
        assert (
            np.sum(values <= row.estimate) >= (row.fraction - 0.001) * len(values) - 1
        )


def assert_auc_within_tolerance(approx_df, exact_df):
    for approx, exact in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert (approx.model, approx.row_count, approx.failures) == (
            exact.model,
            exact.row_count,
            exact.failures,
        )
        assert approx.roc_auc == pytest.approx(exact.roc_auc, abs=0.001)
        assert approx.pr_auc == pytest.approx(exact.pr_auc, abs=0.007)


def test_quartiles_stay_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "int(id % 25 = 0) AS machine_failure",
        "exp(3 * randn(1)) AS skewed",
        "id AS rising",
        "double(NULL) AS absent",
    )
    estimates_df = sketches.estimate_quartiles(
        df, ["skewed", "rising", "absent"], ["machine_failure"]
    )
    assert estimates_df.count() == 18
    assert_ranks_within_tolerance(estimates_df.collect(), df.toArrow().to_pandas())


def test_machine_counts_stay_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id div 2) AS product_id",
        "if(id % 2 = 0, 'L', 'H') AS type",
        "int(id % 20 = 0) AS machine_failure",
    )
    for row in sketches.estimate_machine_counts(df).collect():
        assert row.machines == pytest.approx(300_000, rel=0.03)
        assert row.failing_machines == pytest.approx(
            0 if row.type == "H" else 30_000, rel=0.03
        )
