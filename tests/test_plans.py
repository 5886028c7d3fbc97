"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from spindlewatch.queries import analyses, evaluation, preparation, scoring


@pytest.fixture
def plan(spark, medium_data, capsys):
    def explain(query):
        query(spark, medium_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        analyses.failure_signals,
        analyses.failure_transitions,
        analyses.failure_rolling_avgs,
        preparation.machine_history_features,
    ],
)
def test_sequence_queries_shuffle_once_by_partition_id(plan, query):
    assert re.findall(r"Exchange (\w+)", plan(query)) == [
        "shufflepartitionidpassthrough"
    ]


@pytest.mark.parametrize(
    "query",
    [
        analyses.wear_ranking,
        analyses.last_healthy_readings,
        analyses.pre_failure_readings,
        evaluation.curve_points,
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(plan, query):
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan(query))


def test_lookback_joins_on_skewed_key_and_block(plan):
    assert re.search(r"Join \[type#\d+, _block#", plan(analyses.pre_failure_readings))


def test_folds_are_assigned_without_a_shuffle(plan):
    assert "Exchange" not in plan(preparation.stratified_folds)


def test_outlier_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(process_temp_k,31",
        plan(analyses.temperature_outliers),
    )


def test_summary_prunes_unused_columns(plan):
    assert "struct<product_id:string,type:string,machine_failure:int>" in plan(
        analyses.failure_rate_by_type
    )


def test_model_is_evaluated_once_per_row(plan):
    assert plan(scoring.reconstruction_errors).count("ArrowEvalPython") == 1
