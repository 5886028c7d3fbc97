"""Test the semantics of each analysis on small inputs."""

import pytest

from spindlewatch.analyses import outliers, precursors, summaries, timeline, wear
from spindlewatch.operators.events import numbered_events
from spindlewatch.plans.analysis_suite import run_analyses
from spindlewatch.plans.exploration import write_exploration_report
from tests.made_up import make_failure, make_dataframe, reading


@pytest.fixture
def readings(spark):
    return lambda *rows: make_dataframe(spark, "sensor_readings", list(rows))


def collect_column(df, column, order_by="udi"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def test_last_consecutive_failure_is_labelled_no_change(readings):
    df = readings(
        *(
            reading(udi, machine_failure=label)
            for udi, label in enumerate([0, 1, 1, 1, 0])
        )
    )
    assert collect_column(timeline.failure_transitions(df), "transition") == [
        "NO_CHANGE",
        "FAILURE_START",
        "FAILURE_CONTINUES",
        "NO_CHANGE",
        "STOP",
    ]


def test_event_requires_failure_label_and_mode_flag(readings):
    events_df = numbered_events(
        readings(
            make_failure(9, "hdf", "twf"),
            make_failure(2),
            reading(3, osf=1),
            make_failure(4, "rnf"),
        ),
        10,
    )
    assert sorted(
        (row.event_id, row.udi, row.failure_type) for row in events_df.collect()
    ) == [
        (11, 4, "RNF"),
        (12, 9, "TWF"),
        (13, 9, "HDF"),
    ]


def test_pre_failure_windows_are_range_based_and_last_healthy_readings_are_row_based(
    readings,
):
    df = readings(
        reading(9),
        reading(10),
        make_failure(15),
        reading(18, product_id="L2"),
        reading(19),
        make_failure(20, "pwf"),
    )
    assert collect_column(
        precursors.pre_failure_windows(df), "steps_before_failure"
    ) == [10, 1]
    assert collect_column(
        precursors.pre_failure_readings(df), "pre_udi", "pre_udi"
    ) == [10, 18, 19]
    assert collect_column(
        precursors.last_healthy_readings(df), "pre_udi", "recency"
    ) == [19, 10, 9]
    assert collect_column(
        precursors.last_healthy_readings(df, 2, key="type"), "pre_udi", "recency"
    ) == [19, 18]


def test_power_is_binned_after_rounding_twice(readings):
    df = readings(reading(1, torque_nm=44.6, rotational_speed_rpm=955))
    assert summaries.failure_rate_by_power(df).first().power_bin == 5


def test_power_band_is_configurable(readings):
    summary_df = summaries.power_band_summary(readings(reading(1)), band_kw=(7, 12))
    assert summary_df.first().power_category == "UNDERLOAD (<7000W)"


def test_top_wear_readings_include_all_ties(readings):
    df = readings(
        *(reading(udi, tool_wear_min=250 if udi < 25 else 10) for udi in range(40))
    )
    top_df = wear.top_wear_readings(df)
    assert collect_column(top_df, "wear_rank") == [1] * 25
    assert collect_column(top_df, "wear_quartile") == [1] * 10 + [2] * 10 + [3] * 5


def test_first_lifecycle_half_gets_extra_row_when_count_is_odd(readings):
    df = readings(*map(reading, [1, 2, 3, 4, 10**15]))
    assert collect_column(
        summaries.lifecycle_halves(df), "readings", "lifecycle_half"
    ) == [3, 2]


def test_constant_temperature_has_no_outliers(readings):
    df = readings(*(reading(udi, process_temp_k=310.1) for udi in range(777)))
    assert tuple(outliers.temperature_outlier_summary(df).first()) == (
        0,
        0.0,
        *[None] * 7,
    )


def test_failed_analysis_does_not_abort_suite(readings, folder):
    analyses = {
        "broken": lambda df: df.selectExpr(
            "assert_true(udi < 0, 'no luck') IS NULL AS never"
        ),
        "modes": summaries.failure_mode_share,
    }
    broken_result, modes_result = sorted(
        run_analyses(readings(reading(1)), folder, analyses).collect()
    )
    assert (
        broken_result.passed,
        broken_result.row_count,
        broken_result.column_count,
    ) == (False, None, None)
    assert "no luck" in broken_result.error
    assert (
        modes_result.passed,
        modes_result.row_count,
        folder.read("modes").count(),
    ) == (True, 5, 5)


def test_exploration_writes_all_reports(small_readings, folder):
    write_exploration_report(small_readings.drop("rnf"), folder)
    assert {row.column_name for row in folder.read("leakage_columns").collect()} == {
        "twf",
        "hdf",
        "pwf",
        "osf",
    }
    expected_counts = {
        "profile": 13,
        "class_balance": 2,
        "correlations": 100,
        "box_statistics": 8,
    }
    assert {
        name: folder.read(name).count() for name in expected_counts
    } == expected_counts
