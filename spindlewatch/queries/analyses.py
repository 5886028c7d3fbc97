"""Standard analyses, warehouse views and the exploratory report, computed over all stored readings."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.analyses import fleet, outliers, precursors, summaries, timeline, wear
from spindlewatch.functions.measures import with_measures
from spindlewatch.models.inputs import NUMERIC_PREDICTORS
from spindlewatch.operators.sketches import estimate_machine_counts, estimate_quartiles
from spindlewatch.plans.analysis_suite import run_analyses
from spindlewatch.plans.exploration import (
    write_exploration_report,
    reading_correlations,
)
from spindlewatch.plans.tool_life import report_tool_life
from spindlewatch.schema import LABEL
from spindlewatch.session import repartition_if_small
from spindlewatch.sources.storage import Folder, read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def run_analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 18 standard analyses and return the output size and pass/fail status of each."""
    return run_analyses(
        _load_readings(spark, data_dir), Folder.for_output(spark, "analyses")
    ).drop("error")


def explore_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory report and return its box-plot statistics by label."""
    return write_exploration_report(
        _load_readings(spark, data_dir), Folder.for_output(spark, "exploration")
    )


def readings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of all readings."""
    return summaries.readings_overview(_load_readings(spark, data_dir))


def failure_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of failure events across the five failure modes."""
    return summaries.failure_mode_share(_load_readings(spark, data_dir))


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and machine count per quality variant."""
    return summaries.failure_rate_by_type(_load_readings(spark, data_dir))


def top_failing_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 machines with the most failures."""
    return fleet.top_failing_machines(_load_readings(spark, data_dir))


def top_wear_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 readings by tool wear, including ties."""
    return wear.top_wear_readings(_load_readings(spark, data_dir))


def failure_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label where runs of failures start, continue and stop in readings of the low-quality variant."""
    return timeline.failure_transitions(_load_readings(spark, data_dir))


def failure_rolling_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling averages of air temperature and tool wear over three consecutive failures."""
    return timeline.failure_rolling_avgs(_load_readings(spark, data_dir))


def pre_failure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure event to healthy readings of the same variant within a ten-step lookback window."""
    return precursors.pre_failure_readings(_load_readings(spark, data_dir))


def failure_rate_by_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and average operating conditions per tool wear bin."""
    return summaries.failure_rate_by_wear(_load_readings(spark, data_dir))


def failure_pattern_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failure event by temperature difference and likely cause."""
    return precursors.failure_pattern_hints(_load_readings(spark, data_dir))


def lifecycle_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and second halves of the reading sequence."""
    return summaries.lifecycle_halves(_load_readings(spark, data_dir))


def failure_rate_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and average wear per variant and 1 kW power bin, from 4 to 8 kW."""
    return summaries.failure_rate_by_power(_load_readings(spark, data_dir))


def heat_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the operating conditions of heat dissipation failures."""
    return summaries.failure_mode_profile(_load_readings(spark, data_dir), "hdf")


def mode_by_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate failure modes by quality variant."""
    return summaries.mode_by_type_crosstab(_load_readings(spark, data_dir))


def multi_fault_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines with at least one failure mode flagged, with counts per mode."""
    return fleet.multi_fault_machines(_load_readings(spark, data_dir))


def temperature_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of high process temperature outliers."""
    return outliers.temperature_outlier_summary(_load_readings(spark, data_dir))


def power_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings by variant and power band (underload, overload or normal)."""
    return summaries.power_band_summary(_load_readings(spark, data_dir))


def failure_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a failure signal, plus lag, rolling and cumulative metrics over the full sequence."""
    return timeline.failure_signals(_load_readings(spark, data_dir))


def failure_summary_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per mode and the tool wear range for every registered machine."""
    roster = read_table(spark, data_dir, "machine_roster")
    return fleet.failure_summary_per_machine(roster, _load_readings(spark, data_dir))


def sensor_stats_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded sensor means and the failure rate per variant."""
    return summaries.sensor_stats_per_type(_load_readings(spark, data_dir))


def pre_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure event to healthy readings of the same machine within a ten-step lookback window."""
    return precursors.pre_failure_windows(_load_readings(spark, data_dir))


def last_healthy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure event to its machine's previous ten healthy readings, with no lookback limit."""
    return precursors.last_healthy_readings(_load_readings(spark, data_dir))


def wear_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row number, rank and quartile by tool wear."""
    return wear.wear_ranking(_load_readings(spark, data_dir))


def tool_life_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tool life table and return the survival probability by quality variant and tool wear."""
    return report_tool_life(
        _load_readings(spark, data_dir), Folder.for_output(spark, "tool-life")
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose process temperature is more than two standard deviations above the fleet mean."""
    return outliers.temperature_outliers(_load_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations among the sensors, the stored measures and the label."""
    return reading_correlations(_load_readings(spark, data_dir))


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of every numeric predictor per label, with at most 0.1% rank error."""
    readings = with_measures(repartition_if_small(_load_readings(spark, data_dir)))
    return estimate_quartiles(readings, NUMERIC_PREDICTORS, [LABEL])


def approx_machine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting and failing machines, per variant and overall."""
    return estimate_machine_counts(_load_readings(spark, data_dir))
