"""Windowed failure analyses over the fleet's readings, globally ordered by ``udi``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spindlewatch.functions.labels import first_match
from spindlewatch.functions.measures import measure
from spindlewatch.functions.numeric import rounded
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.schema import LABEL


def failure_transitions(readings: DataFrame, variant: str = "L") -> DataFrame:
    """Label where runs of consecutive failures start, continue and stop in one variant's readings.

    The last failure of a multi-row run is ``NO_CHANGE``; the next healthy reading is the ``STOP``. To analyse
    only part of the sequence, filter ``readings`` by ``udi`` first.
    """
    filtered = readings.filter(F.col("type") == variant).select(
        "udi", "product_id", "type", "tool_wear_min", LABEL
    )

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_reading_failure": F.lag(LABEL, 1, 0).over(window),
            "next_reading_failure": F.lead(LABEL, 1, 0).over(window),
        }

    transition_rules = {
        "FAILURE_START": f"{LABEL} = 1 AND prev_reading_failure = 0",
        "FAILURE_CONTINUES": f"{LABEL} = 1 AND next_reading_failure = 1",
        "STOP": f"{LABEL} = 0 AND prev_reading_failure = 1",
    }
    return (
        OrderedRows(filtered, ["udi"], behind=1, ahead=1)
        .windowed({"cumulative_failures": LABEL}, build_lag_lead_columns)
        .withColumn("transition", first_match(transition_rules, "NO_CHANGE"))
    )


def failure_rolling_avgs(readings: DataFrame, span: int = 3) -> DataFrame:
    """Compute rolling averages of air temperature and tool wear over ``span`` failures, skipping healthy readings."""

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - span, Window.currentRow)
        return {
            "mean_air": F.avg("air_temp_k").over(frame),
            "mean_wear": F.avg("tool_wear_min").over(frame),
        }

    return (
        OrderedRows(readings.filter(f"{LABEL} = 1"), ["udi"], behind=span - 1)
        .windowed(nearby=build_rolling_means)
        .select(
            "udi",
            "product_id",
            "type",
            "air_temp_k",
            "process_temp_k",
            "torque_nm",
            rounded(F.col("mean_air"), 3).alias("rolling_avg_air_temp"),
            rounded(F.col("mean_wear"), 1).alias("rolling_avg_wear"),
            LABEL,
        )
    )


def failure_signals(readings: DataFrame, high_wear: int = 200) -> DataFrame:
    """Return readings that fail, directly follow a failure, or fall between the fleet's first high wear and failure.

    Lagged labels, rolling averages and running totals are computed over all readings, before filtering.
    """
    lags = {"prev_fail": 1, "prev2_fail": 2, "prev5_fail": 5}
    running_totals = {
        "cum_failures_total": LABEL,
        "cum_high_wear": f"int(tool_wear_min > {high_wear})",
    }

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        last_five = window.rowsBetween(-4, Window.currentRow)
        return {
            **{
                name: F.lag(LABEL, offset, 0).over(window)
                for name, offset in lags.items()
            },
            "mean_air": F.avg("air_temp_k").over(last_five),
            "mean_torque": F.avg("torque_nm").over(last_five),
        }

    signal_rules = {
        "CURRENT_FAILURE": f"{LABEL} = 1",
        "PREVIOUS_HAD_FAILURE": "prev_fail = 1",
        "HIGH_WEAR_NO_FAILURE_YET": "cum_high_wear > 0 AND cum_failures_total = 0",
    }
    return (
        OrderedRows(readings, ["udi"], behind=max(lags.values()))
        .windowed(running_totals, build_window_columns)
        .select(
            "udi",
            "product_id",
            "type",
            LABEL,
            *lags,
            rounded(F.col("mean_air"), 3).alias("rolling_avg_air_5"),
            rounded(F.col("mean_torque"), 3).alias("rolling_avg_torque_5"),
            *running_totals,
            "tool_wear_min",
            measure("temp_diff_k").alias("temp_diff_k"),
            first_match(signal_rules).alias("signal_status"),
        )
        .filter("signal_status IS NOT NULL")
    )
