"""Analyses of sensor readings at and immediately before failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.analyses.summaries import POWER_BAND_KW
from spindlewatch.functions.labels import first_match
from spindlewatch.functions.measures import STORED_MEASURES, with_measures
from spindlewatch.operators.events import (
    failure_events,
    failures_with_modes,
    explode_failure_modes,
)
from spindlewatch.operators.lookback import lookback_join
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.schema import FLAGS, LABEL, READING_COLUMNS, SENSORS
from spindlewatch.session import checkpoint_dataframe

LOOKBACK_STEPS = 10


def pre_failure_windows(readings: DataFrame, steps: int = LOOKBACK_STEPS) -> DataFrame:
    """For each failure event, return the same machine's healthy readings whose ``udi`` is 1 to ``steps`` lower."""
    pairs = with_measures(
        _healthy_readings_before_events(readings, "product_id", steps), STORED_MEASURES
    )
    return pairs.select(
        *READING_COLUMNS,
        *STORED_MEASURES,
        "failure_type",
        "failure_udi",
        "steps_before_failure",
    )


def pre_failure_readings(readings: DataFrame, steps: int = LOOKBACK_STEPS) -> DataFrame:
    """For each failure event, return its variant's healthy readings (any machine) 1 to ``steps`` lower in ``udi``."""
    return _healthy_readings_before_events(readings, "type", steps).selectExpr(
        "failure_type",
        "failure_product_id",
        "failure_udi",
        "udi AS pre_udi",
        "steps_before_failure",
        *SENSORS,
    )


def _healthy_readings_before_events(
    readings: DataFrame, key: str, steps: int
) -> DataFrame:
    failures = failures_with_modes(readings).selectExpr(
        key, "udi AS failure_udi", "product_id AS failure_product_id", "modes"
    )
    pairs = lookback_join(
        failures, readings.filter(f"{LABEL} = 0"), [key], "failure_udi", "udi", steps
    )
    return explode_failure_modes(pairs).withColumn(
        "steps_before_failure", F.expr("failure_udi - udi")
    )


def last_healthy_readings(
    readings: DataFrame, count: int = LOOKBACK_STEPS, key: str = "product_id"
) -> DataFrame:
    """For each failure event, return the previous ``count`` healthy readings with the same ``key``, at any distance.

    Numbering the healthy readings per key turns an unbounded lookback into a bounded range join. Consecutive
    failures match the same readings, so long runs are salted and those readings replicated to avoid skew.
    """
    projected = readings.select(key, "udi", *SENSORS, *FLAGS)
    numbered = checkpoint_dataframe(
        OrderedRows(projected, ["udi"], [key]).windowed({"healthy_no": f"1 - {LABEL}"})
    )
    failures = failures_with_modes(numbered).selectExpr(
        key, "udi AS failure_udi", "healthy_no + 1 AS next_healthy_no", "modes"
    )
    healthy = numbered.filter(f"{LABEL} = 0").select(key, "udi", "healthy_no", *SENSORS)
    pairs = lookback_join(
        failures,
        healthy,
        [key],
        "next_healthy_no",
        "healthy_no",
        count,
        ["failure_udi"],
    )
    return explode_failure_modes(pairs).selectExpr(
        "failure_udi",
        "failure_type",
        key,
        "udi AS pre_udi",
        "int(next_healthy_no - healthy_no) AS recency",
        "failure_udi - udi AS steps_before_failure",
        *SENSORS,
    )


def failure_pattern_hints(
    readings: DataFrame, k: int = 20, band_kw: tuple[float, float] = POWER_BAND_KW
) -> DataFrame:
    """Classify failure events by temperature difference and likely cause, flagging the ``k`` largest differences."""
    category_rules = {
        "HIGH (>10K)": "temp_diff_k > 10",
        "ELEVATED (>8.6K)": "temp_diff_k > 8.6",
        "ABOVE_AVERAGE (7-8.6K)": "temp_diff_k >= 7",
    }
    cause_rules = {
        "HDF_LIKELY": "rotational_speed_rpm < 1380 AND temp_diff_k > 8.6",
        "OSF_LIKELY": "torque_nm > 72 AND tool_wear_min > 200",
        "PWF_LIKELY": f"power_kw NOT BETWEEN {band_kw[0]} AND {band_kw[1]}",
        "TWF_LIKELY": "tool_wear_min > 200",
    }
    join_keys = ["udi", "failure_type"]
    events = with_measures(failure_events(readings), ["temp_diff_k", "power_kw"])
    top_k = (
        events.orderBy(F.desc("temp_diff_k"), *join_keys)
        .limit(k)
        .select(*join_keys, F.lit(True).alias("marked"))
    )
    return events.join(top_k, join_keys, "left").select(
        *join_keys,
        "product_id",
        "type",
        *SENSORS,
        "temp_diff_k",
        first_match(category_rules, "NORMAL").alias("temp_diff_category"),
        first_match(cause_rules, "UNCLASSIFIED").alias("failure_pattern_hint"),
        F.isnotnull("marked").alias(f"in_top_{k}"),
    )
