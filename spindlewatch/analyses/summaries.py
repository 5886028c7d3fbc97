"""Fleet-wide summaries of failure rates and operating conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.labels import first_match
from spindlewatch.functions.measures import measure, with_measures
from spindlewatch.functions.numeric import percent, rounded, rounded_mean
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.schema import (
    LABEL,
    MODE_DESCRIPTIONS,
    MODES,
    SENSORS,
    TYPE_DESCRIPTIONS,
)

# Normal range of mechanical power in kW. A power failure is expected outside it.
POWER_BAND_KW = (3.5, 9.0)


def failure_counts(
    readings: str = "readings", failures: str = "failures"
) -> list[Column]:
    """Return aggregates for the reading and failure counts, with the given aliases, and ``failure_rate_pct``."""
    count, num_failed = F.count("*"), F.sum(LABEL)
    return [
        count.alias(readings),
        num_failed.alias(failures),
        percent(num_failed, count).alias("failure_rate_pct"),
    ]


def mode_counts(suffix: str) -> list[Column]:
    """Return aggregates counting the rows with each failure mode flag set, regardless of the label."""
    return [F.expr(f"sum({mode}) AS {mode}_{suffix}") for mode in MODES]


def readings_overview(readings: DataFrame) -> DataFrame:
    """Summarise the table in one row: reading, machine and variant counts, ``udi`` range and sensor means."""
    digits_by_sensor = dict(zip(SENSORS, (3, 3, 1, 3, 2)))
    # Two distinct counts expand each row into three, so pre-aggregate by machine and variant to shrink the input.
    per_machine = readings.groupBy("product_id", "type").agg(
        F.count("*").alias("readings"),
        F.min("udi").alias("min_udi"),
        F.max("udi").alias("max_udi"),
        *(F.expr(f"sum(double({sensor})) AS {sensor}") for sensor in SENSORS),
    )
    return per_machine.agg(
        F.expr("coalesce(sum(readings), 0) AS total_readings"),
        F.count_distinct("product_id").alias("total_machines"),
        F.count_distinct("type").alias("type_variants"),
        F.min("min_udi").alias("min_udi"),
        F.max("max_udi").alias("max_udi"),
        *(
            rounded(F.expr(f"sum({sensor}) / sum(readings)"), digits).alias(
                f"avg_{sensor}"
            )
            for sensor, digits in digits_by_sensor.items()
        ),
    )


def failure_mode_share(readings: DataFrame) -> DataFrame:
    """Return the event count and percentage of all events for each of the five failure modes."""
    event_counts = readings.filter(f"{LABEL} = 1").selectExpr(
        *(f"count_if({mode} = 1) AS {mode}" for mode in MODES)
    )
    stack_args = ", ".join(
        f"'{mode.upper()}', '{text}', {mode}"
        for mode, text in MODE_DESCRIPTIONS.items()
    )
    share = F.coalesce(percent(F.col("event_count"), F.col("all_events")), F.lit(0.0))
    return (
        event_counts.selectExpr(
            f"stack({len(MODES)}, {stack_args}) AS (failure_type, description, event_count)",
            f"{' + '.join(MODES)} AS all_events",
        )
        .select(
            "failure_type",
            "description",
            "event_count",
            share.alias("pct_of_all_failures"),
        )
        .orderBy(F.desc("event_count"), "failure_type")
    )


def failure_rate_by_type(readings: DataFrame) -> DataFrame:
    """Return the failure rate and machine count per quality variant, highest rate first."""
    description = first_match(
        {text: f"type = '{variant}'" for variant, text in TYPE_DESCRIPTIONS.items()}
    )
    return (
        readings.groupBy("type")
        .agg(
            *failure_counts("total_readings", "total_failures"),
            F.count_distinct("product_id").alias("unique_machines"),
        )
        .withColumn("type_description", description)
        .orderBy(F.desc("failure_rate_pct"), "type")
    )


def failure_rate_by_wear(readings: DataFrame) -> DataFrame:
    """Return the failure rate and operating conditions per 50-minute tool wear bin; the outer bins are open-ended."""
    upper_bounds = {
        "0-50 min": 50,
        "51-100 min": 100,
        "101-150 min": 150,
        "151-200 min": 200,
    }
    wear_bin = first_match(
        {label: f"tool_wear_min <= {bound}" for label, bound in upper_bounds.items()},
        "201+ min",
    )
    return (
        readings.groupBy(wear_bin.alias("wear_bin"))
        .agg(
            *failure_counts("total_readings"),
            rounded_mean("torque_nm", 3).alias("avg_torque"),
            rounded_mean("rotational_speed_rpm", 1).alias("avg_speed"),
            rounded_mean("air_temp_k", 2).alias("avg_air_temp"),
            F.min("tool_wear_min").alias("least_wear"),
        )
        .orderBy("least_wear")
        .drop("least_wear")
    )


def failure_rate_by_power(
    readings: DataFrame, low_kw: int = 4, high_kw: int = 8
) -> DataFrame:
    """Return wear and failure rate per variant and power bin. Power is rounded to one decimal, then to a whole kW."""
    return (
        readings.withColumn("power_bin", rounded(rounded(measure("power_kw"), 1), 0))
        .filter(F.col("power_bin").between(low_kw, high_kw))
        .groupBy("type", F.expr("int(power_bin) AS power_bin"))
        .agg(*failure_counts(), rounded_mean("tool_wear_min", 1).alias("avg_wear"))
        .select(
            "type", "power_bin", "readings", "avg_wear", "failures", "failure_rate_pct"
        )
        .orderBy("type", "power_bin")
    )


def power_band_summary(
    readings: DataFrame, band_kw: tuple[float, float] = POWER_BAND_KW
) -> DataFrame:
    """Summarise underloaded, overloaded and normal readings per variant, using power rounded to two decimals."""
    low, high = band_kw
    load_rules = {
        f"UNDERLOAD (<{low * 1000:g}W)": f"power < {low}",
        f"OVERLOAD (>{high * 1000:g}W)": f"power > {high}",
    }
    return (
        readings.withColumn("power", rounded(measure("power_kw"), 2))
        .groupBy(
            first_match(load_rules, "NORMAL_RANGE").alias("power_category"), "type"
        )
        .agg(
            *failure_counts(),
            rounded_mean("power", 1).alias("avg_power_kw"),
            F.min("power").alias("min_power_kw"),
            F.max("power").alias("max_power_kw"),
            rounded_mean("tool_wear_min", 1).alias("avg_wear"),
        )
        .orderBy(F.desc("power_category"), "type")
    )


def lifecycle_halves(readings: DataFrame) -> DataFrame:
    """Compare the two halves of the readings by ``udi``. If the count is odd, the first half gets the extra row."""
    ordered = OrderedRows(readings.select("udi"), ["udi"])
    median_udi = ordered.row_at((ordered.count + 1) // 2).udi if ordered.count else 0
    return (
        readings.withColumn(
            "lifecycle_half", F.when(F.col("udi") <= median_udi, 1).otherwise(2)
        )
        .groupBy(
            "lifecycle_half",
            F.expr("elt(lifecycle_half, 'First half', 'Second half') AS period"),
        )
        .agg(
            *failure_counts(),
            rounded_mean("tool_wear_min", 1).alias("avg_tool_wear"),
            F.min("tool_wear_min").alias("min_wear"),
            F.max("tool_wear_min").alias("max_wear"),
            rounded_mean("torque_nm", 2).alias("avg_torque"),
            rounded_mean("air_temp_k", 2).alias("avg_air_temp"),
            rounded_mean("process_temp_k", 2).alias("avg_process_temp"),
            rounded_mean("rotational_speed_rpm", 1).alias("avg_speed"),
        )
        .orderBy("lifecycle_half")
    )


def failure_mode_profile(readings: DataFrame, mode: str = "hdf") -> DataFrame:
    """Return a one-row summary of the operating conditions for failures of the given mode."""
    temp_diff = measure("temp_diff_k")
    return readings.filter(f"{LABEL} = 1 AND {mode} = 1").agg(
        F.count("*").alias(f"{mode}_event_count"),
        rounded_mean("air_temp_k", 2).alias("avg_air_temp_k"),
        rounded_mean("process_temp_k", 2).alias("avg_process_temp_k"),
        rounded_mean(temp_diff, 2).alias("avg_temp_diff_k"),
        rounded(F.min(temp_diff), 2).alias("min_temp_diff_k"),
        rounded(F.max(temp_diff), 2).alias("max_temp_diff_k"),
        rounded_mean("rotational_speed_rpm", 1).alias("avg_speed_rpm"),
        F.min("rotational_speed_rpm").alias("min_speed_rpm"),
        rounded_mean("torque_nm", 2).alias("avg_torque_nm"),
        rounded_mean("tool_wear_min", 1).alias("avg_tool_wear_min"),
        F.sum(LABEL).alias("total_failures_in_events"),
    )


def mode_by_type_crosstab(readings: DataFrame) -> DataFrame:
    """Count failure mode flags per variant. The dominant pattern is the first matching rule, not the most frequent."""
    count, failures, rate = failure_counts("total_readings", "total_failures")
    pattern = first_match(
        {
            "No failures observed": "total_failures = 0",
            "HDF + TWF dominant": "hdf_count > 0 AND twf_count > 0",
            "PWF dominant": "pwf_count > 0",
            "OSF dominant": "osf_count > 0",
        },
        "Mixed failure modes",
    )
    return (
        readings.groupBy("type")
        .agg(
            count,
            F.count_distinct("product_id").alias("unique_products"),
            failures,
            *mode_counts("count"),
            rate,
        )
        .withColumn("dominant_failure_pattern", pattern)
        .orderBy(F.desc("failure_rate_pct"), "type")
    )


def sensor_stats_per_type(readings: DataFrame) -> DataFrame:
    """Return unrounded sensor means and the failure rate per quality variant."""
    measures = ("temp_diff_k", "power_kw")
    return (
        with_measures(readings, measures)
        .groupBy("type")
        .agg(
            F.count("*").alias("reading_count"),
            *(F.expr(f"avg({name}) AS avg_{name}") for name in (*SENSORS, *measures)),
            F.sum(LABEL).alias("total_failures"),
        )
        .withColumn("failure_rate_pct", F.expr("100d * total_failures / reading_count"))
    )
