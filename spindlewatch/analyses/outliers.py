"""Fleet-wide outlier detection for high process temperatures."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spindlewatch.functions.numeric import percent, rounded, rounded_mean
from spindlewatch.schema import LABEL, TYPES


def temperature_outliers(readings: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Return readings strictly more than ``deviations`` population standard deviations above the mean."""
    return _filter_above_threshold(
        readings, _summary_stats(readings), deviations
    ).select(
        "udi",
        "product_id",
        "type",
        "process_temp_k",
        "air_temp_k",
        LABEL,
        "deviation",
        "z_score",
    )


def temperature_outlier_summary(
    readings: DataFrame, deviations: float = 2.0
) -> DataFrame:
    """Summarise the outliers in one row: count, z-score statistics, failure rate and counts per variant."""
    stats = _summary_stats(readings)
    count = F.count("*")
    return _filter_above_threshold(readings, stats, deviations).agg(
        count.alias("anomaly_count"),
        F.coalesce(percent(count, F.lit(stats.readings)), F.lit(0.0)).alias(
            "anomaly_pct"
        ),
        rounded_mean("z_score", 2).alias("avg_z_score"),
        F.min("z_score").alias("min_z_score"),
        F.max("z_score").alias("max_z_score"),
        percent(F.sum(LABEL), count).alias("failure_rate_among_anomalies"),
        *(
            F.expr(f"sum(int(type = '{variant}')) AS anomalies_in_{variant.lower()}")
            for variant in TYPES
        ),
    )


def _summary_stats(readings: DataFrame) -> Row:
    """Return count, mean and stddev. The stddev is null for constant values, regardless of floating-point error."""
    return readings.selectExpr(
        "count(*) AS readings",
        "avg(process_temp_k) AS mean",
        "if(min(process_temp_k) < max(process_temp_k), stddev_pop(process_temp_k), NULL) AS deviation",
    ).first()


def _filter_above_threshold(
    readings: DataFrame, stats: Row, deviations: float
) -> DataFrame:
    """Return outliers with their deviation and z-score. The threshold is a literal, enabling predicate pushdown."""
    threshold = stats.mean + deviations * stats.deviation if stats.deviation else None
    return (
        readings.filter(F.col("process_temp_k") > threshold)
        .withColumn("deviation", F.col("process_temp_k") - stats.mean)
        .withColumn("z_score", rounded(F.col("deviation") / stats.deviation, 2))
    )
