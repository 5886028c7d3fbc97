"""Monitor incoming readings for sensor drift using the autoencoder's reconstruction error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.models.bundle import ModelBundle
from spindlewatch.plans.warehouse import DerivedTable

# Independent of the session time zone. Integer arithmetic avoids rounding a day's last microsecond into the next day.
_SECOND = "unix_seconds(received_at)"
UTC_DAY = (
    f"string(date_from_unix_date(int(({_SECOND} - pmod({_SECOND}, 86400)) div 86400)))"
)


def build_daily_drift_table(
    autoencoder: ModelBundle, baseline_df: DataFrame
) -> DerivedTable:
    """Define a warehouse table of daily reconstruction error and anomaly rate, with baselines from ``baseline_df``.

    A reading is an anomaly if its error exceeds the autoencoder's threshold. The table stores sums, so
    late-arriving readings update their day incrementally, without rescoring that day's earlier readings.
    """

    def aggregate_errors(readings: DataFrame, *group_exprs: str) -> DataFrame:
        return (
            readings.withColumn("error", autoencoder.score())
            .groupBy(*map(F.expr, group_exprs))
            .agg(
                F.count("*").alias("reading_count"),
                F.sum("error").alias("error_sum"),
                F.max("error").alias("max_error"),
                F.count_if(F.col("error") > autoencoder.threshold).alias("anomalies"),
            )
        )

    metric_cols = {
        "mean_error": F.try_divide("error_sum", "reading_count"),
        "anomaly_rate": F.try_divide("anomalies", "reading_count"),
    }
    baseline_row = aggregate_errors(baseline_df).withColumns(metric_cols).first()
    baseline_cols = {
        f"baseline_{name}": F.lit(baseline_row[name]).cast("double")
        for name in metric_cols
    }

    def build_daily_metrics(readings: DataFrame) -> DataFrame:
        return aggregate_errors(readings, f"{UTC_DAY} AS received_day").withColumns(
            metric_cols | baseline_cols
        )

    def merge_daily_metrics(partial_metrics: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("reading_count", "error_sum", "anomalies")
        )
        by_day = partial_metrics.groupBy("received_day")
        return by_day.agg(
            *sum_exprs, F.max("max_error").alias("max_error")
        ).withColumns(metric_cols | baseline_cols)

    return DerivedTable(
        "daily_drift",
        "received_day string, reading_count bigint, mean_error double, max_error double, anomaly_rate double,"
        " baseline_mean_error double, baseline_anomaly_rate double, error_sum double, anomalies bigint",
        merge=merge_daily_metrics,
        build=build_daily_metrics,
    )
