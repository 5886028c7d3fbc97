"""Exploratory data analysis report for the stored readings."""

from pyspark.sql import DataFrame

from spindlewatch.functions.measures import STORED_MEASURES, with_measures
from spindlewatch.operators.features import leakage_columns
from spindlewatch.operators.profiling import (
    box_statistics,
    class_balance,
    correlation_matrix,
    table_profile,
)
from spindlewatch.schema import LABEL, SENSORS
from spindlewatch.session import run_concurrently
from spindlewatch.sources.storage import Folder, create_local_dataframe

BOX_FEATURES = ("temp_diff_k", "power_kw", "tool_wear_min", "torque_nm")


def reading_correlations(readings: DataFrame) -> DataFrame:
    """Return the correlation matrix of the sensors, the stored measures and the label."""
    return correlation_matrix(
        with_measures(readings, STORED_MEASURES), (*SENSORS, LABEL, *STORED_MEASURES)
    )


def write_exploration_report(readings: DataFrame, output: Folder) -> DataFrame:
    """Write the profile, class balance, correlation, leakage and box plot tables; return the box plot statistics."""
    balance_df = class_balance(readings)
    leakage_rows = [{"column_name": name} for name in leakage_columns(readings)]
    overview_tables = {
        "profile": table_profile({"sensor_readings": readings}),
        "class_balance": balance_df,
        "correlations": reading_correlations(readings),
        "leakage_columns": create_local_dataframe(
            output.spark, leakage_rows, "column_name string"
        ),
    }

    def write_box_statistics() -> DataFrame:
        box_stats = box_statistics(
            with_measures(readings, STORED_MEASURES), BOX_FEATURES, [LABEL]
        )
        stat_cols = box_stats.drop("feature", LABEL).columns
        report_df = box_stats.join(balance_df, LABEL).select(
            "feature", LABEL, "readings", "class_share", *stat_cols
        )
        return output.write("box_statistics", report_df)

    return run_concurrently(
        output.spark, [write_box_statistics, lambda: output.write_all(overview_tables)]
    )[0]
