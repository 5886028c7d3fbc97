"""Readings ranked by tool wear across the whole fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.operators.ordered import OrderedRows, ranks_by_value, ntile
from spindlewatch.operators.totals import join_group_values
from spindlewatch.session import run_concurrently

QUARTILE_NAMES = [
    "Highest wear (top 25%)",
    "Above average wear",
    "Below average wear",
    "Lowest wear (bottom 25%)",
]
WEAR_DESC_ORDER = "-bigint(tool_wear_min)"


def wear_ranking(readings: DataFrame) -> DataFrame:
    """Return each reading's row number, rank, dense rank and quartile by wear descending, then ``udi``."""
    return _rank_by_wear(readings.select("udi", "tool_wear_min")).select(
        "udi",
        "tool_wear_min",
        "wear_position",
        "wear_rank",
        "wear_dense_rank",
        "wear_quartile",
        "wear_category",
    )


def top_wear_readings(readings: DataFrame, k: int = 20) -> DataFrame:
    """Return readings with a wear rank of at most ``k``, including ties, with their quartile in the full table.

    These rows are a prefix of the full ranking, so only they are ranked and the filter is pushed down to the scan.
    """
    top_rows = readings.select("tool_wear_min").orderBy(F.desc("tool_wear_min")).head(k)
    top_readings = readings.filter(
        F.col("tool_wear_min") >= (top_rows[-1].tool_wear_min if top_rows else None)
    )
    return _rank_by_wear(top_readings, readings.count()).select(
        "udi",
        "product_id",
        "type",
        "tool_wear_min",
        "wear_rank",
        "wear_dense_rank",
        "wear_quartile",
        "rotational_speed_rpm",
        "torque_nm",
        "machine_failure",
        "wear_category",
    )


def _rank_by_wear(top_readings: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Rank the highest-wear readings of a table with ``total_rows`` rows; by default the input is the full table."""
    ordered, ranks = run_concurrently(
        top_readings.sparkSession,
        [
            lambda: OrderedRows(top_readings, [WEAR_DESC_ORDER, "udi"]),
            lambda: ranks_by_value(
                top_readings,
                "tool_wear_min",
                WEAR_DESC_ORDER,
                "wear_rank",
                "wear_dense_rank",
            ),
        ],
    )
    return (
        join_group_values(ordered.numbered("wear_position"), ranks, ["tool_wear_min"])
        .withColumn(
            "wear_quartile",
            ntile("wear_position", total_rows or ordered.count, len(QUARTILE_NAMES)),
        )
        .withColumn(
            "wear_category", F.element_at(F.lit(QUARTILE_NAMES), F.col("wear_quartile"))
        )
    )
