"""Single-pass approximate aggregations using mergeable sketches.

Sketches are small, but each task produces one per group and a scan may have a million tasks. They are therefore
merged in two stages, so that no single task receives all the sketches of a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spindlewatch.operators.reshape import unpivot_features
from spindlewatch.schema import LABEL

SKETCHES_PER_MERGE = 512
# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
REGISTER_BITS = 14


def approx_quantiles(
    rows: DataFrame, by: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's exact ``value_count`` and array of quantile ``estimates`` (null if it has no values)."""
    partial_sketches = _group_for_partial_agg(rows, by).agg(
        F.count(value_col).alias("value_count"),
        F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probability_array = F.expr(
        f"array({', '.join(f'{probability}d' for probability in probabilities)})"
    )
    estimates = F.when(
        F.col("value_count") > 0,
        F.kll_sketch_get_quantile_double("sketch", probability_array),
    )
    return merged_sketches.select(*by, "value_count", estimates.alias("estimates"))


def estimate_quartiles(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one quartile ``estimate`` per ``feature``, group and ``fraction`` (0.25, 0.5 and 0.75)."""
    quartiles = [0.25, 0.5, 0.75]
    return (
        approx_quantiles(
            unpivot_features(rows, features, by), ["feature", *by], "value", quartiles
        )
        .select("*", F.posexplode(F.lit(quartiles)).alias("place", "fraction"))
        .select(
            "feature",
            *by,
            "fraction",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def estimate_machine_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of machines and failing machines, per ``type`` and overall (``ALL``)."""
    # Hash the ID first because the HLL sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(product_id), {REGISTER_BITS})"
    partial_sketches = _group_for_partial_agg(readings, ["type"]).agg(
        F.count("*").alias("readings"),
        F.expr(f"{sketch_sql} AS seen"),
        F.expr(f"{sketch_sql} FILTER (WHERE {LABEL} = 1) AS failing"),
    )
    agg_exprs = [
        F.expr("coalesce(sum(readings), 0) AS readings"),
        F.expr("hll_sketch_estimate(hll_union_agg(seen)) AS machines"),
        F.expr("hll_sketch_estimate(hll_union_agg(failing)) AS failing_machines"),
    ]
    return (
        partial_sketches.groupBy("type")
        .agg(*agg_exprs)
        .unionByName(partial_sketches.agg(F.lit("ALL").alias("type"), *agg_exprs))
    )


def _group_for_partial_agg(rows: DataFrame, by: Sequence[str]) -> GroupedData:
    partition_group = F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
    return rows.withColumn("_neighbours", partition_group).groupBy(*by, "_neighbours")
