"""Join group aggregates onto rows without shuffling each group into a single partition.

Both a window over the group and a plain join would cause that skew: Spark cannot estimate an aggregate's size in
advance, so it first shuffles the rows by a low-cardinality key such as the label or the model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_GROUPS = 4096
MAX_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 32


def join_group_values(
    df: DataFrame, group_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``group_df``, which has one row per group, onto ``df``; ``how`` is ``inner`` or ``left``.

    Uses a broadcast join up to ``MAX_BROADCAST_GROUPS`` groups and ``MAX_BROADCAST_BYTES``, and otherwise a salted
    sort-merge join with ``NUM_SALTS`` salts. If ``by`` is empty, the single row is added via a scalar subquery.
    """
    if not by:
        scalar_row = group_df.selectExpr("struct(*)").scalar()
        return df.withColumn("_attached", scalar_row).select(*df.columns, "_attached.*")
    groups = group_df.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if len(groups) <= MAX_BROADCAST_GROUPS and groups.nbytes <= MAX_BROADCAST_BYTES:
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(groups, group_df.schema)),
            list(by),
            how,
        )
    salted_df = df.withColumn("_salt", F.expr(f"pmod(hash(*), {NUM_SALTS})"))
    replicated_df = group_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*by, "_salt"], how).drop(
        "_salt"
    )


def with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    agg_exprs: Mapping[str, Column],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row. Pass ``source`` to compute them from a cheaper equivalent of ``df``."""
    grouped = (df if source is None else source).groupBy(*by)
    return join_group_values(
        df, grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())), by
    )
