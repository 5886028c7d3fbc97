"""Union and unpivot helpers for reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast ``features`` to double and unpivot them into ``(feature, value)`` rows, retaining ``id_cols``."""
    cast_df = df.selectExpr(
        *id_cols, *(f"double({feature}) AS {feature}" for feature in features)
    )
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")
