"""Distributed exact quantiles that avoid loading a whole group into one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.operators.totals import with_group_totals
from spindlewatch.session import checkpoint_dataframe


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute and checkpoint ``row_count`` per group and distinct non-null value.

    Sensor values are quantized, so the result is far smaller than the input. A stuck sensor reduces to one row.
    """
    return checkpoint_dataframe(
        df.dropna(subset=value_col)
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("row_count"))
    )


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, Fraction],
    value_col: str = "value",
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` (n) and one quantile column per probability (p) for each group in ``counts``.

    A quantile is the sorted value at zero-based index p * (n - 1). Fractional indices use linear interpolation, or
    the lower value if ``interpolate`` is false. Indices use integer arithmetic, so they are exact at any scale.
    """
    cumulative_df = OrderedRows(counts, [value_col], by).windowed(
        {"through": "row_count"}
    )
    with_totals_df = with_group_totals(
        cumulative_df, by, {"value_count": F.sum("row_count")}, source=counts
    )

    def build_quantile_sql(probability: Fraction) -> str:
        scaled_index = f"{probability.numerator} * (value_count - 1)"
        index = f"({scaled_index} div {probability.denominator})"
        lower = f"min(if(through > {index}, {value_col}, NULL))"
        upper = (
            f"min(if(through > least({index} + 1, value_count - 1), {value_col}, NULL))"
        )
        weight = (
            f"({scaled_index} % {probability.denominator} / {probability.denominator})"
        )
        return f"{lower} + {weight} * ({upper} - {lower})" if interpolate else lower

    return with_totals_df.groupBy(*by, "value_count").agg(
        *(
            F.expr(build_quantile_sql(probability)).alias(name)
            for name, probability in probabilities.items()
        )
    )
