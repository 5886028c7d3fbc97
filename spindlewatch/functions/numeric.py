"""Rounding, safe division and handling of NaN and infinite values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_TOLERANCE = 1e-9


def rounded(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, with ties rounded away from zero.

    A value within ``HALF_TOLERANCE`` (or two ULPs) of a halfway point is treated as a tie, so the result does
    not depend on the order in which partitions were summed. Plain arithmetic also avoids the per-row decimal
    conversion in ``round``. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**digits
    scaled = value * (scale + 2 * math.ulp(scale)) + F.signum(value) * (
        HALF_TOLERANCE * scale
    )
    return F.rint(scaled) / scale + 0.0


def rounded_mean(value: str | Column, digits: int) -> Column:
    """Return an aggregate for the mean, rounded to ``digits`` decimals."""
    return rounded(F.avg(value), digits)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is 0."""
    return rounded(F.try_divide(part * 100.0, total), 2)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN or infinity."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def finite_or_null(column: str) -> Column:
    """Return the column's value if finite, otherwise null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace every NaN and infinite value in ``df`` with null."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})
