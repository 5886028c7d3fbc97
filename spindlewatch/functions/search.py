"""Binary search over sorted arrays using native Spark expressions that run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array of any length."""
    highest_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(1)) + 0.5).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def with_count_at_most(
    df: DataFrame,
    name: str,
    value: Column,
    length: int,
    midpoint: Callable[[int], Column],
) -> DataFrame:
    """Compute ``count_at_most`` for an array of known ``length`` using codegen, which is several times faster.

    Each projection computes one more bit of the column ``name``. ``midpoint(step)`` must return the array element
    at index ``(2 * name + 1) * step - 1``. Group or partition by the result, but do not filter on it: predicate
    pushdown would double the size of the filter expression at every projection.
    """
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(length.bit_length())):
        df = df.withColumn(
            name,
            F.expr(f"2 * {name}") + F.when(value >= midpoint(2**bit), 1).otherwise(0),
        )
    return df
