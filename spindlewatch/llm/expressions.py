"""Building blocks for text operators that are written as Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log n passes. ``combine`` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return bind(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _highest_bit(F.size(array))), array, scan_step
        ),
    )


def _highest_bit(number: Column) -> Column:
    return F.log2(F.greatest(number, F.lit(1)) + 0.5).cast("int")


def literal(value: object, data_type: str) -> Column:
    """Build a large nested literal. It enters the plan as a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name.

    The struct passes through a single-element ``explode``, so a downstream filter on a field does not recompute it.
    """
    field_names = df.select(struct_col.alias("record")).schema["record"].dataType.names
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
