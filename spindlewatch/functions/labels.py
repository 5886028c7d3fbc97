"""Helpers that map conditions and codes to text labels."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlewatch.schema import MODES, TYPES


def first_match(rules: Mapping[str, str], default: str | None = None) -> Column:
    """Return the first label in ``rules`` whose SQL condition is true, or ``default``."""
    expr = None
    for label, condition in rules.items():
        expr = (
            F.when(F.expr(condition), label)
            if expr is None
            else expr.when(F.expr(condition), label)
        )
    return expr.otherwise(default)


def all_matches(rules: Mapping[str, str]) -> Column:
    """Return an array of all labels in ``rules`` whose SQL condition is true, in rule order."""
    return F.array_compact(
        F.array(
            [F.when(F.expr(condition), label) for label, condition in rules.items()]
        )
    )


def bin_label(column: str, edges: Sequence[int]) -> Column:
    """Return the label of the value's right-closed bin, such as ``51-100``, or null if it is outside all bins."""
    return first_match(
        {
            f"{low + 1}-{high}": f"{column} > {low} AND {column} <= {high}"
            for low, high in pairwise(edges)
        }
    )


def active_failure_modes() -> Column:
    """Return a reading's flagged failure modes as a string such as ``HDF,PWF``, empty if there are none."""
    return F.concat_ws(
        ",", *(F.expr(f"if({mode} = 1, '{mode.upper()}', NULL)") for mode in MODES)
    )


def type_at(order_col: str, last: bool = False) -> Column:
    """Return an aggregate for the quality variant of the group's first (or last) row by ``order_col``.

    The variant is encoded as an integer because a string buffer would force sort aggregation over hash aggregation.
    """
    type_codes = F.lit("".join(TYPES))
    agg_func = F.max_by if last else F.min_by
    return F.substring(
        type_codes, agg_func(F.instr(type_codes, F.col("type")), order_col), 1
    )


def column_prefix(name: str) -> str:
    """Convert a display name such as ``Random Forest`` to a snake_case column prefix."""
    return "".join(char if char.isalnum() else "_" for char in name.lower())
