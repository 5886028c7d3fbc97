"""Window functions over groups that are too large for a single task.

Spark evaluates each window partition in one task, so a global window, or one over a skewed key such as a
machine with a third of all readings, does not scale. ``OrderedRows`` range-partitions the rows into slices of
roughly equal size and supplies each slice with:

* copies of the rows just across its boundaries, for lags, leads and sliding frames;
* offsets from all preceding slices, for running totals and row numbers.

The rows are shuffled once. Boundaries are sampled from the keys and embedded in the plan as literals, so they
are stable across passes and task retries. Sampling affects only the partitioning, never the results.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spindlewatch.functions.search import with_count_at_most
from spindlewatch.session import checkpoint_dataframe, task_count

SAMPLED_KEYS_PER_SLICE = 128
ROWS_PER_SLICE = 4_000_000
# Caps the size of the key sample, the plan literals and every collected result in this module.
MAX_SLICES = 32_768


class OrderedRows:
    """Range-partitioned ``rows``, sorted ascending by the SQL expressions in ``order`` within each ``by`` group.

    ``behind`` and ``ahead`` are the maximum lookback and lookahead, in rows, of expressions passed to ``windowed``.
    If either is set, ``order`` must be unique within a group. ``rows`` is scanned several times, mostly for its
    key columns only, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        *,
        behind: int = 0,
        ahead: int = 0,
        slices: int | None = None,
    ):
        self._order, self._by = list(order), list(by)
        self._behind, self._ahead = behind, ahead
        self._key = F.expr(
            f"named_struct('group', {_named_struct_sql(by or ['0'])}, 'place', {_named_struct_sql(order)})"
        )
        self._keyed = rows.withColumn("_key", self._key)
        self.count = rows.count()
        target_slices = slices or task_count(
            rows.sparkSession, self.count, SAMPLED_KEYS_PER_SLICE, ROWS_PER_SLICE
        )
        self._cuts, self._lead_in, self._lead_out = self._choose_cuts(
            min(target_slices, MAX_SLICES)
        )
        self.slice_count = len(self._cuts) + 1

    def windowed(
        self,
        totals: Mapping[str, str] | None = None,
        nearby: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    ) -> DataFrame:
        """Add running totals and bounded window columns.

        ``totals`` maps column names to integer SQL expressions that are summed through the current row, treating
        nulls as 0. ``nearby`` takes the ordered window spec and returns lags, leads and moving aggregates over it.
        """
        totals = totals or {}
        window = Window.partitionBy("_slice", *self._by).orderBy(
            *map(F.expr, self._order)
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sliced_df = self._with_home(self._keyed)
        running_totals = {
            name: F.sum(
                F.expr(f"if(_slice = _home, coalesce({totals[name]}, 0), 0)")
            ).over(cumulative_window)
            + offset
            for name, offset in self._carried(sliced_df, totals).items()
        }
        has_overlap = self._behind or self._ahead
        windowed_df = (
            sliced_df.withColumn(
                "_slice", self._destinations() if has_overlap else F.col("_home")
            )
            .drop("_key")
            .repartitionById(self.slice_count, "_slice")
            .withColumns({**running_totals, **(nearby(window) if nearby else {})})
        )
        return (
            windowed_df.filter("_slice = _home") if has_overlap else windowed_df
        ).drop("_slice", "_home")

    def numbered(self, output_col: str) -> DataFrame:
        """Add a consecutive, one-based row number within each group."""
        return self.windowed({output_col: "1"})

    def row_at(self, position: int) -> Row:
        """Return the row at the one-based global ``position``, sorting only the slice that contains it."""
        slice_sizes = self._with_home(self._keyed).groupBy("_home").count().collect()
        for slice_id, size in sorted(slice_sizes):
            if 1 <= position <= size:
                window = Window.partitionBy("_home").orderBy(
                    *self._by, *map(F.expr, self._order)
                )
                numbered_df = self._with_home(self._slice(slice_id)).withColumn(
                    "_place", F.row_number().over(window)
                )
                return (
                    numbered_df.filter(F.col("_place") == position)
                    .drop("_key", "_home", "_place")
                    .first()
                )
            position -= size
        raise IndexError("The sequence has no such position")

    def labelled(self, output_col: str) -> DataFrame:
        """Add each row's zero-based slice ID."""
        return (
            self._with_home(self._keyed)
            .drop("_key")
            .withColumnRenamed("_home", output_col)
        )

    def partitioned(self, output_col: str) -> DataFrame:
        """Add the slice ID and repartition to one slice per partition."""
        return self.labelled(output_col).repartitionById(self.slice_count, output_col)

    def slices(self) -> Iterator[DataFrame]:
        """Iterate over the slices in sort order. Each row belongs to exactly one slice."""
        return (
            self._slice(slice_id).drop("_key") for slice_id in range(self.slice_count)
        )

    def _choose_cuts(self, slices: int) -> tuple[list[str], list[str], list[str]]:
        """Return the slice boundaries and the start and end keys of the overlap around each, as JSON.

        A boundary is the first key of any slice after the first. Sampled keys come from actual rows, so an offset
        of n sampled keys spans at least n rows.
        """
        if slices < 2 or self.count < slices:
            return [], [], []
        stride = max(
            min(SAMPLED_KEYS_PER_SLICE, self.count // slices),
            4 * self._behind,
            4 * self._ahead,
        )
        sample_size = stride * slices - stride // 2
        sampled_keys = self._keyed.select("_key").sample(
            min(1.0, sample_size / self.count), seed=0
        )
        # Sort the bounded sample in one task and collect only the boundary and overlap keys.
        keys_by_index = dict(
            sampled_keys.limit(2 * sample_size)
            .coalesce(1)
            .sortWithinPartitions("_key")
            .select(F.monotonically_increasing_id().alias("place"), F.to_json("_key"))
            .filter(
                (F.col("place") % stride).isin(0, self._ahead, stride - self._behind)
            )
            .collect()
        )
        slice_starts = range(stride, max(keys_by_index, default=0) + 1, stride)
        return (
            [keys_by_index[start] for start in slice_starts],
            [keys_by_index[start - self._behind] for start in slice_starts],
            [keys_by_index.get(start + self._ahead, "null") for start in slice_starts],
        )

    def _lookup(self, keys: Sequence[str], index_expr: str) -> Column:
        """Return the key at SQL expression ``index_expr`` in a literal array, or null if out of bounds."""
        key_array = F.from_json(
            F.lit(f"[{','.join(keys)}]"), ArrayType(self._keyed.schema["_key"].dataType)
        )
        return F.get(key_array, F.expr(index_expr))

    def _slice(self, slice_id: int) -> DataFrame:
        """Return the rows of one slice. The bounds are repeated on the leading key for predicate pushdown."""
        df = self._keyed
        leading_key = F.expr([*self._by, *self._order][0])
        field = "group" if self._by else "place"
        if slice_id > 0:
            start = self._lookup([self._cuts[slice_id - 1]], "0")
            df = df.filter(
                (F.col("_key") >= start)
                & (start[field]["f0"].isNull() | (leading_key >= start[field]["f0"]))
            )
        if slice_id < len(self._cuts):
            end = self._lookup([self._cuts[slice_id]], "0")
            df = df.filter(
                (F.col("_key") < end)
                & (leading_key.isNull() | (leading_key <= end[field]["f0"]))
            )
        return df

    def _with_home(self, keyed_df: DataFrame) -> DataFrame:
        """Add ``_home``, the row's slice ID, by binary search. Each step embeds only the boundaries it can reach."""

        def get_midpoint(step: int) -> Column:
            return self._lookup(self._cuts[step - 1 :: 2 * step], "_home")

        return with_count_at_most(
            keyed_df, "_home", F.col("_key"), len(self._cuts), get_midpoint
        )

    def _destinations(self) -> Column:
        """Explode each row into its own slice ID and those of adjacent slices whose window frames may include it."""
        key, slice_id = F.col("_key"), F.col("_home")
        first_slice = last_slice = slice_id
        if self._ahead:
            near_start = F.coalesce(
                key < self._lookup(self._lead_out, "_home - 1"), F.lit(True)
            )
            first_slice = F.when(
                self._spans_cut(key, "_home - 1") & near_start, slice_id - 1
            ).otherwise(slice_id)
        if self._behind:
            near_end = key >= self._lookup(self._lead_in, "_home")
            last_slice = F.when(
                self._spans_cut(key, "_home") & near_end, slice_id + 1
            ).otherwise(slice_id)
        return F.explode(F.sequence(first_slice, last_slice))

    def _spans_cut(self, key: Column, boundary_index: str) -> Column:
        """Check whether ``key`` is in the same group as the boundary at ``boundary_index``."""
        return key["group"] == self._lookup(self._cuts, boundary_index)["group"]

    def _carried(
        self, sliced_df: DataFrame, totals: Mapping[str, str]
    ) -> dict[str, Column]:
        """Return each running total's offset: the sum for the row's group over all preceding slices."""
        if not self._cuts or not totals:
            return {name: F.lit(0) for name in totals}
        spans_next = self._spans_cut(F.col("_key"), "_home")
        sum_exprs = [
            F.sum(F.when(spans_next, F.expr(expression))).alias(name)
            for name, expression in totals.items()
        ]
        slice_totals = {
            row["_home"]: row.asDict()
            for row in sliced_df.groupBy("_home").agg(*sum_exprs).collect()
        }
        boundary_groups = [json.loads(boundary)["group"] for boundary in self._cuts]
        spans_previous = self._spans_cut(self._key, "_home - 1")

        def build_offset(name: str) -> Column:
            offsets = []
            for slice_id, group in enumerate(boundary_groups):
                previous_offset = (
                    offsets[-1]
                    if slice_id and group == boundary_groups[slice_id - 1]
                    else 0
                )
                offsets.append(
                    previous_offset + (slice_totals.get(slice_id, {}).get(name) or 0)
                )
            offset_array = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
            return F.when(
                spans_previous, F.get(offset_array, F.expr("_home - 1"))
            ).otherwise(0)

        return {name: build_offset(name) for name in totals}


def _named_struct_sql(expressions: Sequence[str]) -> str:
    fields = ", ".join(
        f"'f{index}', {expression}" for index, expression in enumerate(expressions)
    )
    return f"named_struct({fields})"


def ranks_by_value(
    df: DataFrame, value_col: str, order: str, rank_col: str, dense_rank_col: str
) -> DataFrame:
    """Return the row rank and dense rank for each value of ``value_col``, sorted by the SQL expression ``order``.

    Tied rows share a rank, so only the distinct values are sorted, regardless of the number of ties.
    """
    value_counts = checkpoint_dataframe(
        df.groupBy(value_col).agg(F.count("*").alias("ties"))
    )
    ranked_df = OrderedRows(value_counts, [order]).windowed(
        {"through": "ties", dense_rank_col: "1"}
    )
    return ranked_df.selectExpr(
        value_col, f"through - ties + 1 AS {rank_col}", dense_rank_col
    )


def ntile(position: str, row_count: int, num_tiles: int) -> Column:
    """Return the one-based NTILE bucket of ``position`` among ``row_count`` rows. Larger buckets come first."""
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    return F.expr(
        " + ".join(["1", *(f"int({position} > {bound})" for bound in upper_bounds)])
    )
