"""Deterministic random splits, folds and samples with exact sizes.

Each reading is assigned a 64-bit hash of its ``udi``. Distinct values have distinct hashes, which define a
random order that depends only on the seed, not on row order or file layout. A split is a hash range: once its
boundaries are known, rows are assigned by comparison, without a shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.labels import first_match
from spindlewatch.schema import LABEL, SEED

TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(1, 5)
NUM_FOLDS = 3

BITS_PER_PASS = 12


def draw(namespace: str, seed: int = SEED, *keys: str) -> Column:
    """Return a pseudorandom hash per row. Hashes for different namespaces, seeds or extra ``keys`` are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys, F.col("udi").cast("bigint"))


def round_half_up(value: Fraction) -> int:
    """Round to the nearest integer, with ties rounded up."""
    return math.floor(value + Fraction(1, 2))


def with_split(
    df: DataFrame,
    test: Fraction = TEST_FRACTION,
    validation: Fraction = Fraction(0),
    seed: int = SEED,
) -> DataFrame:
    """Add a train/validation/test ``split`` column, stratified by label.

    ``test`` is a fraction of all rows and ``validation`` is a fraction of the remainder. The test set does not
    depend on ``validation``, so all models with the same seed are evaluated on the same readings.
    """

    def get_split_sizes(row_count: int) -> list[int]:
        test_size = round_half_up(test * row_count)
        return [test_size, round_half_up(validation * (row_count - test_size))]

    split_index = _assign_stratified_buckets(df, get_split_sizes, draw("split", seed))
    return df.withColumn(
        "split", F.get(F.lit(["test", "validation", "train"]), split_index)
    )


def with_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` column. Within each label, fold sizes differ by at most one."""

    def get_fold_sizes(row_count: int) -> list[int]:
        return [(row_count + fold) // num_folds for fold in range(num_folds - 1)]

    return df.withColumn(
        "fold", _assign_stratified_buckets(df, get_fold_sizes, draw("fold", seed))
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Return the row count, failure count and failure rate (as a fraction) for each split."""
    return df.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.sum(LABEL).alias("failures"),
        F.avg(LABEL).alias("failure_rate"),
    )


def sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. Each task emits at most ``size`` rows."""
    return df.orderBy(draw("sample", seed)).limit(size)


def draw_disjoint_samples(
    df: DataFrame, sizes: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Draw disjoint samples in ``sizes`` order, adding ``sample_name`` and ``draw_no``, a row number by ``udi``."""
    upper_bounds = dict(zip(sizes, accumulate(sizes.values())))
    return (
        sample(df, sum(sizes.values()), seed)
        .withColumn("place", F.row_number().over(Window.orderBy(draw("sample", seed))))
        .withColumn(
            "sample_name",
            first_match(
                {name: f"place <= {bound}" for name, bound in upper_bounds.items()}
            ),
        )
        .withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy("sample_name").orderBy("udi")),
        )
        .select("sample_name", "draw_no", *df.columns)
    )


@dataclass
class _RadixBoundary:
    """A hash threshold with a target number of one label's rows below it, resolved a few bits per pass."""

    label: int
    rows_short: int
    value: int = -(2**63)

    def narrow(self, counts: Mapping[int, Sequence[int]], shift: int) -> None:
        """Advance the boundary past each bucket that fits within the remaining row count."""
        bucket = self.value >> shift
        while (
            self.rows_short
            and (size := counts.get(bucket, (0, 0))[self.label]) <= self.rows_short
        ):
            self.rows_short -= size
            bucket += 1
        self.value = bucket << shift


def _assign_stratified_buckets(
    df: DataFrame, get_sizes: Callable[[int], Sequence[int]], row_hash: Column
) -> Column:
    """Return each row's zero-based split index, dividing each label into ``get_sizes(count)`` plus a remainder.

    Uses radix selection. Each pass counts hashes by their next bits within the buckets that have an unresolved
    boundary, collecting at most 4096 counts per boundary. A million rows take two passes and a trillion take five.
    """
    hashed_df = df.select(row_hash.alias("draw"), LABEL)

    def count_by_bucket(
        candidates: DataFrame, shift: int
    ) -> dict[int, tuple[int, int]]:
        buckets = candidates.groupBy(F.shiftright("draw", shift))
        count_rows = buckets.agg(
            F.expr(f"count_if({LABEL} = 0)"), F.expr(f"count_if({LABEL} = 1)")
        ).collect()
        return {bucket: (healthy, failed) for bucket, healthy, failed in count_rows}

    shift = 64 - BITS_PER_PASS
    counts = count_by_bucket(hashed_df, shift)
    boundaries = unresolved = [
        _RadixBoundary(label, target_count)
        for label in (0, 1)
        for target_count in accumulate(
            get_sizes(sum(label_counts[label] for label_counts in counts.values()))
        )
    ]
    while True:
        for boundary in unresolved:
            boundary.narrow(counts, shift)
        unresolved = [boundary for boundary in unresolved if boundary.rows_short]
        if not unresolved or shift == 0:
            break
        in_unresolved_bucket = F.shiftright("draw", shift).isin(
            [boundary.value >> shift for boundary in unresolved]
        )
        shift = max(0, shift - BITS_PER_PASS)
        counts = count_by_bucket(hashed_df.filter(in_unresolved_bucket), shift)

    def build_split_index(label: int) -> Column:
        thresholds = [
            boundary.value
            for boundary in boundaries
            if boundary.label == label and boundary.value < 2**63
        ]
        return sum(
            ((row_hash >= threshold).cast("int") for threshold in thresholds), F.lit(0)
        )

    return F.when(F.col(LABEL) == 0, build_split_index(0)).when(
        F.col(LABEL) == 1, build_split_index(1)
    )
