"""PCA whitening for embeddings: project onto the top principal components and scale to unit variance.

The components come from ``subspace.leading_eigenpairs``. Each matrix product it requests is one pass over cached
vector blocks, in which every task centres its rows X and sums ``X'(XQ)``. The full covariance matrix is never built.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.llm.subspace import leading_eigenpairs
from spindlewatch.operators.sums import sum_partition_vectors
from spindlewatch.session import task_count
from spindlewatch.sources.storage import create_local_dataframe

COMPONENTS = 16
ENTRIES_PER_BLOCK = 1 << 19
ENTRIES_PER_TASK = (1 << 20, 1 << 24)

WHITENING_COLUMNS = (
    "count bigint, mean array<double>, axes array<array<double>>, variances array<double>, residuals array<double>,"
    " total_variance double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors. ``axes`` has one column per component, by descending variance.

    ``residuals`` measure convergence: each is the norm of ``V a - e a`` for covariance V, axis a and its variance e.
    ``identity_error`` is the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(
        vector, lambda entry: F.abs(entry.cast("double")) < float("inf")
    )
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


def fit_whitening(
    embeddings: DataFrame, components: int = COMPONENTS, seed: int = 0
) -> Whitening:
    """Fit the mean and the top ``components`` principal components of ``embedding``, using population covariance.

    Vectors are not deduplicated. They are excluded if they are null or empty, contain a null or non-finite entry, or
    differ from the most common length (the longer one on a tie). Zero-variance directions are dropped, so an empty
    table, or one with a single distinct vector, yields no components. Components with equal variance get an
    arbitrary orthogonal basis. Each axis is signed so that its largest-magnitude entry is positive.
    """
    vectors_df = embeddings.select(F.col("embedding").cast("array<double>")).filter(
        is_finite(F.col("embedding"))
    )
    length_counts_df = vectors_df.groupBy(F.size("embedding").alias("length")).count()
    dimensions, count = length_counts_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return Whitening(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0, 0.0
        )

    vectors_df = vectors_df.filter(F.size("embedding") == dimensions)
    num_tasks = task_count(
        embeddings.sparkSession, count * dimensions, *ENTRIES_PER_TASK
    )
    blocks_df = (
        vectors_df.coalesce(num_tasks)
        .mapInArrow(_pack_blocks, "block binary")
        .persist()
    )

    def average(
        centre: np.ndarray, sum_block: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            blocks = (
                np.frombuffer(block.as_buffer())
                for batch in batches
                for block in batch["block"]
            )
            return sum(
                (sum_block(rows.reshape(-1, dimensions) - centre) for rows in blocks),
                np.zeros(shape),
            )

        return (
            sum_partition_vectors(
                blocks_df, sum_partition, int(np.prod(shape)), num_tasks
            ).reshape(shape)
            / count
        )

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        return average(mean, lambda rows: rows.T @ (rows @ matrix), *matrix.shape)

    try:
        # The second pass removes the rounding errors of the first, which matter for vectors far from the origin.
        mean = np.zeros(dimensions)
        for _ in range(2):
            mean = mean + average(mean, lambda rows: rows.sum(axis=0), dimensions)
        variances, axes, residuals = leading_eigenpairs(
            multiply_by_covariance, dimensions, components, seed
        )
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )
        rank = len(variances)
        weights = axes / np.sqrt(variances)
        moments = average(
            mean,
            lambda rows: np.append(np.vdot(rows, rows), _gram_matrix(rows @ weights)),
            1 + rank**2,
        )
    finally:
        blocks_df.unpersist()
    identity_error = np.abs(moments[1:] - np.eye(rank).ravel()).max(initial=0.0)
    return Whitening(
        count,
        mean,
        axes,
        variances,
        residuals,
        float(moments[0]),
        float(identity_error),
    )


def with_whitened(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Add a ``whitened`` column: each ``embedding`` centred, projected onto the components and scaled to unit variance.

    The result is null if the vector is null, has the wrong length or contains a null or non-finite entry. Rows are
    transformed independently, without a shuffle, and an existing ``whitened`` column is replaced.
    """
    mean = whitening.mean
    weights_bc = embeddings.sparkSession.sparkContext.broadcast(
        whitening.axes / np.sqrt(whitening.variances)
    )

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
        ) @ weights_bc.value
        offsets = np.append(0, np.cumsum(is_valid) * whitened.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    vector = F.col("embedding").cast("array<double>")
    return embeddings.withColumn(
        "whitened",
        whiten(F.when(is_finite(vector) & (F.size(vector) == len(mean)), vector)),
    )


def whitening_table(spark: SparkSession, whitening: Whitening) -> DataFrame:
    """Serialise a fitted transform as one row, so that future vectors can be projected into the same space."""
    record = {
        name: np.asarray(value).tolist() for name, value in vars(whitening).items()
    }
    return create_local_dataframe(spark, [record], WHITENING_COLUMNS)


def whitening_from_table(df: DataFrame) -> Whitening:
    """Deserialise a fitted transform from the output of ``whitening_table``."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError("A stored whitening has exactly one row")
    (row,) = rows
    mean, variances, residuals = map(np.array, (row.mean, row.variances, row.residuals))
    axes = np.reshape(row.axes, (len(mean), len(variances)))
    return Whitening(
        row["count"],
        mean,
        axes,
        variances,
        residuals,
        row.total_variance,
        row.identity_error,
    )


def _gram_matrix(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each block of vectors into one binary value to avoid per-row serialisation between the cache and Python."""
    for batch in filter(len, batches):
        rows = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
        for block in np.array_split(
            rows, min(len(rows), -(-rows.size // ENTRIES_PER_BLOCK))
        ):
            yield pa.record_batch({"block": [block.tobytes()]})
