"""Tree aggregation of per-partition vectors, such as gradients or histograms."""

import gc
import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Vectors are sent in chunks of this length, skipping all-zero ones. A task sums at most ``FAN_IN`` chunks at a time.
PIECE = 1 << 15
FAN_IN = 32
MAX_COLLECTED_BYTES = 64 << 20

BatchAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]

_COLUMNS = (
    StructType()
    .add("piece", "integer")
    .add("source", "integer")
    .add("amounts", "binary")
)


def sum_partition_vectors(
    rows: DataFrame, summarise: BatchAggregator, size: int, num_partitions: int
) -> np.ndarray:
    """Apply ``summarise`` to each partition's Arrow batches and sum the resulting vectors of length ``size``.

    The driver collects at most ``MAX_COLLECTED_BYTES`` or one vector, whichever is larger. Vectors are summed in
    partition order, regardless of task completion order.
    """
    partial_sums = rows.mapInArrow(
        partial(_aggregate_to_chunks, summarise, PIECE), _COLUMNS
    )
    while num_partitions > max(1, min(FAN_IN, MAX_COLLECTED_BYTES // (8 * size))):
        grouped = partial_sums.withColumn(
            "group", F.expr(f"int(source div {FAN_IN})")
        ).groupBy("piece", "group")
        partial_sums = grouped.applyInArrow(_sum_chunks, _COLUMNS)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    collected = partial_sums.toArrow()
    total = np.zeros(size)
    for chunk_id, chunk in _iter_chunks_by_source(collected):
        total[chunk_id * PIECE : (chunk_id + 1) * PIECE] += chunk
    return total


def sum_block_vectors(
    blocks: RDD, summarise: Callable[[Iterator], np.ndarray], size: int
) -> np.ndarray:
    """RDD version of ``sum_partition_vectors`` that avoids query planning overhead across thousands of short passes."""
    chunk_size, fan_in = PIECE, FAN_IN

    def aggregate_partition(
        source: int, partition: Iterator
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        return (
            ((source, chunk_id), chunk)
            for chunk_id, chunk in _split_into_chunks(summarise(partition), chunk_size)
        )

    def sum_group(
        group: tuple[tuple[int, int], Iterator],
    ) -> tuple[tuple[int, int], np.ndarray]:
        return group[0], sum(
            chunk for _, chunk in sorted(group[1], key=lambda item: item[0])
        )

    partial_sums = blocks.mapPartitionsWithIndex(aggregate_partition)
    num_partitions = blocks.getNumPartitions()
    total = np.zeros(size)
    while num_partitions > max(1, min(FAN_IN, MAX_COLLECTED_BYTES // (8 * size))):
        num_partitions = math.ceil(num_partitions / FAN_IN)
        num_tasks = min(
            blocks.getNumPartitions(), num_partitions * math.ceil(size / PIECE)
        )
        partial_sums = partial_sums.groupBy(
            lambda item: (item[0][0] // fan_in, item[0][1]), num_tasks
        ).map(sum_group)
    for (_, chunk_id), chunk in sorted(
        partial_sums.collect(), key=lambda item: item[0]
    ):
        total[chunk_id * PIECE : (chunk_id + 1) * PIECE] += chunk
    if num_partitions < blocks.getNumPartitions():
        partial_sums.cleanShuffleDependencies()
    return total


def _aggregate_to_chunks(
    summarise: BatchAggregator, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in _split_into_chunks(summarise(batches), length):
        yield _chunk_to_batch(chunk_id, TaskContext.get().partitionId(), chunk)


def _split_into_chunks(
    vector: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    values = np.asarray(vector, float).ravel()
    for chunk_id, start in enumerate(range(0, len(values), length)):
        if (chunk := values[start : start + length]).any():
            yield chunk_id, chunk
    _freeze_worker_gc()


@cache
def _freeze_worker_gc() -> None:
    """Exclude already loaded objects from cyclic garbage collection, once per Python worker.

    A worker runs a full collection after every task, which blocks its next task. Traversing NumPy, Arrow and
    pandas objects takes longer than a short pass. Frozen objects are still freed by reference counting.
    """
    gc.collect()
    gc.freeze()


def _chunk_to_batch(piece: int, source: int, amounts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "piece": np.int32([piece]),
            "source": np.int32([source]),
            "amounts": [amounts.tobytes()],
        }
    )


def _iter_chunks_by_source(pieces: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for row_index in np.argsort(pieces["source"].to_numpy(), kind="stable"):
        yield pieces["piece"][row_index].as_py(), np.frombuffer(
            pieces["amounts"][row_index].as_buffer()
        )


def _sum_chunks(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
    total = sum(chunk for _, chunk in _iter_chunks_by_source(pieces))
    return pa.table(_chunk_to_batch(key[0].as_py(), key[1].as_py(), total))
