import gc
import os

import numpy as np
import pytest

from spindlewatch.operators import sums


@pytest.mark.parametrize(
    ("fan_in", "collected_bytes"), [(32, 1 << 20), (2, 1 << 20), (32, 1)]
)
def test_partition_vector_sum_is_independent_of_aggregation_depth(
    spark, monkeypatch, fan_in, collected_bytes
):
    for name, value in {
        "PIECE": 4,
        "FAN_IN": fan_in,
        "MAX_COLLECTED_BYTES": collected_bytes,
    }.items():
        monkeypatch.setattr(sums, name, value)

    def count_last_digits(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 10, minlength=10)
                for batch in batches
            ),
            np.zeros(10),
        )

    df = spark.range(0, 1000, numPartitions=7).filter("id >= 197")
    assert (
        list(sums.sum_partition_vectors(df, count_last_digits, 10, 7))
        == [80] * 7 + [81] * 3
    )


def test_gc_freeze_runs_once_per_worker(spark):
    def get_worker_stats(batches):
        return np.array([os.getpid(), gc.get_freeze_count(), sum(map(len, batches))])

    df = spark.range(5, numPartitions=1)
    freeze_counts_by_pid = {}
    for _ in range(200):
        pid, freeze_count, _ = sums.sum_partition_vectors(df, get_worker_stats, 3, 1)
        freeze_counts_by_pid.setdefault(pid, []).append(freeze_count)
        if len(freeze_counts_by_pid[pid]) == 3:
            break
    _, second_count, third_count = freeze_counts_by_pid[pid]
    assert 10_000 < third_count <= second_count


@pytest.mark.parametrize(
    ("fan_in", "collected_bytes"), [(32, 1 << 20), (2, 1 << 20), (32, 1)]
)
def test_block_vector_sum_is_independent_of_aggregation_depth(
    spark, monkeypatch, fan_in, collected_bytes
):
    for name, value in {
        "PIECE": 4,
        "FAN_IN": fan_in,
        "MAX_COLLECTED_BYTES": collected_bytes,
    }.items():
        monkeypatch.setattr(sums, name, value)
    rdd = spark.sparkContext.range(197, 1000, numSlices=7)
    total = sums.sum_block_vectors(
        rdd,
        lambda partition: np.bincount(np.fromiter(partition, int) % 10, minlength=10),
        10,
    )
    assert list(total) == [80] * 7 + [81] * 3
