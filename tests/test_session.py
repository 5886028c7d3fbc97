import gc
import time
from types import SimpleNamespace

import pytest
from spindlewatch.session import (
    UNIX_SOCKETS_SETTING,
    checkpoint_dataframe,
    new_run_dir,
    get_scratch_dir,
    repartition_if_small,
    task_count,
    with_defaults,
)
from spindlewatch.sources.storage import Folder


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_local_master_defaults_to_unix_sockets():
    assert with_defaults({"spark.master": "local[4]"})[UNIX_SOCKETS_SETTING] == "true"
    assert (
        with_defaults({"spark.master": "local", UNIX_SOCKETS_SETTING: "false"})[
            UNIX_SOCKETS_SETTING
        ]
        == "false"
    )
    for conf in (
        {},
        {"spark.master": "yarn"},
        {"spark.master": "local-cluster[2,1,1024]"},
    ):
        assert UNIX_SOCKETS_SETTING not in with_defaults(conf)


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_run_dir(spark, "job")
    second_dir = new_run_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize(
    ("rows", "tasks"), [(0, 1), (250, 2), (5_000, 8), (1_000_001, 1001)]
)
def test_task_count_targets_core_count_within_row_limits(spark, rows, tasks):
    assert task_count(spark, rows, min_rows=100, max_rows=1000) == tasks


def test_repartitions_only_when_too_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=20)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == 8
    )


def test_unreferenced_checkpoint_is_cleaned_up(spark):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    existing_files = set(scratch_dir.file_names("."))
    df = checkpoint_dataframe(spark.range(10))
    (checkpoint_name,) = set(scratch_dir.file_names(".")) - existing_files
    del df
    deadline = time.monotonic() + 60
    while scratch_dir.has_file(checkpoint_name) and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not scratch_dir.has_file(checkpoint_name)
