"""Measure the rows read by each Spark task using a temporary event log listener."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    scanned: int
    shuffled: int


@contextmanager
def recorded(spark: SparkSession) -> Iterator[Iterable[list[Task]]]:
    """Yield task metrics for each stage run in the ``with`` block, populated only after the block exits."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="event-log-"))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    tasks_by_stage = defaultdict(list)
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks_by_stage.values()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts = (
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
            tasks_by_stage[event["Stage ID"]].append(Task(*row_counts))
