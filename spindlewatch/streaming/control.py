"""Start and await file-source streaming queries that are checkpointed next to their output.

These queries can be stopped and restarted without losing or duplicating rows. Without an ``interval``, a query
processes the available files and terminates, which suits a scheduler. With one, such as ``"30 seconds"``, it keeps
running.
"""

import threading
from collections.abc import Iterable

from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from spindlewatch.sources.storage import Folder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def file_stream_reader(folder: Folder) -> DataStreamReader:
    """Return a stream reader that accepts old files. By default, Spark skips files modified over a week ago."""
    return folder.spark.readStream.option("maxFileAge", "36500d")


def start(
    writer: DataStreamWriter, output: Folder, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, forcing the RocksDB state store because state never expires and outgrows the heap."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the provider can be restored afterwards.
    with _STREAM_START_LOCK:
        original_provider = output.spark.conf.get(STATE_STORE_SETTING)
        output.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            return triggered_writer.option(
                "checkpointLocation", output.path_of(f"_progress/{name}")
            ).start()
        finally:
            output.spark.conf.set(STATE_STORE_SETTING, original_provider)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
