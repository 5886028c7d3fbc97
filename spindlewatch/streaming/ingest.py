"""Streaming ingestion of raw exports, the reading feed and scoring requests.

Each stream reads files from a landing folder; see ``control`` for how it is started and resumed. Late data is always
accepted, so none of the streams uses a watermark.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.models.bundle import ModelBundle
from spindlewatch.models.scoring import predict_requests
from spindlewatch.plans.warehouse import Warehouse
from spindlewatch.schema import FEED_SCHEMA, REQUEST_SCHEMA
from spindlewatch.sources.exports import (
    cleaned_readings,
    malformed_lines,
    read_exports,
    refusing_reordered,
)
from spindlewatch.sources.storage import Folder
from spindlewatch.streaming.control import file_stream_reader, start
from spindlewatch.streaming.machines import update_machine_changelog


def ingest_exports(
    landing_dir: str, output: Folder, interval: str | None = None, strict: bool = False
) -> list[StreamingQuery]:
    """Append each incoming CSV export exactly once to the ``cleaned`` and ``malformed_lines`` tables.

    Fields are mapped by position. If ``strict``, a reordered header fails the query before its batch is committed.
    """
    raw_df = read_exports(file_stream_reader(output), landing_dir)
    return [
        _start_append_stream(
            cleaned_readings(refusing_reordered(raw_df) if strict else raw_df),
            output,
            "cleaned",
            interval,
        ),
        _start_append_stream(
            malformed_lines(raw_df), output, "malformed_lines", interval
        ),
    ]


def ingest_feed(
    landing_dir: str, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Append incoming feed rows to the warehouse and update its derived tables.

    Rows are deduplicated against the stored readings, so the query can continue from any existing warehouse and
    keeps no copy of the keys in streaming state. The warehouse detects and skips replayed batches.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.append(batch_df)
        update_machine_changelog(warehouse)

    feed_df = (
        file_stream_reader(warehouse.folder).schema(FEED_SCHEMA).parquet(landing_dir)
    )
    return [
        start(
            feed_df.writeStream.foreachBatch(append_batch),
            warehouse.folder,
            "feed",
            interval,
        )
    ]


def score_request_stream(
    landing_dir: str,
    models: Sequence[ModelBundle],
    output: Folder,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append one prediction per request to the ``verdicts`` table. Deduplication state holds every ``request_id``."""
    requests_df = file_stream_reader(output).schema(REQUEST_SCHEMA).parquet(landing_dir)
    deduplicated_df = requests_df.mapInArrow(
        _deduplicate_batches, REQUEST_SCHEMA
    ).dropDuplicates(["request_id"])
    return [
        _start_append_stream(
            predict_requests(deduplicated_df, models), output, "verdicts", interval
        )
    ]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``request_id`` before the shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so a retry storm would otherwise all go to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"], return_index=True)
        yield batch.take(first_indices)


def _start_append_stream(
    df: DataFrame, output: Folder, table: str, interval: str | None
) -> StreamingQuery:
    return start(
        df.writeStream.format("parquet").option("path", output.path_of(table)),
        output,
        table,
        interval,
    )
