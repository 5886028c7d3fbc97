"""Streaming jobs that each replay a full archived table in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.models.bundle import load_bundles
from spindlewatch.models.inputs import AUTOENCODER
from spindlewatch.plans.drift import build_daily_drift_table
from spindlewatch.plans.verdicts import released_models
from spindlewatch.plans.warehouse import (
    FAILURE_EVENTS,
    MACHINE_STATISTICS,
    MACHINES,
    READINGS,
    DerivedTable,
    Warehouse,
)
from spindlewatch.schema import SENSORS
from spindlewatch.sources.exports import cleaned_readings
from spindlewatch.sources.replay import land_exports, replay
from spindlewatch.sources.storage import Folder, read_table
from spindlewatch.streaming.control import await_all
from spindlewatch.streaming.ingest import (
    score_request_stream,
    ingest_exports,
    ingest_feed,
)
from spindlewatch.streaming.machines import read_current_machines, upsert_machines


def _stream_feed_to_warehouse(
    spark: SparkSession, data_dir: str, *derived_tables: DerivedTable
) -> Warehouse:
    folder = Folder.fresh(spark, "feed-stream")
    warehouse = Warehouse(folder / "warehouse", derived_tables)
    landing_dir = folder.path_of("landing")

    def start_machine_upserts() -> list[StreamingQuery]:
        return upsert_machines(warehouse) if MACHINES in derived_tables else []

    feed = read_table(spark, data_dir, "reading_feed")
    replay(
        feed,
        "arrival_id",
        landing_dir,
        lambda: await_all(
            [*ingest_feed(landing_dir, warehouse), *start_machine_upserts()]
        ),
    )
    await_all(start_machine_upserts())
    return warehouse


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV exports in batches of whole files and return the cleaned table."""
    folder = Folder.fresh(spark, "export-stream")
    lines = read_table(spark, data_dir, "csv_lines")
    landing_dir = folder.path_of("landing")
    replay(
        lines,
        "file_name",
        landing_dir,
        lambda: await_all(ingest_exports(landing_dir, folder)),
        land_exports,
    )
    return spark.read.schema(cleaned_readings(lines).schema).parquet(
        folder.path_of("cleaned")
    )


def stream_reading_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the warehouse and return the accepted readings with their stored measures."""
    return (
        _stream_feed_to_warehouse(spark, data_dir).table(READINGS).drop("received_at")
    )


def stream_machine_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines table, upserted from a keyed streaming aggregation after every batch of the feed."""
    return read_current_machines(_stream_feed_to_warehouse(spark, data_dir, MACHINES))


def stream_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its failure events, each emitted exactly once."""
    events = _stream_feed_to_warehouse(spark, data_dir, FAILURE_EVENTS).table(
        FAILURE_EVENTS
    )
    return events.select("udi", "failure_type", "product_id", *SENSORS)


def stream_machine_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling statistics over each machine's ten latest readings, updated as the feed is streamed."""
    return (
        _stream_feed_to_warehouse(spark, data_dir, MACHINE_STATISTICS)
        .table(MACHINE_STATISTICS)
        .drop("recent")
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed feed's daily reconstruction error and anomaly rate, with stored readings as the baseline."""
    (autoencoder,) = load_bundles(
        read_table(spark, data_dir, "model_bundles"), AUTOENCODER
    )
    drift_table = build_daily_drift_table(
        autoencoder, read_table(spark, data_dir, "sensor_readings")
    )
    return (
        _stream_feed_to_warehouse(spark, data_dir, drift_table)
        .table(drift_table)
        .drop("error_sum", "anomalies")
    )


def stream_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the stored models, deduplicating retries to one row per request."""
    folder = Folder.fresh(spark, "request-stream")
    models = released_models(read_table(spark, data_dir, "model_bundles"))
    landing_dir = folder.path_of("landing")
    requests = read_table(spark, data_dir, "scoring_requests")
    replay(
        requests,
        "request_id",
        landing_dir,
        lambda: await_all(score_request_stream(landing_dir, models, folder)),
    )
    return folder.read("verdicts")
