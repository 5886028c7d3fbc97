"""Maintain the current row for each machine with a keyed streaming aggregation.

A warehouse batch stores only per-machine deltas, which are appended to a changelog once the batch is committed. A
streaming query aggregates the changelog by machine in update mode, so each micro-batch updates state only for the
changed machines and upserts their full rows. No step reads the machines that are already stored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.operators.events import merge_machine_batches
from spindlewatch.plans.warehouse import MACHINES, Warehouse
from spindlewatch.sources.batches import Snapshot, Table
from spindlewatch.streaming.control import file_stream_reader, start

LOG, UPSERTS = "machine_log", "machine_upserts"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("product_id").orderBy(
        F.desc("base"), F.desc("batch")
    )
    return (
        versions.withColumn("age", F.row_number().over(version_window))
        .filter("age = 1")
        .drop("age")
    )


# ``base`` identifies the full load that a row builds on. The next full load resets all counters.
CURRENT_MACHINES = Table(
    "machines", f"{MACHINES.columns}, base int", merge=_get_latest_versions
)


def update_machine_changelog(warehouse: Warehouse) -> None:
    """Append committed batches missing from the changelog. The first entry after a full load holds all machines.

    Each entry is staged and then moved into the changelog, so a stream never reads one that will be overwritten.
    Only the warehouse's writer may call this.
    """
    folder = warehouse.folder
    snapshot = Snapshot(warehouse.folder)
    if not snapshot.has(MACHINES):
        return
    latest_id = snapshot.latest.number
    base_id = snapshot.latest.base
    last_logged_id = next(
        (
            batch_id
            for batch_id in range(latest_id, base_id - 1, -1)
            if folder.has_file(f"{LOG}/{batch_id}")
        ),
        None,
    )
    for batch_id in (
        [latest_id]
        if last_logged_id is None
        else range(last_logged_id + 1, latest_id + 1)
    ):
        changes_df = (
            snapshot.read(MACHINES)
            if last_logged_id is None
            else snapshot.added(MACHINES, batch_id)
        )
        folder.write(
            f"_next_{LOG}",
            changes_df.withColumns({"base": F.lit(base_id), "batch": F.lit(batch_id)}),
        )
        folder.move(f"_next_{LOG}", f"{LOG}/{batch_id}")


def upsert_machines(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Stream the changelog written by ``ingest_feed`` and upsert the full row of each changed machine.

    Rows hold totals rather than deltas, so replaying a batch is idempotent.
    """
    folder = warehouse.folder

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(folder / UPSERTS)
        snapshot.stage(CURRENT_MACHINES, batch_df, full=False)
        snapshot.commit(full=False, source=str(batch_id))

    folder.put_file(f"{LOG}/_followed")
    reader = file_stream_reader(folder).schema(f"{CURRENT_MACHINES.columns}, batch int")
    totals_df = merge_machine_batches(
        reader.parquet(folder.path_of(LOG), recursiveFileLookup=True), "base"
    )
    return [
        start(
            totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            folder,
            "machines",
            interval,
        )
    ]


def read_current_machines(warehouse: Warehouse) -> DataFrame:
    """Read the latest rows written by ``upsert_machines``. Empty until it has processed the latest full load."""
    latest_batch = Snapshot(warehouse.folder).latest
    machines_df = Snapshot(warehouse.folder / UPSERTS).read(CURRENT_MACHINES)
    return machines_df.filter(
        F.col("base") == (latest_batch.base if latest_batch else 0)
    ).drop("base")
