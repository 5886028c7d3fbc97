"""Build failure events and the machine dimension from readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.labels import active_failure_modes, type_at
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.schema import LABEL, MODES, SENSORS

EVENT_COLUMNS = ("event_id", "udi", "product_id", "failure_type", *SENSORS)

ANY_MODE = " OR ".join(f"{mode} = 1" for mode in MODES)


def failures_with_modes(readings: DataFrame) -> DataFrame:
    """Return failed readings with an active failure mode, adding ``modes``, their names in ``MODES`` order."""
    return readings.filter(f"{LABEL} = 1 AND ({ANY_MODE})").withColumn(
        "modes", F.split(active_failure_modes(), ",")
    )


def explode_failure_modes(failures: DataFrame) -> DataFrame:
    """Explode ``modes`` into one row per ``failure_type``."""
    return failures.withColumn("failure_type", F.explode("modes")).drop("modes")


def failure_events(readings: DataFrame) -> DataFrame:
    """Return one row per active mode of each failed reading. Both the label and the mode flag must be set."""
    return explode_failure_modes(failures_with_modes(readings))


def numbered_events(readings: DataFrame, id_offset: int = 0) -> DataFrame:
    """Return events with a sequential ``event_id`` from ``id_offset + 1``, ordered by ``udi`` and mode position."""
    failures = failures_with_modes(readings).select(
        "udi", "product_id", *SENSORS, "modes"
    )
    return (
        OrderedRows(failures, ["udi"])
        .windowed({"events_through": "size(modes)"})
        .select("*", F.posexplode("modes").alias("place", "failure_type"))
        .withColumn(
            "event_id",
            F.expr(f"{id_offset} + events_through - size(modes) + place + 1"),
        )
        .select(*EVENT_COLUMNS)
    )


def machines(readings: DataFrame, order_col: str = "udi") -> DataFrame:
    """Return one row per machine with its ``udi`` range, reading count and failure count.

    ``type`` comes from the machine's first reading by ``order_col``. If the readings have a ``received_at``
    column, ``created_at`` comes from that same reading.
    """
    optional_aggs = (
        [F.min_by("received_at", order_col).alias("created_at")]
        if "received_at" in readings.columns
        else []
    )
    return readings.groupBy("product_id").agg(
        type_at(order_col).alias("type"),
        F.min("udi").alias("first_udi"),
        F.max("udi").alias("last_udi"),
        F.count("*").alias("reading_count"),
        F.sum(LABEL).alias("total_failures"),
        *optional_aggs,
    )


def merge_machine_batches(machine_batches: DataFrame, *by: str) -> DataFrame:
    """Merge per-batch machine rows into one row per machine and ``by`` group. Supports batch and streaming input.

    ``type`` and ``created_at`` come from the machine's earliest ``batch``.
    """
    return machine_batches.groupBy("product_id", *by).agg(
        type_at("batch").alias("type"),
        F.min("first_udi").alias("first_udi"),
        F.max("last_udi").alias("last_udi"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("total_failures").alias("total_failures"),
        F.min_by("created_at", "batch").alias("created_at"),
    )
