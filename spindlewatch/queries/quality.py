"""Data quality checks on stored and incoming data."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import profiling, quality
from spindlewatch.operators.events import failure_events
from spindlewatch.sources.storage import read_table


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that violate each of the warehouse's 22 constraints."""
    return quality.constraint_violations(read_table(spark, data_dir, "reading_feed"))


def rejected_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that a full load would quarantine, with the constraints each one violates."""
    feed = read_table(spark, data_dir, "reading_feed")
    return quality.rejected_rows(feed, quality.accepted_rows(feed))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feed, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "reading_feed"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in stored readings or incoming events that reference a missing machine or reading."""
    feed = read_table(spark, data_dir, "reading_feed")
    return quality.find_orphan_references(
        readings=read_table(spark, data_dir, "sensor_readings"),
        events=failure_events(feed),
        machines=read_table(spark, data_dir, "machine_roster"),
        incoming=quality.valid_rows(feed),
    )


def label_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings whose label and failure mode flags disagree."""
    return quality.find_label_flag_mismatches(
        read_table(spark, data_dir, "sensor_readings")
    )


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-range fields of each request, deduplicating retries."""
    return quality.check_requests(
        read_table(spark, data_dir, "scoring_requests").distinct()
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of every column in the reading and machine tables."""
    table_names = ("sensor_readings", "reading_feed", "machine_roster")
    return profiling.table_profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
