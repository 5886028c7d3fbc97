"""Table-level data quality checks for warehouse constraints and scoring request limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spindlewatch.functions.labels import all_matches, first_match, active_failure_modes
from spindlewatch.operators.events import ANY_MODE, failure_events
from spindlewatch.operators.observed import write_checking
from spindlewatch.schema import FLAGS, LABEL, READING_COLUMNS, READING_SCHEMA, TYPES
from spindlewatch.sources.storage import Folder

# Maps each row-level rule to the SQL predicate that detects a violation. NaN and infinities count as missing.
ROW_RULES = {
    **{
        f"not_null:{field.name}": f"{field.name} IS NULL"
        + (
            f" OR abs({field.name}) >= double('inf')"
            if field.dataType == DoubleType()
            else ""
        )
        for field in READING_SCHEMA
    },
    "domain:type": f"type NOT IN {TYPES}",
    **{f"domain:{flag}": f"{flag} NOT IN (0, 1)" for flag in FLAGS},
}
KEY_RULE = "unique:udi"

# Inclusive bounds for the sensor values in a scoring request.
REQUEST_LIMITS = {
    "air_temp_k": (250, 350),
    "process_temp_k": (250, 400),
    "rotational_speed_rpm": (0, 5000),
    "torque_nm": (0, 100),
    "tool_wear_min": (0, 500),
}


def valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that pass all ``ROW_RULES``."""
    return feed.filter(
        " AND ".join(f"NOT ({violation})" for violation in ROW_RULES.values())
    )


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Deduplicate valid rows by ``udi``, keeping the earliest arrival. Map-side aggregation reduces the shuffle."""
    earliest_row = F.min_by(F.struct(feed.drop("udi").columns), "arrival_id")
    return (
        valid_rows(feed)
        .groupBy("udi")
        .agg(earliest_row.alias("row"))
        .select("udi", "row.*")
        .select(*feed.columns)
    )


def rejected_rows(feed: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the feed rows missing from ``accepted_df``, with the violated rules in ``reason``."""
    violated_rules = F.array_join(all_matches(ROW_RULES), ",")
    rejected_df = feed.join(accepted_df.select("arrival_id"), "arrival_id", "left_anti")
    return rejected_df.withColumn(
        "reason", F.coalesce(F.nullif(violated_rules, F.lit("")), F.lit(KEY_RULE))
    )


def constraint_violations(feed: DataFrame) -> DataFrame:
    """Return the violation count and the earliest violating ``arrival_id`` for each rule.

    The feed is scanned once: row-level violations are counted while the keys are staged for the uniqueness check.
    """

    def stage_keys(df: DataFrame) -> DataFrame:
        return Folder.fresh(feed.sparkSession, "constraints").write(
            "keys", df.select("udi", "arrival_id")
        )

    keys, row_violations = write_checking(feed, ROW_RULES, stage_keys)
    non_null_keys = keys.filter("udi IS NOT NULL")
    first_arrivals = non_null_keys.groupBy("udi").agg(
        F.min("arrival_id").alias("arrival_id")
    )
    duplicates = non_null_keys.join(first_arrivals, "arrival_id", "left_anti")
    return row_violations.union(
        duplicates.select(F.lit(KEY_RULE), F.count("*"), F.min("arrival_id"))
    )


def merge_violations(violations: DataFrame) -> DataFrame:
    """Merge the violation summaries of several feeds into one row per rule."""
    agg_exprs = F.sum("violations").alias("violations"), F.min(
        "first_arrival_id"
    ).alias("first_arrival_id")
    return violations.groupBy("rule").agg(*agg_exprs)


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Find duplicate reading, event and machine keys. ``versions`` above 1 indicates conflicting records."""
    reading_versions = (
        feed.filter("udi IS NOT NULL")
        .groupBy(*READING_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    machine_types = (
        feed.select("product_id", "type")
        .dropna()
        .distinct()
        .withColumn("copies", F.lit(1))
    )

    def find_duplicates(key_name: str, df: DataFrame, *key_cols: str) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("versions"))
            .filter("occurrences > 1")
            .select(
                F.lit(key_name).alias("key_name"),
                F.concat_ws(":", *key_cols).alias("key_value"),
                "occurrences",
                "versions",
            )
        )

    return (
        find_duplicates("reading", reading_versions, "udi")
        .unionByName(
            find_duplicates(
                "event", failure_events(reading_versions), "udi", "failure_type"
            )
        )
        .unionByName(find_duplicates("machine", machine_types, "product_id"))
    )


def find_orphan_keys(
    relation: str, child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Find child ``join_key`` values with no matching parent. Child rows are aggregated before the join."""
    child_counts = (
        child_df.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return child_counts.join(parent_df.select(join_key), join_key, "left_anti").select(
        F.lit(relation).alias("relation"),
        F.col(join_key).cast("string").alias("missing_key"),
        "orphan_rows",
    )


def find_orphan_references(
    readings: DataFrame,
    events: DataFrame,
    machines: DataFrame,
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Find orphaned values of the three foreign keys. Events may also reference ``incoming`` readings."""
    known_readings = (
        readings
        if incoming is None
        else readings.select("udi").union(incoming.select("udi").distinct())
    )
    return (
        find_orphan_keys("reading_machine", readings, machines, "product_id")
        .unionByName(find_orphan_keys("event_machine", events, machines, "product_id"))
        .unionByName(find_orphan_keys("event_reading", events, known_readings, "udi"))
    )


def find_label_flag_mismatches(readings: DataFrame) -> DataFrame:
    """Find readings whose failure label disagrees with their mode flags. Neither is corrected."""
    mismatch = first_match(
        {"failed_without_mode": f"{LABEL} = 1"}, "mode_without_failure"
    )
    return readings.filter(f"({LABEL} = 1) != ({ANY_MODE})").select(
        "udi",
        "product_id",
        LABEL,
        mismatch.alias("mismatch"),
        active_failure_modes().alias("raised_modes"),
    )


def request_violations() -> Column:
    """Return an array naming the request columns that are null or outside their allowed values."""
    constraints = {
        "type": f"type IN {TYPES}",
        **{
            sensor: f"{sensor} BETWEEN {low} AND {high}"
            for sensor, (low, high) in REQUEST_LIMITS.items()
        },
    }
    return all_matches(
        {
            column: f"({condition}) IS NOT TRUE"
            for column, condition in constraints.items()
        }
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, returning its invalid columns and whether it is accepted for scoring."""
    return requests.select(
        "request_id", request_violations().alias("offending")
    ).selectExpr(
        "request_id",
        "array_join(offending, ',') AS violations",
        "size(offending) AS violation_count",
        "size(offending) = 0 AS accepted",
    )
