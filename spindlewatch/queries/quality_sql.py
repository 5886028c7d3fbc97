"""DuckDB reference SQL for the ``quality`` queries."""

from spindlewatch.queries.shared_sql import (
    ACCEPTED_FEED,
    FLAGS,
    IS_VALID,
    READING,
    REQUEST_VIOLATIONS,
    failure_events_sql,
)
from spindlewatch.schema import FEED_SCHEMA, READING_SCHEMA

_COLUMNS = {
    "sensor_readings": {
        field.name: field.dataType.simpleString() for field in READING_SCHEMA
    },
    "reading_feed": {
        field.name: field.dataType.simpleString() for field in FEED_SCHEMA
    },
    "machine_roster": {
        "product_id": "string",
        "type": "string",
        "created_at": "timestamp",
    },
}
_VIOLATION_PREDICATES = {
    **{
        f"not_null:{name}": f"{name} IS NULL"
        + (f" OR NOT isfinite({name})" if dtype == "double" else "")
        for name, dtype in _COLUMNS["sensor_readings"].items()
    },
    "domain:type": "type NOT IN ('L', 'M', 'H')",
    **{f"domain:{flag}": f"{flag} NOT IN (0, 1)" for flag in FLAGS.split(", ")},
    "unique:udi": "EXISTS (FROM reading_feed other WHERE other.udi = feed.udi AND other.arrival_id < feed.arrival_id)",
}

CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS violations, min(arrival_id) AS first_arrival_id"
    f" FROM reading_feed feed WHERE {predicate}"
    for rule, predicate in _VIOLATION_PREDICATES.items()
)

_ROW_VIOLATIONS = ", ".join(
    f"if({predicate}, '{rule}', NULL)"
    for rule, predicate in _VIOLATION_PREDICATES.items()
    if rule != "unique:udi"
)
REJECTED_FEED_ROWS = f"""
SELECT *, if({IS_VALID}, 'unique:udi', concat_ws(',', {_ROW_VIOLATIONS})) AS reason
FROM reading_feed ANTI JOIN {ACCEPTED_FEED} USING (arrival_id)
"""

DUPLICATE_KEYS = f"""
FROM (
    SELECT 'reading' AS key_name, udi::VARCHAR AS key_value, count(*) AS occurrences,
           count(DISTINCT row({READING})) AS versions
    FROM reading_feed GROUP BY udi
    UNION ALL
    SELECT 'event', udi || ':' || failure_type, count(*), count(DISTINCT row({READING}))
    FROM {failure_events_sql("reading_feed")} GROUP BY udi, failure_type
    UNION ALL
    SELECT 'machine', product_id, count(DISTINCT type), count(DISTINCT type) FROM reading_feed GROUP BY product_id
)
WHERE key_value IS NOT NULL AND occurrences > 1
"""

ORPHAN_REFERENCES = f"""
WITH incoming AS {failure_events_sql("reading_feed")},
     known AS (SELECT udi FROM sensor_readings UNION SELECT udi FROM reading_feed WHERE {IS_VALID})
SELECT relation, missing_key, count(*) AS orphan_rows
FROM (
    SELECT 'reading_machine' AS relation, product_id AS missing_key
    FROM sensor_readings ANTI JOIN machine_roster USING (product_id)
    UNION ALL SELECT 'event_machine', product_id FROM incoming ANTI JOIN machine_roster USING (product_id)
    UNION ALL SELECT 'event_reading', udi::VARCHAR FROM incoming ANTI JOIN known USING (udi)
)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

LABEL_FLAG_MISMATCHES = """
SELECT udi, product_id, machine_failure,
       CASE machine_failure WHEN 1 THEN 'failed_without_mode' ELSE 'mode_without_failure' END AS mismatch,
       concat_ws(',', ['TWF'][twf], ['HDF'][hdf], ['PWF'][pwf], ['OSF'][osf], ['RNF'][rnf]) AS raised_modes
FROM sensor_readings WHERE machine_failure <> greatest(twf, hdf, pwf, osf, rnf)
"""

REQUEST_RANGE_CHECK = f"""
SELECT DISTINCT request_id, coalesce(list_aggregate(faults, 'string_agg', ','), '') AS violations,
       list_count(faults)::INT AS violation_count, list_count(faults) = 0 AS accepted
FROM (SELECT request_id, {REQUEST_VIOLATIONS} AS faults FROM scoring_requests)
"""

TABLE_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type,"
    f" count(*) AS row_count, count({name}) FILTER ({f'NOT isnan({name})' if dtype == 'double' else 'true'})"
    f" AS non_null_count FROM {table}"
    for table, columns in _COLUMNS.items()
    for position, (name, dtype) in enumerate(columns.items(), 1)
)
