"""DuckDB SQL reference implementations of the ``ingestion`` queries."""

from spindlewatch.queries.shared_sql import (
    ACCEPTED_FEED,
    ALL_MEASURES,
    EVENTS,
    MACHINE_COUNTERS,
    MACHINE_HISTORY,
    MACHINE_WINDOWS,
    READING,
    SENSORS,
    format_columns,
    failure_events_sql,
)
from spindlewatch.schema import READING_SCHEMA
from spindlewatch.sources.exports import HEADER

_FIELDS = [
    (f"f[{index}]", field.name, field.dataType.simpleString())
    for index, field in enumerate(READING_SCHEMA, 1)
]
_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {expr} <> '' AND NOT (regexp_full_match({expr}, '{_NUMBER_PATTERNS[dtype]}')"
    f" AND coalesce(isfinite(try_cast({expr} AS {dtype})), false)) THEN '{name}'"
    for expr, name, dtype in _FIELDS
    if dtype in _NUMBER_PATTERNS
)
_LINES = f"""(
    SELECT *, len(f) AS field_count, CASE WHEN len(f) <> 14 THEN NULL {_INVALID_NUMBER_CASES} END AS bad_column
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
)"""
_WELL_FORMED = f"""(
    SELECT {", ".join(f"try_cast(nullif({expr}, '') AS {dtype}) AS {name}" for expr, name, dtype in _FIELDS)}
    FROM {_LINES} WHERE field_count = 14 AND bad_column IS NULL
)"""

CLEAN_RAW_CSV = f"""
SELECT {READING}, temp_diff_k, power_kw, wear_rate FROM (SELECT *, {ALL_MEASURES} FROM {_WELL_FORMED})
"""

REJECTED_CSV_LINES = f"""
SELECT line_id, file_name, line_no, field_count::INT AS field_count,
       CASE WHEN field_count = 14 THEN 'bad_number' ELSE 'field_count' END AS reason, bad_column
FROM {_LINES}
WHERE (field_count <> 14 OR bad_column IS NOT NULL) AND line NOT IN ('', '{HEADER}')
"""

RAW_TO_FEATURE_TABLE = f"""
WITH versions AS (SELECT DISTINCT * FROM {_WELL_FORMED} WHERE udi IS NOT NULL AND product_id IS NOT NULL),
     undisputed AS (SELECT *, {ALL_MEASURES} FROM versions QUALIFY count(*) OVER (PARTITION BY udi) = 1)
SELECT {READING}, temp_diff_k, power_kw, wear_rate, {MACHINE_HISTORY}, temp_ratio, torque_per_rpm,
       CASE WHEN tool_wear_min BETWEEN 0 AND 250
            THEN ['0-50', '51-100', '101-150', '151-200', '201-250'][greatest(1, (tool_wear_min + 49) // 50)]
       END AS tool_wear_bin,
       temp_x_speed, torque_x_wear,
       coalesce(type = 'H', false)::INT AS type_h,
       coalesce(type = 'L', false)::INT AS type_l,
       coalesce(type = 'M', false)::INT AS type_m
FROM undisputed {MACHINE_WINDOWS}
"""

MACHINE_DIMENSION = f"""
SELECT product_id, arg_min(type, udi) AS type, {MACHINE_COUNTERS} FROM sensor_readings GROUP BY product_id
"""

FAILURE_EVENT_TABLE = f"""
SELECT row_number() OVER (ORDER BY udi, mode_no) AS event_id, udi, product_id, failure_type, {SENSORS} FROM {EVENTS}
"""

LOAD_WAREHOUSE = f"""
WITH accepted AS {ACCEPTED_FEED}, raised AS {failure_events_sql("accepted")}
SELECT 'sensor_readings' AS object_name, count(*) AS row_count, count(DISTINCT product_id) AS machine_count
FROM accepted
UNION ALL SELECT 'machines', count(DISTINCT product_id), count(DISTINCT product_id) FROM accepted
UNION ALL SELECT 'failure_summary_per_machine', count(DISTINCT product_id), count(DISTINCT product_id) FROM accepted
UNION ALL SELECT 'failure_events', count(*), count(DISTINCT product_id) FROM raised
UNION ALL SELECT 'sensor_stats_per_type', count(DISTINCT type), NULL FROM accepted
UNION ALL SELECT 'rejected_rows', count(*) - (SELECT count(*) FROM accepted), NULL FROM reading_feed
UNION ALL SELECT 'pre_failure_windows', count(*), count(DISTINCT product_id)
          FROM raised JOIN accepted USING (product_id)
          WHERE accepted.machine_failure = 0 AND raised.udi - accepted.udi BETWEEN 1 AND 10
"""

APPEND_TO_WAREHOUSE = f"""
WITH merged AS (
    SELECT {READING}, 0 AS added, udi AS turn FROM sensor_readings
    UNION ALL
    SELECT {READING}, 1, arrival_id FROM {ACCEPTED_FEED} WHERE udi NOT IN (SELECT udi FROM sensor_readings)
)
SELECT product_id, first(type ORDER BY added, turn) AS type, {MACHINE_COUNTERS}, sum(added)::BIGINT AS added_readings,
       CASE WHEN min(added) = 1 THEN 'inserted' WHEN max(added) = 1 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged GROUP BY product_id
"""

_CHANGED_COLUMNS = format_columns(
    "CASE WHEN resent.{0} IS DISTINCT FROM held.{0} THEN '{0}' END", READING
)
RECONCILE_RESENT_READINGS = f"""
SELECT arrival_id, resent.udi, held.product_id AS stored_product_id, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       if(changed_columns = '', 'repeat', 'conflict') AS outcome
FROM reading_feed resent JOIN sensor_readings held ON resent.udi = held.udi
"""
