"""DuckDB reference SQL for the ``preparation`` queries whose results do not depend on random sampling."""

from spindlewatch.queries.shared_sql import (
    ALL_MEASURES,
    MACHINE_HISTORY,
    MACHINE_WINDOWS,
    SENSORS,
    TEMP_DIFF,
    format_columns,
)

_FINITE_SENSORS = format_columns("CASE WHEN isfinite({0}) THEN {0} END AS {0}", SENSORS)
_NUMERIC_FEATURES = f"{SENSORS}, temp_diff_k, power_kw, temp_ratio, torque_per_rpm, temp_x_speed, torque_x_wear"

MACHINE_HISTORY_FEATURES = (
    f"SELECT udi, product_id, {MACHINE_HISTORY} FROM sensor_readings {MACHINE_WINDOWS}"
)

DOMAIN_FEATURES = f"""
SELECT *, {TEMP_DIFF} AS temp_diff_k, process_temp_k / nullif(air_temp_k, 0) AS temp_ratio,
       torque_nm * (rotational_speed_rpm * 2e0 * pi() / 60) / 1000 AS power_kw,
       torque_nm / (rotational_speed_rpm + 1e-5) AS torque_per_rpm,
       torque_nm * tool_wear_min AS torque_toolwear_interaction
FROM (SELECT arrival_id, udi, product_id, type, {_FINITE_SENSORS}, machine_failure FROM reading_feed)
"""

MODEL_INPUT_FEATURES = f"""
SELECT *, {ALL_MEASURES} FROM (SELECT DISTINCT request_id, type, {_FINITE_SENSORS} FROM scoring_requests)
"""

SPLIT_SUMMARY = """
WITH sizes AS (
    SELECT machine_failure, round(count(*) / 5) AS test, round((count(*) - test) / 5) AS validation,
           count(*) - test - validation AS train
    FROM sensor_readings GROUP BY machine_failure
)
SELECT split, sum(size)::BIGINT AS "rows", sum(size * machine_failure)::BIGINT AS failures,
       failures / "rows" AS failure_rate
FROM sizes UNPIVOT (size FOR split IN (test, validation, train)) WHERE size > 0 GROUP BY split
"""

CLASS_BALANCE_WEIGHTS = """
SELECT machine_failure, count(*) AS readings, count(*) / sum(count(*)) OVER () AS class_share,
       avg(count(*)) OVER () / count(*) AS class_weight
FROM sensor_readings GROUP BY machine_failure
"""

_IMPUTED_FEATURES = format_columns(
    "coalesce({0}, (SELECT median({0}::DOUBLE) FROM measured)) AS {0}",
    _NUMERIC_FEATURES,
)
_SCALING_TEMPLATE = "({0} - (SELECT avg({0}) FROM seen)) / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM seen) AS {0}"
PREPROCESS_REQUESTS = f"""
WITH measured AS (SELECT *, {ALL_MEASURES} FROM sensor_readings),
     seen AS (SELECT type, {_IMPUTED_FEATURES} FROM measured),
     usual AS (SELECT type FROM seen GROUP BY type ORDER BY count(*) DESC, type LIMIT 1),
     asked AS (SELECT request_id, coalesce(type, (FROM usual)) AS variant, {_IMPUTED_FEATURES} FROM ({MODEL_INPUT_FEATURES}))
SELECT request_id, {format_columns(_SCALING_TEMPLATE, _NUMERIC_FEATURES)},
       {format_columns("(variant = upper('{0}') AND variant IN (SELECT type FROM seen))::INT AS type_{0}", "h, l, m")}
FROM asked
"""
