"""DuckDB SQL reference implementations of the ``analyses`` queries."""

from spindlewatch.queries.shared_sql import (
    ALL_MEASURES,
    EVENTS,
    FAILURE_RATE,
    FAILURE_COUNT,
    POWER,
    READING,
    SENSORS,
    STORED_MEASURES,
    TEMP_DIFF,
    format_columns,
    round_sql,
)

_MODES = "twf, hdf, pwf, osf, rnf"
_READINGS_WITH_MEASURES = f"(SELECT *, {ALL_MEASURES} FROM sensor_readings)"
_HEALTHY_READINGS = (
    f"(SELECT * FROM {_READINGS_WITH_MEASURES} WHERE machine_failure = 0)"
)
_LOOKBACK_STEPS = (
    f"(SELECT *, unnest(range(1, 11)) AS steps_before_failure FROM {EVENTS})"
)

READINGS_OVERVIEW = f"""
SELECT count(*) AS total_readings, count(DISTINCT product_id) AS total_machines, count(DISTINCT type) AS type_variants,
       min(udi) AS min_udi, max(udi) AS max_udi,
       {round_sql("avg(air_temp_k)", 3)} AS avg_air_temp_k,
       {round_sql("avg(process_temp_k)", 3)} AS avg_process_temp_k,
       {round_sql("avg(rotational_speed_rpm)", 1)} AS avg_rotational_speed_rpm,
       {round_sql("avg(torque_nm)", 3)} AS avg_torque_nm,
       {round_sql("avg(tool_wear_min)", 2)} AS avg_tool_wear_min
FROM sensor_readings
"""

FAILURE_MODE_SHARE = f"""
WITH raised AS {EVENTS}
SELECT failure_type, description, count(udi) AS event_count,
       {round_sql("1e2 * count(udi) / (SELECT greatest(count(*), 1) FROM raised)", 2)} AS pct_of_all_failures
FROM (VALUES ('TWF', 'Tool Wear Failure'), ('HDF', 'Heat Dissipation Failure'), ('PWF', 'Power Failure'),
             ('OSF', 'Overstrain Failure'), ('RNF', 'Random Failure')) modes(failure_type, description)
LEFT JOIN raised USING (failure_type) GROUP BY failure_type, description
"""

FAILURE_RATE_BY_TYPE = f"""
SELECT type, count(*) AS total_readings, {FAILURE_COUNT} AS total_failures, {FAILURE_RATE} AS failure_rate_pct,
       count(DISTINCT product_id) AS unique_machines,
       CASE type WHEN 'L' THEN 'Low quality variant' WHEN 'M' THEN 'Medium quality variant'
                 WHEN 'H' THEN 'High quality variant' END AS type_description
FROM sensor_readings GROUP BY type
"""

TOP_FAILING_MACHINES = f"""
SELECT row_number() OVER (ORDER BY {FAILURE_COUNT} DESC, product_id, type) AS rank_num,
       dense_rank() OVER (ORDER BY {FAILURE_COUNT} DESC) AS failure_dense_rank,
       product_id, type, {FAILURE_COUNT} AS failure_count, max(tool_wear_min) AS max_tool_wear,
       if({FAILURE_COUNT} = 1, 'Single failure', 'Multiple failures') AS failure_category
FROM sensor_readings GROUP BY product_id, type HAVING failure_count > 0 QUALIFY rank_num <= 20
"""

WEAR_RANKING = """
SELECT *, ['Highest wear (top 25%)', 'Above average wear', 'Below average wear',
           'Lowest wear (bottom 25%)'][wear_quartile] AS wear_category
FROM (
    SELECT udi, tool_wear_min, row_number() OVER untied AS wear_position, rank() OVER tied AS wear_rank,
           dense_rank() OVER tied AS wear_dense_rank, (ntile(4) OVER untied)::INT AS wear_quartile
    FROM sensor_readings
    WINDOW tied AS (ORDER BY tool_wear_min DESC), untied AS (ORDER BY tool_wear_min DESC, udi)
)
"""

TOP_WEAR_READINGS = f"""
SELECT udi, product_id, type, tool_wear_min, wear_rank, wear_dense_rank, wear_quartile,
       rotational_speed_rpm, torque_nm, machine_failure, wear_category
FROM ({WEAR_RANKING}) JOIN sensor_readings USING (udi, tool_wear_min) WHERE wear_rank <= 20
"""

FAILURE_TRANSITIONS = """
SELECT *, CASE WHEN machine_failure = 1 AND prev_reading_failure = 0 THEN 'FAILURE_START'
               WHEN machine_failure = 1 AND next_reading_failure = 1 THEN 'FAILURE_CONTINUES'
               WHEN machine_failure = 0 AND prev_reading_failure = 1 THEN 'STOP' ELSE 'NO_CHANGE' END AS transition
FROM (
    SELECT udi, product_id, type, tool_wear_min, machine_failure,
           (sum(machine_failure) OVER fleet)::BIGINT AS cumulative_failures,
           lag(machine_failure, 1, 0) OVER fleet AS prev_reading_failure,
           lead(machine_failure, 1, 0) OVER fleet AS next_reading_failure
    FROM sensor_readings WHERE type = 'L' WINDOW fleet AS (ORDER BY udi)
)
"""

FAILURE_ROLLING_AVGS = f"""
SELECT udi, product_id, type, air_temp_k, process_temp_k, torque_nm,
       {round_sql("avg(air_temp_k) OVER three", 3)} AS rolling_avg_air_temp,
       {round_sql("avg(tool_wear_min) OVER three", 1)} AS rolling_avg_wear, machine_failure
FROM sensor_readings WHERE machine_failure = 1 WINDOW three AS (ORDER BY udi ROWS 2 PRECEDING)
"""

PRE_FAILURE_READINGS = f"""
SELECT failure_type, raised.product_id AS failure_product_id, raised.udi AS failure_udi, healthy.udi AS pre_udi,
       steps_before_failure, {format_columns("healthy.{0}", SENSORS)}
FROM {_LOOKBACK_STEPS} raised
JOIN {_HEALTHY_READINGS} healthy ON healthy.udi = raised.udi - steps_before_failure AND healthy.type = raised.type
"""

FAILURE_RATE_BY_WEAR = f"""
SELECT CASE WHEN tool_wear_min <= 50 THEN '0-50 min' WHEN tool_wear_min <= 100 THEN '51-100 min'
            WHEN tool_wear_min <= 150 THEN '101-150 min' WHEN tool_wear_min <= 200 THEN '151-200 min'
            ELSE '201+ min' END AS wear_bin,
       count(*) AS total_readings, {FAILURE_COUNT} AS failures, {FAILURE_RATE} AS failure_rate_pct,
       {round_sql("avg(torque_nm)", 3)} AS avg_torque, {round_sql("avg(rotational_speed_rpm)", 1)} AS avg_speed,
       {round_sql("avg(air_temp_k)", 2)} AS avg_air_temp
FROM sensor_readings GROUP BY wear_bin
"""

FAILURE_PATTERN_HINTS = f"""
SELECT udi, failure_type, product_id, type, {SENSORS}, {TEMP_DIFF} AS temp_diff_k,
       CASE WHEN temp_diff_k > 10 THEN 'HIGH (>10K)' WHEN temp_diff_k > 8.6 THEN 'ELEVATED (>8.6K)'
            WHEN temp_diff_k >= 7 THEN 'ABOVE_AVERAGE (7-8.6K)' ELSE 'NORMAL' END AS temp_diff_category,
       CASE WHEN rotational_speed_rpm < 1380 AND temp_diff_k > 8.6 THEN 'HDF_LIKELY'
            WHEN torque_nm > 72 AND tool_wear_min > 200 THEN 'OSF_LIKELY'
            WHEN {POWER} < 3.5 OR {POWER} > 9 THEN 'PWF_LIKELY'
            WHEN tool_wear_min > 200 THEN 'TWF_LIKELY' ELSE 'UNCLASSIFIED' END AS failure_pattern_hint,
       row_number() OVER (ORDER BY {TEMP_DIFF} DESC, udi, failure_type) <= 20 AS in_top_20
FROM {EVENTS}
"""

LIFECYCLE_HALVES = f"""
SELECT lifecycle_half, ['First half', 'Second half'][lifecycle_half] AS period,
       count(*) AS readings, {FAILURE_COUNT} AS failures, {FAILURE_RATE} AS failure_rate_pct,
       {round_sql("avg(tool_wear_min)", 1)} AS avg_tool_wear,
       min(tool_wear_min) AS min_wear, max(tool_wear_min) AS max_wear,
       {round_sql("avg(torque_nm)", 2)} AS avg_torque, {round_sql("avg(air_temp_k)", 2)} AS avg_air_temp,
       {round_sql("avg(process_temp_k)", 2)} AS avg_process_temp, {round_sql("avg(rotational_speed_rpm)", 1)} AS avg_speed
FROM (SELECT *, (ntile(2) OVER (ORDER BY udi))::INT AS lifecycle_half FROM sensor_readings) GROUP BY lifecycle_half
"""

FAILURE_RATE_BY_POWER = f"""
SELECT type, kilowatts::INT AS power_bin, count(*) AS readings, {round_sql("avg(tool_wear_min)", 1)} AS avg_wear,
       {FAILURE_COUNT} AS failures, {FAILURE_RATE} AS failure_rate_pct
FROM (SELECT *, {round_sql(round_sql(POWER, 1), 0)} AS kilowatts FROM sensor_readings)
WHERE kilowatts BETWEEN 4 AND 8 GROUP BY type, kilowatts
"""

HEAT_FAILURE_PROFILE = f"""
SELECT count(*) AS hdf_event_count,
       {round_sql("avg(air_temp_k)", 2)} AS avg_air_temp_k, {round_sql("avg(process_temp_k)", 2)} AS avg_process_temp_k,
       {format_columns(round_sql("{0}(temp_diff_k)", 2) + " AS {0}_temp_diff_k", "avg, min, max")},
       {round_sql("avg(rotational_speed_rpm)", 1)} AS avg_speed_rpm, min(rotational_speed_rpm) AS min_speed_rpm,
       {round_sql("avg(torque_nm)", 2)} AS avg_torque_nm, {round_sql("avg(tool_wear_min)", 1)} AS avg_tool_wear_min,
       {FAILURE_COUNT} AS total_failures_in_events
FROM {_READINGS_WITH_MEASURES} WHERE machine_failure = 1 AND hdf = 1
"""

MODE_BY_TYPE_CROSSTAB = f"""
SELECT type, count(*) AS total_readings, count(DISTINCT product_id) AS unique_products, {FAILURE_COUNT} AS total_failures,
       {format_columns("sum({0})::BIGINT AS {0}_count", _MODES)}, {FAILURE_RATE} AS failure_rate_pct,
       CASE WHEN max(machine_failure) = 0 THEN 'No failures observed'
            WHEN max(hdf) = 1 AND max(twf) = 1 THEN 'HDF + TWF dominant'
            WHEN max(pwf) = 1 THEN 'PWF dominant' WHEN max(osf) = 1 THEN 'OSF dominant'
            ELSE 'Mixed failure modes' END AS dominant_failure_pattern
FROM sensor_readings GROUP BY type
"""

MULTI_FAULT_MACHINES = f"""
SELECT * EXCLUDE (seen),
       CASE WHEN list_min(seen) = 1 THEN 'ALL_FIVE_TYPES' WHEN total_failure_flags >= 3 THEN 'MULTIPLE_FAULTS'
            ELSE 'SINGLE_FAULT' END AS fault_complexity,
       ['TWF', 'HDF', 'PWF', 'OSF', 'RNF'][list_position(seen, 1)] AS primary_failure
FROM (
    SELECT product_id, type, {format_columns("sum({0})::BIGINT AS {0}_events", _MODES)},
           sum(twf + hdf + pwf + osf + rnf)::BIGINT AS total_failure_flags, [{format_columns("max({0})", _MODES)}] AS seen
    FROM sensor_readings GROUP BY product_id, type
)
WHERE total_failure_flags > 0
"""

TEMPERATURE_OUTLIERS = f"""
SELECT udi, product_id, type, process_temp_k, air_temp_k, machine_failure, process_temp_k - mean AS deviation,
       {round_sql("(process_temp_k - mean) / sigma", 2)} AS z_score
FROM (
    SELECT *, avg(process_temp_k) OVER () AS mean, stddev_pop(process_temp_k) OVER () AS sigma,
           min(process_temp_k) OVER () AS lowest
    FROM sensor_readings
)
WHERE process_temp_k > greatest(mean + 2 * sigma, lowest)
"""

TEMPERATURE_OUTLIER_SUMMARY = f"""
SELECT count(*) AS anomaly_count,
       {round_sql("1e2 * count(*) / (SELECT greatest(count(*), 1) FROM sensor_readings)", 2)} AS anomaly_pct,
       {round_sql("avg(z_score)", 2)} AS avg_z_score, min(z_score) AS min_z_score, max(z_score) AS max_z_score,
       {FAILURE_RATE} AS failure_rate_among_anomalies,
       {format_columns("sum((type = upper('{0}'))::INT)::BIGINT AS anomalies_in_{0}", "l, m, h")}
FROM ({TEMPERATURE_OUTLIERS})
"""

POWER_BAND_SUMMARY = f"""
SELECT CASE WHEN kw < 3.5 THEN 'UNDERLOAD (<3500W)' WHEN kw > 9 THEN 'OVERLOAD (>9000W)' ELSE 'NORMAL_RANGE' END
       AS power_category,
       type, count(*) AS readings, {FAILURE_COUNT} AS failures, {FAILURE_RATE} AS failure_rate_pct,
       {round_sql("avg(kw)", 1)} AS avg_power_kw, min(kw) AS min_power_kw, max(kw) AS max_power_kw,
       {round_sql("avg(tool_wear_min)", 1)} AS avg_wear
FROM (SELECT *, {round_sql(POWER, 2)} AS kw FROM sensor_readings) GROUP BY power_category, type
"""

FAILURE_SIGNALS = f"""
SELECT *, CASE WHEN machine_failure = 1 THEN 'CURRENT_FAILURE' WHEN prev_fail = 1 THEN 'PREVIOUS_HAD_FAILURE'
               WHEN cum_high_wear > 0 AND cum_failures_total = 0 THEN 'HIGH_WEAR_NO_FAILURE_YET' END AS signal_status
FROM (
    SELECT udi, product_id, type, machine_failure,
           lag(machine_failure, 1, 0) OVER fleet AS prev_fail,
           {format_columns("lag(machine_failure, {0}, 0) OVER fleet AS prev{0}_fail", "2, 5")},
           {round_sql("avg(air_temp_k) OVER five", 3)} AS rolling_avg_air_5,
           {round_sql("avg(torque_nm) OVER five", 3)} AS rolling_avg_torque_5,
           count(*) FILTER (machine_failure = 1) OVER fleet AS cum_failures_total,
           count(*) FILTER (tool_wear_min > 200) OVER fleet AS cum_high_wear,
           tool_wear_min, {TEMP_DIFF} AS temp_diff_k
    FROM sensor_readings WINDOW fleet AS (ORDER BY udi), five AS (ORDER BY udi ROWS 4 PRECEDING)
)
WHERE signal_status IS NOT NULL
"""

FAILURE_SUMMARY_PER_MACHINE = f"""
SELECT product_id, machine_roster.type, count(udi) AS reading_count, coalesce({FAILURE_COUNT}, 0) AS total_failures,
       {format_columns("count(*) FILTER ({0} = 1) AS {0}_count", _MODES)},
       {format_columns("{0}(tool_wear_min) AS {0}_tool_wear", "min, max, avg")}
FROM machine_roster LEFT JOIN sensor_readings USING (product_id) GROUP BY product_id, machine_roster.type
"""

SENSOR_STATS_PER_TYPE = f"""
SELECT type, count(*) AS reading_count, {format_columns("avg({0}) AS avg_{0}", f"{SENSORS}, temp_diff_k, power_kw")},
       {FAILURE_COUNT} AS total_failures, 1e2 * avg(machine_failure) AS failure_rate_pct
FROM {_READINGS_WITH_MEASURES} GROUP BY type
"""

PRE_FAILURE_WINDOWS = f"""
SELECT {format_columns("healthy.{0}", f"{READING}, {STORED_MEASURES}")},
       failure_type, raised.udi AS failure_udi, steps_before_failure
FROM {_LOOKBACK_STEPS} raised
JOIN {_HEALTHY_READINGS} healthy ON healthy.udi = raised.udi - steps_before_failure AND healthy.product_id = raised.product_id
"""

LAST_HEALTHY_READINGS = f"""
SELECT raised.udi AS failure_udi, failure_type, product_id, healthy.udi AS pre_udi,
       (row_number() OVER (PARTITION BY raised.udi, failure_type ORDER BY healthy.udi DESC))::INT AS recency,
       raised.udi - healthy.udi AS steps_before_failure, {format_columns("healthy.{0}", SENSORS)}
FROM {EVENTS} raised JOIN {_HEALTHY_READINGS} healthy USING (product_id)
WHERE healthy.udi < raised.udi QUALIFY recency <= 10
"""

_VARIABLES = f"{SENSORS}, machine_failure, {STORED_MEASURES}"
_UNNEST_VARIABLES = f"unnest(string_split('{_VARIABLES}', ', '))"
CORRELATION_MATRIX = f"""
WITH cells AS (
    FROM (SELECT udi, {format_columns("{0}::DOUBLE AS {0}", _VARIABLES)} FROM {_READINGS_WITH_MEASURES})
    UNPIVOT (amount FOR variable IN ({_VARIABLES}))
), defined AS (
    SELECT a.variable AS x, b.variable AS y, corr(a.amount, b.amount) AS r
    FROM cells a JOIN cells b USING (udi)
    GROUP BY x, y HAVING min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
)
FROM (SELECT x, {_UNNEST_VARIABLES} AS y FROM (SELECT {_UNNEST_VARIABLES} AS x)) LEFT JOIN defined USING (x, y)
"""

EXPLORE_READINGS = f"""
WITH cells AS (
    FROM (SELECT machine_failure, temp_diff_k, power_kw, tool_wear_min::DOUBLE AS tool_wear_min, torque_nm
          FROM {_READINGS_WITH_MEASURES})
    UNPIVOT (amount FOR feature IN (temp_diff_k, power_kw, tool_wear_min, torque_nm))
), boxes AS (
    SELECT feature, machine_failure, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM cells GROUP BY ALL
), fenced AS (
    SELECT *, greatest(q1 - amount, amount - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells JOIN boxes USING (feature, machine_failure)
)
SELECT feature, machine_failure, count(*) AS readings,
       count(*) / (SELECT count(*) FROM sensor_readings) AS class_share, q1, median, q3,
       least(q1, min(amount) FILTER (inside)) AS whisker_low,
       greatest(q3, max(amount) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY feature, machine_failure, q1, median, q3
"""

TOOL_LIFE_SURVIVAL = """
WITH marked AS (
    SELECT *, coalesce(tool_wear_min < lag(tool_wear_min) OVER (PARTITION BY product_id ORDER BY udi), true) AS starts
    FROM sensor_readings
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY udi) AS life_no FROM marked
), lives AS (
    SELECT arg_min(type, udi) AS type, arg_min(tool_wear_min, udi) AS entry_wear, max(machine_failure) = 1 AS failed,
           coalesce(arg_min(tool_wear_min, udi) FILTER (machine_failure = 1), arg_max(tool_wear_min, udi)) AS exit_wear
    FROM numbered GROUP BY product_id, life_no
), exits AS (
    SELECT type, tool_wear_min, count(*) AS at_risk,
           count(*) FILTER (exit_wear = tool_wear_min AND failed) AS failed_lives,
           count(*) FILTER (exit_wear = tool_wear_min AND NOT failed) AS censored_lives
    FROM (SELECT DISTINCT type, exit_wear AS tool_wear_min FROM lives) JOIN lives USING (type)
    WHERE tool_wear_min BETWEEN entry_wear AND exit_wear GROUP BY type, tool_wear_min
)
SELECT *, product(1 - failed_lives / at_risk) OVER (PARTITION BY type ORDER BY tool_wear_min) AS survival FROM exits
"""

_SUITE = {
    "readings_overview": READINGS_OVERVIEW,
    "failure_mode_share": FAILURE_MODE_SHARE,
    "failure_rate_by_type": FAILURE_RATE_BY_TYPE,
    "top_failing_machines": TOP_FAILING_MACHINES,
    "top_wear_readings": TOP_WEAR_READINGS,
    "failure_transitions": FAILURE_TRANSITIONS,
    "failure_rolling_avgs": FAILURE_ROLLING_AVGS,
    "pre_failure_readings": PRE_FAILURE_READINGS,
    "failure_rate_by_wear": FAILURE_RATE_BY_WEAR,
    "failure_pattern_hints": FAILURE_PATTERN_HINTS,
    "lifecycle_halves": LIFECYCLE_HALVES,
    "failure_rate_by_power": FAILURE_RATE_BY_POWER,
    "heat_failure_profile": HEAT_FAILURE_PROFILE,
    "mode_by_type_crosstab": MODE_BY_TYPE_CROSSTAB,
    "multi_fault_machines": MULTI_FAULT_MACHINES,
    "temperature_outlier_summary": TEMPERATURE_OUTLIER_SUMMARY,
    "power_band_summary": POWER_BAND_SUMMARY,
    "failure_signals": FAILURE_SIGNALS,
}
RUN_ANALYSIS_SUITE = "\nUNION ALL ".join(
    f"SELECT {analysis_no} AS analysis_no, '{name}' AS analysis, (SELECT count(*) FROM ({sql})) AS row_count,"
    f" (SELECT count(*) FROM (DESCRIBE {sql}))::INT AS column_count, true AS passed"
    for analysis_no, (name, sql) in enumerate(_SUITE.items(), 1)
)
