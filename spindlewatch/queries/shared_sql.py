"""SQL fragments shared by the DuckDB reference queries."""

SENSORS = "air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min"
FLAGS = "machine_failure, twf, hdf, pwf, osf, rnf"
READING = f"udi, product_id, type, {SENSORS}, {FLAGS}"

TEMP_DIFF = "(process_temp_k - air_temp_k)"
POWER = "(torque_nm * rotational_speed_rpm / 9550)"
ALL_MEASURES = f"""
    {TEMP_DIFF} AS temp_diff_k,
    {POWER} AS power_kw,
    tool_wear_min / nullif(rotational_speed_rpm + 1e-6, 0) AS wear_rate,
    process_temp_k / nullif(air_temp_k, 0) AS temp_ratio,
    torque_nm / nullif(rotational_speed_rpm + 1e-6, 0) AS torque_per_rpm,
    {TEMP_DIFF} * rotational_speed_rpm AS temp_x_speed,
    torque_nm * tool_wear_min AS torque_x_wear"""
STORED_MEASURES = "temp_diff_k, power_kw, temp_ratio, torque_per_rpm"


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each of the comma-separated ``columns`` for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.format(name) for name in columns.split(", "))


def round_sql(expr: str, digits: int) -> str:
    """Build an expression that rounds half away from zero, with a tolerance of 1e-9."""
    return f"(sign({expr}) * floor((abs({expr}) + 1e-9) * 1e{digits} + 0.5) / 1e{digits} + 0)"


def failure_events_sql(table: str) -> str:
    """Build a subquery with one row per active failure mode of each failed reading in ``table``."""
    modes = ("TWF", "HDF", "PWF", "OSF", "RNF")
    mode_queries = (
        f"SELECT *, '{mode}' AS failure_type, {index} AS mode_no FROM {table} WHERE machine_failure = 1 AND {mode} = 1"
        for index, mode in enumerate(modes)
    )
    return f"({' UNION ALL '.join(mode_queries)})"


EVENTS = failure_events_sql("sensor_readings")
FAILURE_COUNT = "sum(machine_failure)::BIGINT"
FAILURE_RATE = round_sql("1e2 * sum(machine_failure) / count(*)", 2)

IS_VALID = f"""(
    {format_columns("{0} IS NOT NULL", READING, " AND ")}
    AND isfinite(air_temp_k) AND isfinite(process_temp_k) AND isfinite(torque_nm)
    AND type IN ('L', 'M', 'H') AND {format_columns("{0} IN (0, 1)", FLAGS, " AND ")}
)"""
ACCEPTED_FEED = f"""(
    SELECT * FROM reading_feed WHERE {IS_VALID} QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY udi)
)"""

MACHINE_COUNTERS = f"""
    min(udi) AS first_udi, max(udi) AS last_udi, count(*) AS reading_count, {FAILURE_COUNT} AS total_failures"""

MACHINE_HISTORY = f"""
    {format_columns("avg({0}) OVER ten AS {0}_rolling_mean_10, stddev_samp({0}) OVER ten AS {0}_rolling_std_10", SENSORS)},
    {format_columns("coalesce(lag(machine_failure, {0}) OVER machine, 0) AS machine_failure_lag_{0}", "1, 2, 3, 5, 10")},
    {format_columns("coalesce(lag({0}) OVER machine, 0) AS {0}_lag_1", "twf, hdf, pwf, osf, rnf")},
    coalesce(sum(machine_failure) OVER earlier, 0)::BIGINT AS cum_machine_failures"""
MACHINE_WINDOWS = """
WINDOW machine AS (PARTITION BY product_id ORDER BY udi),
       ten AS (PARTITION BY product_id ORDER BY udi ROWS 9 PRECEDING),
       earlier AS (PARTITION BY product_id ORDER BY udi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

REQUEST_VIOLATIONS = """[
    CASE WHEN type IN ('L', 'M', 'H') THEN NULL ELSE 'type' END,
    CASE WHEN air_temp_k BETWEEN 250 AND 350 THEN NULL ELSE 'air_temp_k' END,
    CASE WHEN process_temp_k BETWEEN 250 AND 400 THEN NULL ELSE 'process_temp_k' END,
    CASE WHEN rotational_speed_rpm BETWEEN 0 AND 5000 THEN NULL ELSE 'rotational_speed_rpm' END,
    CASE WHEN torque_nm BETWEEN 0 AND 100 THEN NULL ELSE 'torque_nm' END,
    CASE WHEN tool_wear_min BETWEEN 0 AND 500 THEN NULL ELSE 'tool_wear_min' END
]"""
