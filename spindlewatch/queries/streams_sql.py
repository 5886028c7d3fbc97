"""DuckDB reference SQL for the results of the ``streams`` queries after all input has been processed."""

from spindlewatch.queries.ingestion_sql import CLEAN_RAW_CSV
from spindlewatch.queries.scoring_sql import SCORE_REQUESTS, errors_of
from spindlewatch.queries.shared_sql import (
    ACCEPTED_FEED,
    ALL_MEASURES,
    MACHINE_COUNTERS,
    READING,
    SENSORS,
    STORED_MEASURES,
    format_columns,
    failure_events_sql,
)

STREAM_CSV_INGEST = CLEAN_RAW_CSV

STREAM_READING_INSERTS = f"""
SELECT {READING}, {STORED_MEASURES}, arrival_id FROM (SELECT *, {ALL_MEASURES} FROM {ACCEPTED_FEED})
"""

STREAM_MACHINE_UPSERTS = f"""
SELECT product_id, arg_min(type, arrival_id) AS type, {MACHINE_COUNTERS}, arg_min(received_at, arrival_id) AS created_at
FROM {ACCEPTED_FEED} GROUP BY product_id
"""

STREAM_FAILURE_EVENTS = f"""
WITH accepted AS {ACCEPTED_FEED} SELECT udi, failure_type, product_id, {SENSORS} FROM {failure_events_sql("accepted")}
"""

STREAM_MACHINE_ROLLING_STATS = f"""
SELECT product_id, max(udi) AS last_udi, count(*)::INT AS recent_readings,
       {format_columns("avg({0}) AS {0}_rolling_mean_10, stddev_samp({0}) AS {0}_rolling_std_10", SENSORS)}
FROM (SELECT * FROM {ACCEPTED_FEED} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY udi DESC) <= 10)
GROUP BY product_id
"""

_IS_ANOMALY = (
    "(score > (SELECT threshold FROM model_bundles WHERE model = 'autoencoder'))::INT"
)
STREAM_DRIFT_MONITOR = f"""
WITH accepted AS {ACCEPTED_FEED}, days AS (
    SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS received_day, count(*) AS reading_count,
           avg(score) AS mean_error, max(score) AS max_error, avg({_IS_ANOMALY}) AS anomaly_rate
    FROM accepted JOIN {errors_of("accepted", "udi")} ON id = udi GROUP BY received_day
), usual AS (
    SELECT avg(score) AS baseline_mean_error, avg({_IS_ANOMALY}) AS baseline_anomaly_rate
    FROM {errors_of("sensor_readings", "udi")}
)
FROM days, usual
"""

STREAM_REQUEST_SCORES = SCORE_REQUESTS
