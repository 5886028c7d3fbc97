"""DuckDB reference SQL for the ``scoring`` queries, with inference on the stored models implemented in SQL."""

from spindlewatch.queries.analyses_sql import PRE_FAILURE_WINDOWS
from spindlewatch.queries.evaluation_sql import (
    CONFUSION_COUNTS,
    ranking_metrics_sql,
    histogram_sql,
)
from spindlewatch.queries.shared_sql import (
    ALL_MEASURES,
    REQUEST_VIOLATIONS,
    SENSORS,
    format_columns,
    round_sql,
)

_NUMERIC_FEATURES = f"{SENSORS}, temp_diff_k, power_kw, wear_rate, temp_ratio, torque_per_rpm, temp_x_speed, torque_x_wear"


def _scaled_inputs_sql(model: str, rows: str, key: str) -> str:
    """Build a query returning ``id`` and the model's scaled feature vector ``x`` for each row of ``rows``."""
    feature_expr = f"""CASE item.feature {format_columns("WHEN '{0}' THEN {0}", _NUMERIC_FEATURES, " ")}
                ELSE coalesce(type = upper(item.feature[-1]), false)::INT END"""
    return f"""
    SELECT {key} AS id, [(coalesce(nullif({feature_expr}, 'NaN'), item.fill) - item.mean) / item.scale FOR item IN inputs] AS x
    FROM (SELECT *, {ALL_MEASURES}, (SELECT inputs FROM model_bundles WHERE model = '{model}') AS inputs FROM {rows})"""


def _forward_pass_sql(model: str, rows: str, key: str) -> str:
    """Build a subquery returning ``id``, the scaled features ``x`` and the last layer's activations as ``signal``."""
    return f"""(
    WITH RECURSIVE units AS (
        SELECT depth, layer.activation, unnest(layer.weights) AS weights, unnest(layer.biases) AS bias,
               generate_subscripts(layer.biases, 1) AS unit
        FROM (SELECT unnest(layers) AS layer, generate_subscripts(layers, 1) AS depth
              FROM model_bundles WHERE model = '{model}')
    ), scaled AS ({_scaled_inputs_sql(model, rows, key)}), passed AS (
        SELECT id, 0::BIGINT AS done, x AS signal FROM scaled
        UNION ALL
        SELECT id, depth, list(CASE activation WHEN 'relu' THEN greatest(z, 0) WHEN 'linear' THEN z
                                               ELSE 1 / (1 + exp(-z)) END ORDER BY unit)
        FROM (SELECT id, depth, unit, activation, bias + list_dot_product(weights, signal) AS z
              FROM passed JOIN units ON depth = done + 1)
        GROUP BY id, depth
    )
    SELECT id, x, signal FROM passed JOIN scaled USING (id) WHERE done = (SELECT max(depth) FROM units)
)"""


def errors_of(rows: str, key: str) -> str:
    """Build a subquery over ``rows`` returning ``id`` and the autoencoder's reconstruction error as ``score``."""
    squared_errors = (
        "[(x[place] - signal[place]) ^ 2 FOR place IN range(1, len(x) + 1)]"
    )
    return f"(SELECT id, list_avg({squared_errors}) AS score FROM {_forward_pass_sql('autoencoder', rows, key)})"


def _network_scores_sql(rows: str, key: str) -> str:
    return f"""(
    SELECT id, CASE WHEN below IS NULL THEN above.probability WHEN above IS NULL THEN below.probability
                    ELSE below.probability
                         + (signal[1] - below.raw) / (above.raw - below.raw) * (above.probability - below.probability)
               END AS score
    FROM (
        SELECT *, [knot FOR knot IN knots IF knot.raw <= signal[1]][-1] AS below,
               [knot FOR knot IN knots IF knot.raw > signal[1]][1] AS above
        FROM (SELECT *, (SELECT knots FROM model_bundles WHERE model = 'network') AS knots
              FROM {_forward_pass_sql("network", rows, key)})
    )
)"""


def _forest_scores_sql(rows: str, key: str) -> str:
    return f"""(
    WITH RECURSIVE nodes AS (
        SELECT tree_no, generate_subscripts(tree, 1) - 1 AS place, unnest(tree, recursive := true)
        FROM (SELECT unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no
              FROM model_bundles WHERE model = 'forest')
    ), walk AS (
        SELECT id, x, unnest(range(1, (SELECT max(tree_no) + 1 FROM nodes))) AS tree_no, 0 AS place
        FROM ({_scaled_inputs_sql("forest", rows, key)})
        UNION ALL
        SELECT id, x, tree_no, if(x[input_no + 1] <= cut, low, high)
        FROM walk JOIN nodes USING (tree_no, place) WHERE probability IS NULL
    )
    SELECT id, sum(probability ORDER BY tree_no) / count(probability) AS score
    FROM walk JOIN nodes USING (tree_no, place) GROUP BY id
)"""


def _threshold_sql(model: str) -> str:
    return f"(SELECT threshold FROM model_bundles WHERE model = '{model}')"


_SCORE_SQL_BUILDERS = {
    "forest": _forest_scores_sql,
    "network": _network_scores_sql,
    "autoencoder": errors_of,
}


def _prediction_sql(model: str, column_aliases: str) -> str:
    threshold = _threshold_sql(model)
    scores = _SCORE_SQL_BUILDERS[model]("allowed", "request_id")
    return f"(SELECT id, score, {threshold}, (score >= {threshold})::INT FROM {scores}) {model}(request_id, {column_aliases})"


SCORE_REQUESTS = f"""
WITH asked AS (SELECT DISTINCT *, list_count({REQUEST_VIOLATIONS}) = 0 AS accepted FROM scoring_requests),
     allowed AS (FROM asked WHERE accepted)
FROM (SELECT request_id, accepted FROM asked)
LEFT JOIN {_prediction_sql("forest", "forest_probability, forest_threshold, forest_prediction")} USING (request_id)
LEFT JOIN {_prediction_sql("network", "network_probability, network_threshold, network_prediction")} USING (request_id)
LEFT JOIN {_prediction_sql("autoencoder", "anomaly_score, anomaly_threshold, anomaly")} USING (request_id)
"""

_ALL_SCORES = " UNION ALL ".join(
    f"SELECT '{model}' AS model, {_threshold_sql(model)} AS threshold, id, score FROM {build_sql('sensor_readings', 'udi')}"
    for model, build_sql in _SCORE_SQL_BUILDERS.items()
)
STORED_MODEL_METRICS = f"""
WITH scored AS (
    SELECT model, threshold, if(model = 'forest', round(score, 9), score) AS score, machine_failure AS label
    FROM ({_ALL_SCORES}) JOIN sensor_readings ON id = udi
)
SELECT model, threshold, {CONFUSION_COUNTS},
       false_negatives / nullif(false_negatives + true_positives, 0) AS false_negative_rate, roc_auc, pr_auc
FROM scored JOIN ({ranking_metrics_sql("scored", "model")}) USING (model) GROUP BY model, threshold, roc_auc, pr_auc
"""

RECONSTRUCTION_ERRORS = f"""
SELECT udi, product_id, machine_failure, score AS error, {_threshold_sql("autoencoder")} AS threshold,
       (score >= {_threshold_sql("autoencoder")})::INT AS anomaly
FROM sensor_readings JOIN {errors_of("sensor_readings", "udi")} ON id = udi
"""

ANOMALY_ERROR_HISTOGRAM = histogram_sql(
    f"(SELECT machine_failure, error AS score FROM ({RECONSTRUCTION_ERRORS}))",
    "machine_failure",
)

ANOMALY_THRESHOLD_SEARCH = f"""
WITH errors AS ({RECONSTRUCTION_ERRORS}), levels AS (
    SELECT unnest(range(80, 100))::INT AS pct,
           unnest(quantile_cont(error, {[pct / 100 for pct in range(80, 100)]})) AS level
    FROM errors
), tried AS (
    SELECT pct, level AS threshold, count(*) FILTER (machine_failure = 0 AND error > level) AS false_positives,
           count(*) FILTER (machine_failure = 1 AND error <= level) AS false_negatives,
           10 * false_negatives + false_positives AS business_cost
    FROM (SELECT *, unnest(range(80, 100))::INT AS pct FROM errors) JOIN levels USING (pct) GROUP BY pct, level
)
SELECT *, row_number() OVER (ORDER BY business_cost, pct) = 1 AS chosen FROM tried
"""

DRIFT_SENSITIVITY = f"""
WITH drifted AS (
    SELECT * REPLACE (air_temp_k + 5 * (w / 9) AS air_temp_k, torque_nm + 15 * (w / 9) AS torque_nm)
    FROM (SELECT *, unnest(range(10)) AS w FROM sensor_readings)
)
SELECT step::INT AS drift_window, {round_sql("step / 9", 2)} AS drift_fraction, avg(score) AS mean_error,
       avg((score > {_threshold_sql("autoencoder")})::INT) AS anomaly_rate
FROM range(10) steps(step) LEFT JOIN {errors_of("drifted", "struct_pack(udi, w)")} ON id.w = step GROUP BY step
"""

STRATEGY_COSTS = f"""
WITH alarms AS (
    SELECT 'No Model' AS strategy, udi AS id, false AS alarm FROM sensor_readings
    UNION ALL SELECT 'Autoencoder', id, score > {_threshold_sql("autoencoder")} FROM {errors_of("sensor_readings", "udi")}
    UNION ALL SELECT 'Random Forest', id, score >= {_threshold_sql("forest")} FROM {_forest_scores_sql("sensor_readings", "udi")}
)
SELECT strategy, count(*) FILTER (machine_failure = 1 AND NOT alarm) AS false_negatives,
       count(*) FILTER (machine_failure = 0 AND alarm) AS false_positives,
       10 * false_negatives + false_positives AS business_cost
FROM (VALUES ('No Model'), ('Autoencoder'), ('Random Forest')) strategies(strategy)
LEFT JOIN alarms USING (strategy) LEFT JOIN sensor_readings ON id = udi GROUP BY strategy
"""

EARLY_WARNING_BY_STEP = f"""
SELECT failure_type, steps_before_failure, count(*) AS pair_count, avg(error) AS mean_error,
       avg(anomaly) AS anomaly_rate
FROM ({PRE_FAILURE_WINDOWS}) JOIN ({RECONSTRUCTION_ERRORS}) USING (udi) GROUP BY ALL
"""

MACHINE_RISK_RANKING = f"""
WITH latest AS (
    SELECT *, (sum(machine_failure) OVER (PARTITION BY product_id))::BIGINT AS total_failures
    FROM sensor_readings QUALIFY udi = max(udi) OVER (PARTITION BY product_id)
)
SELECT product_id, udi AS last_udi, tool_wear_min, total_failures, score AS probability,
       (score >= {_threshold_sql("forest")})::INT AS prediction,
       row_number() OVER (ORDER BY round(score, 9) DESC, udi DESC) AS risk_rank
FROM latest JOIN {_forest_scores_sql("latest", "udi")} ON id = udi
"""
