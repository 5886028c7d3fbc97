"""DuckDB SQL reference implementations of the ``evaluation`` queries."""

from spindlewatch.queries.shared_sql import EVENTS, format_columns

_SCORES = "(SELECT DISTINCT * FROM score_log WHERE label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1)"
_VALIDATION_SCORES = f"(FROM {_SCORES} WHERE split = 'validation')"
_TEST_SCORES = f"(FROM {_SCORES} WHERE split = 'test')"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND score < threshold) AS true_negatives,
    count(*) FILTER (label = 0 AND score >= threshold) AS false_positives,
    count(*) FILTER (label = 1 AND score < threshold) AS false_negatives,
    count(*) FILTER (label = 1 AND score >= threshold) AS true_positives,
    10 * false_negatives + false_positives AS business_cost,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1"""

THRESHOLD_SWEEP = f"""
SELECT model, threshold, {CONFUSION_COUNTS}
FROM (SELECT *, unnest(range(1, 100)) / 100 AS threshold FROM {_VALIDATION_SCORES}) GROUP BY model, threshold
"""


def _min_cost_threshold_sql(direction: str) -> str:
    order_by = f"business_cost, false_negatives, threshold {direction}"
    return f"(FROM ({THRESHOLD_SWEEP}) QUALIFY row_number() OVER (PARTITION BY model ORDER BY {order_by}) = 1)"


def _test_scores_with_threshold_sql(direction: str, join_type: str = "JOIN") -> str:
    return f"(FROM {_TEST_SCORES} {join_type} (SELECT model, threshold FROM {_min_cost_threshold_sql(direction)}) USING (model))"


def ranking_metrics_sql(scores_sql: str, group_cols: str) -> str:
    """Build SQL for ROC AUC, average precision and Brier score per group.

    ROC AUC is derived from the midranks of the positive rows; average precision is the mean precision at those rows.
    """
    return f"""
SELECT {group_cols}, count(*) AS row_count, sum(label)::BIGINT AS failures,
       (sum(label * mean_rank) - failures * (failures + 1) / 2) / nullif(failures * (row_count - failures), 0)
       AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS pr_auc, avg((score - label) ^ 2) AS brier_score
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(label) OVER falling AS precision_here
    FROM {scores_sql}
    WINDOW rising AS (PARTITION BY {group_cols} ORDER BY score), falling AS (PARTITION BY {group_cols} ORDER BY score DESC)
)
GROUP BY {group_cols}
"""


def histogram_sql(scores_sql: str, group_cols: str) -> str:
    """Build SQL for a 60-bin density histogram of ``score`` per group."""
    return f"""
WITH scored AS {scores_sql}, ranges AS (
    SELECT {group_cols}, count(*) AS total, if(min(score) = max(score), 0.5, 0) AS margin,
           min(score) - margin AS lo, max(score) + margin AS hi
    FROM scored GROUP BY {group_cols}
), binned AS (
    SELECT {group_cols}, least(59, floor(60 * (score - lo) / (hi - lo) + 1e-9))::INT AS bin, score
    FROM scored JOIN ranges USING ({group_cols})
)
SELECT {group_cols}, bin, lo + bin * ((hi - lo) / 60) AS bin_start, (hi - lo) / 60 AS bin_width,
       count(score) AS row_count, count(score) / ((hi - lo) / 60 * total) AS density
FROM (SELECT *, unnest(range(60))::INT AS bin FROM ranges) LEFT JOIN binned USING ({group_cols}, bin)
GROUP BY {group_cols}, bin, lo, hi, total
"""


BEST_THRESHOLDS = "\nUNION ALL ".join(
    f"SELECT model, '{policy}' AS policy, threshold, false_negatives, false_positives, business_cost"
    f" FROM {_min_cost_threshold_sql(direction)}"
    for policy, direction in (("classical", "ASC"), ("network", "DESC"))
)

RANKING_METRICS = ranking_metrics_sql(_SCORES, "model, split")

CURVE_POINTS = f"""
SELECT DISTINCT model, score,
       count(*) FILTER (label = 1) OVER falling AS true_positives,
       count(*) FILTER (label = 0) OVER falling AS false_positives,
       avg(label) OVER falling AS "precision",
       sum(label) OVER falling / nullif(sum(label) OVER whole, 0) AS recall,
       sum(1 - label) OVER falling / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate,
       avg(label) OVER whole AS prevalence
FROM {_TEST_SCORES} WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY score DESC)
"""

MODEL_LEADERBOARD = f"""
SELECT model, (row_number() OVER (ORDER BY business_cost, round(pr_auc, 12) DESC, recall DESC, model))::INT AS place,
       threshold, business_cost, "precision", recall, f1, roc_auc, pr_auc, place = 1 AS selected_for_deployment
FROM {_min_cost_threshold_sql("ASC")} JOIN ({ranking_metrics_sql(_VALIDATION_SCORES, "model")}) USING (model)
WHERE failures BETWEEN 1 AND row_count - 1
"""

MODEL_COMPARISON = f"""
SELECT model, threshold, {CONFUSION_COUNTS},
       false_negatives / nullif(false_negatives + true_positives, 0) AS false_negative_rate, roc_auc, pr_auc
FROM {_test_scores_with_threshold_sql("ASC")} JOIN ({ranking_metrics_sql(_TEST_SCORES, "model")}) USING (model)
GROUP BY model, threshold, roc_auc, pr_auc
"""

PER_CLASS_REPORT = f"""
WITH predicted AS (SELECT model, label, (score >= threshold)::INT AS guess FROM {_test_scores_with_threshold_sql("DESC")}),
classes AS (
    SELECT model, target::VARCHAR AS entry,
           coalesce(avg((label = guess)::INT) FILTER (guess = target), 0) AS "precision",
           coalesce(avg((label = guess)::INT) FILTER (label = target), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = target) AS support
    FROM (SELECT *, unnest([0, 1]) AS target FROM predicted) GROUP BY model, target
)
FROM classes
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', {format_columns('sum("{0}" * support) / sum(support)', "precision, recall, f1")},
       sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'accuracy', avg((label = guess)::INT) AS accuracy, accuracy, accuracy, count(*)
FROM predicted GROUP BY model
"""

_COMPARED_MODELS = "linear_v0, tree_v0, forest_v0, boosting_v0, network_v0"
_MODEL_PIVOT_TEMPLATE = """
       max(score) FILTER (model = '{0}') AS {0}_probability,
       max((score >= threshold)::INT) FILTER (model = '{0}') AS {0}_prediction"""
PREDICTIONS_WIDE = f"""
SELECT udi, max(label) AS actual_machine_failure, {format_columns(_MODEL_PIVOT_TEMPLATE, _COMPARED_MODELS)}
FROM {_test_scores_with_threshold_sql("ASC", "LEFT JOIN")} WHERE model IN ({format_columns("'{0}'", _COMPARED_MODELS)}) GROUP BY udi
"""

RELIABILITY_BINS = f"""
WITH edges AS (
    SELECT model, [ordered[k * (len(ordered) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT model, list(score ORDER BY score) AS ordered FROM {_TEST_SCORES} GROUP BY model)
)
SELECT model, len([edge FOR edge IN edges IF edge < score])::INT AS bin,
       count(*) AS row_count, avg(score) AS mean_score, avg(label) AS observed_rate
FROM {_TEST_SCORES} JOIN edges USING (model) GROUP BY model, bin
"""

SCORE_HISTOGRAM = histogram_sql(_TEST_SCORES, "model, label")

DETECTION_BY_FAILURE_MODE = f"""
SELECT model, failure_type, threshold, count(*) AS event_count, count(*) FILTER (score >= threshold) AS detected,
       detected / event_count AS detection_rate
FROM {_test_scores_with_threshold_sql("ASC")} JOIN {EVENTS} USING (udi) GROUP BY model, failure_type, threshold
"""
