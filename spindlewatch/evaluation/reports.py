"""Model comparison reports. The ``model`` column names the model that produced each score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.evaluation.ranking import ranking_metrics
from spindlewatch.evaluation.thresholds import (
    STANDARD_COSTS,
    Costs,
    best_threshold,
    confusion,
    threshold_sweep,
)
from spindlewatch.functions.labels import column_prefix
from spindlewatch.operators.totals import join_group_values

BY_MODEL = ["model"]


def leaderboard(counts: DataFrame, costs: Costs = STANDARD_COSTS) -> DataFrame:
    """Rank the models in ``score_counts`` that have both classes by lowest cost, then average precision, then recall.

    Average precision is rounded to twelve decimals for comparison, so summation order cannot break a tie.
    """
    rank_window = Window.orderBy(
        "business_cost", F.round("pr_auc", 12).desc(), F.desc("recall"), "model"
    )
    return (
        best_threshold(threshold_sweep(counts, BY_MODEL, costs), BY_MODEL)
        .join(ranking_metrics(counts, BY_MODEL).filter("roc_auc IS NOT NULL"), BY_MODEL)
        .withColumn("place", F.row_number().over(rank_window))
        .selectExpr(
            "model",
            "place",
            "threshold",
            "business_cost",
            "precision",
            "recall",
            "f1",
            "roc_auc",
            "pr_auc",
            "place = 1 AS selected_for_deployment",
        )
    )


def held_out_metrics(
    counts: DataFrame,
    thresholds: DataFrame,
    costs: Costs = STANDARD_COSTS,
    strict: bool = False,
) -> DataFrame:
    """Evaluate each model in ``score_counts`` at its threshold: confusion counts, cost, rates, ROC AUC and PR AUC.

    A score equal to the threshold is predicted positive unless ``strict`` is set.
    """
    alarm_condition = "score > threshold" if strict else "score >= threshold"
    return (
        confusion(
            join_group_values(counts, thresholds, BY_MODEL),
            ["model", "threshold"],
            alarm_condition,
            costs,
        )
        .withColumn(
            "false_negative_rate",
            F.expr("try_divide(false_negatives, false_negatives + true_positives)"),
        )
        .join(
            ranking_metrics(counts, BY_MODEL).select("model", "roc_auc", "pr_auc"),
            BY_MODEL,
        )
    )


def per_class_report(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    confusion_counts = confusion(
        join_group_values(scores, thresholds, BY_MODEL), BY_MODEL, "score >= threshold"
    )
    class_counts = confusion_counts.selectExpr(
        "model",
        """stack(2,
            '0', true_negatives, true_negatives + false_negatives, true_negatives + false_positives,
            '1', true_positives, true_positives + false_positives, true_positives + false_negatives
        ) AS (class, hits, predicted, support)""",
    )
    # Every entry is a weighted mean over one or both classes; accuracy is the support-weighted mean recall.
    entries = class_counts.selectExpr(
        "*",
        "stack(4, class, 1L, 'accuracy', support, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)",
    )
    metrics = {
        "precision": "hits / greatest(predicted, 1)",
        "recall": "hits / greatest(support, 1)",
        "f1": "2 * hits / greatest(predicted + support, 1)",
    }
    return entries.groupBy("model", "entry").agg(
        *(
            F.expr(
                f"sum(weight * if(entry = 'accuracy', {metrics['recall']}, {formula})) / sum(weight) AS {name}"
            )
            for name, formula in metrics.items()
        ),
        F.sum("support").alias("support"),
    )


def predictions_wide(
    scores: DataFrame, thresholds: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per reading with each given model's probability and prediction, null where missing."""
    values = {
        "probability": F.col("score"),
        "prediction": F.expr("int(score >= threshold)"),
    }
    return (
        join_group_values(
            scores.filter(F.col("model").isin(*models)), thresholds, BY_MODEL, "left"
        )
        .groupBy("udi")
        .agg(
            F.max("label").alias("actual_machine_failure"),
            *(
                F.max(F.when(F.col("model") == model, value)).alias(
                    f"{column_prefix(model)}_{name}"
                )
                for model in models
                for name, value in values.items()
            ),
        )
    )


def detection_by_failure_mode(
    scores: DataFrame, thresholds: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the detection count and rate of scored events per model and failure mode."""
    return (
        join_group_values(
            scores.join(events.select("udi", "failure_type"), "udi"),
            thresholds,
            BY_MODEL,
        )
        .groupBy("model", "failure_type", "threshold")
        .agg(
            F.count("*").alias("event_count"),
            F.expr("count_if(score >= threshold) AS detected"),
        )
        .withColumn("detection_rate", F.expr("detected / event_count"))
    )
