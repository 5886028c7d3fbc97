"""Scoring of prediction requests and historical readings with stored models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.analyses.precursors import pre_failure_windows
from spindlewatch.evaluation.reports import BY_MODEL, held_out_metrics
from spindlewatch.evaluation.scores import score_counts
from spindlewatch.evaluation.thresholds import STANDARD_COSTS, Costs
from spindlewatch.functions.labels import type_at
from spindlewatch.functions.numeric import rounded
from spindlewatch.models.bundle import RANKING_DECIMALS, ModelBundle, with_scores
from spindlewatch.models.inputs import AUTOENCODER
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.operators.quality import request_violations
from spindlewatch.schema import LABEL, SENSORS
from spindlewatch.session import checkpoint_dataframe
from spindlewatch.sources.storage import create_local_dataframe

# Sensor offsets at full drift, simulating degraded cooling and increased drive resistance.
DRIFT_OFFSETS = {"air_temp_k": 5.0, "torque_nm": 15.0}
DRIFT_STEPS = 10


def predict_requests(requests: DataFrame, bundles: Sequence[ModelBundle]) -> DataFrame:
    """Return score, threshold and prediction columns for each model; all are null for requests that fail validation.

    Predictions are not ensembled and there is no shuffle, so ``requests`` may be a batch or streaming DataFrame.
    """
    accepted = F.col("accepted")
    validated_df = requests.withColumn("accepted", F.size(request_violations()) == 0)
    masked_df = validated_df.withColumns(
        {sensor: F.when(accepted, F.col(sensor)) for sensor in SENSORS}
    )
    scored_df = with_scores(
        masked_df, {_prediction_columns(bundle)[0]: bundle for bundle in bundles}
    )
    output_cols = []
    for bundle in bundles:
        score_col, threshold_col, prediction_col = _prediction_columns(bundle)
        output_cols += [
            F.when(accepted, F.col(score_col)).alias(score_col),
            F.when(accepted, bundle.threshold).alias(threshold_col),
            F.when(accepted, F.col(score_col) >= bundle.threshold)
            .cast("int")
            .alias(prediction_col),
        ]
    return scored_df.select("request_id", "accepted", *output_cols)


def _prediction_columns(bundle: ModelBundle) -> tuple[str, str, str]:
    if bundle.model == AUTOENCODER:
        return "anomaly_score", "anomaly_threshold", "anomaly"
    return (
        f"{bundle.model}_probability",
        f"{bundle.model}_threshold",
        f"{bundle.model}_prediction",
    )


def with_anomalies(readings: DataFrame, autoencoder: ModelBundle) -> DataFrame:
    """Add the reconstruction ``error``, the stored ``threshold`` and an ``anomaly`` flag for ``error >= threshold``."""
    scored_df = readings.withColumns(
        {"error": autoencoder.score(), "threshold": F.lit(autoencoder.threshold)}
    )
    return scored_df.withColumn("anomaly", F.expr("int(error >= threshold)"))


def model_metrics(
    readings: DataFrame, bundles: Sequence[ModelBundle], costs: Costs = STANDARD_COSTS
) -> DataFrame:
    """Evaluate each model on labelled readings at its stored threshold. All models share one scan."""

    def build_score_struct(bundle: ModelBundle) -> Column:
        score = F.col(f"{bundle.model}_score")
        score = (
            F.round(score, RANKING_DECIMALS)
            if bundle.trees or not bundle.layers
            else score
        )
        return F.struct(F.lit(bundle.model).alias("model"), score.alias("score"))

    score_structs = list(map(build_score_struct, bundles))
    scored_df = with_scores(
        readings, {f"{bundle.model}_score": bundle for bundle in bundles}
    )
    eval_df = scored_df.select(
        F.col(LABEL).alias("label"), F.array(score_structs).alias("outcomes")
    )
    records = (
        {"model": bundle.model, "threshold": bundle.threshold} for bundle in bundles
    )
    thresholds_df = create_local_dataframe(
        readings.sparkSession, records, "model string, threshold double"
    )
    return held_out_metrics(
        score_counts(eval_df.select("label", F.inline("outcomes")), BY_MODEL),
        thresholds_df,
        costs,
    )


def drift_sensitivity(
    readings: DataFrame,
    autoencoder: ModelBundle,
    offsets: Mapping[str, float] = DRIFT_OFFSETS,
    steps: int = DRIFT_STEPS,
) -> DataFrame:
    """Rescore all readings under simulated sensor drift, in equal steps from zero to ``offsets``.

    ``anomaly_rate`` is the fraction of readings strictly above the threshold. All steps share one scan.
    """
    drift_fraction = F.col("drift_window") / (steps - 1)
    metrics_df = (
        readings.select(
            *SENSORS, F.expr(f"explode(sequence(0, {steps - 1})) AS drift_window")
        )
        .withColumns(
            {
                sensor: F.col(sensor) + offset * drift_fraction
                for sensor, offset in offsets.items()
            }
        )
        .withColumn("error", autoencoder.score())
        .groupBy("drift_window")
        .agg(
            F.avg("error").alias("mean_error"),
            F.avg((F.col("error") > autoencoder.threshold).cast("int")).alias(
                "anomaly_rate"
            ),
        )
    )
    return (
        readings.sparkSession.range(0, steps, numPartitions=1)
        .selectExpr("int(id) AS drift_window")
        .withColumn("drift_fraction", rounded(drift_fraction, 2))
        .join(metrics_df, "drift_window", "left")
    )


def strategy_costs(
    scored_df: DataFrame, conditions: Mapping[str, str], costs: Costs = STANDARD_COSTS
) -> DataFrame:
    """Compute error counts and cost for each named SQL alarm condition and a never-alarming ``No Model`` baseline."""
    strategies_sql = ", ".join(
        f"named_struct('strategy', '{name}', 'false_negatives', count_if({LABEL} = 1 AND NOT ({condition})),"
        f" 'false_positives', count_if({LABEL} = 0 AND ({condition})))"
        for name, condition in {"No Model": "false", **conditions}.items()
    )
    return (
        scored_df.selectExpr(f"array({strategies_sql}) AS strategies")
        .selectExpr("inline(strategies)")
        .withColumn("business_cost", costs.of_errors())
    )


def early_warning_by_step(readings: DataFrame, autoencoder: ModelBundle) -> DataFrame:
    """Aggregate anomaly metrics over healthy pre-failure readings, by failure mode and steps before failure."""
    return (
        with_anomalies(pre_failure_windows(readings), autoencoder)
        .groupBy("failure_type", "steps_before_failure")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("error").alias("mean_error"),
            F.avg("anomaly").alias("anomaly_rate"),
        )
    )


def machine_risk_ranking(readings: DataFrame, classifier: ModelBundle) -> DataFrame:
    """Rank all machines by the failure probability of their latest reading, breaking ties by most recent reading."""
    latest_df = readings.groupBy("product_id").agg(
        F.max("udi").alias("last_udi"),
        F.sum(LABEL).alias("total_failures"),
        type_at("udi", last=True).alias("type"),
        *(F.max_by(sensor, "udi").alias(sensor) for sensor in SENSORS),
    )
    scored_df = (
        classifier.scored(latest_df, "probability")
        .select(
            "product_id", "last_udi", "tool_wear_min", "total_failures", "probability"
        )
        .withColumn(
            "prediction", (F.col("probability") >= classifier.threshold).cast("int")
        )
    )
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    return OrderedRows(
        checkpoint_dataframe(scored_df), ["-round(probability, 9)", "~last_udi"]
    ).numbered("risk_rank")
