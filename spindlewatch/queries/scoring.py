"""Scoring, evaluation and explainability queries for the models stored in ``model_bundles``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.evaluation.scores import score_counts
from spindlewatch.evaluation.thresholds import percentile_thresholds
from spindlewatch.models import importance, scoring, shapley
from spindlewatch.models.bundle import ModelBundle, load_bundles
from spindlewatch.models.inputs import AUTOENCODER
from spindlewatch.operators.profiling import histogram
from spindlewatch.plans.verdicts import (
    RELEASED_CLASSIFIER,
    answer_requests,
    released_models,
)
from spindlewatch.schema import LABEL
from spindlewatch.session import repartition_if_small
from spindlewatch.sources.storage import Folder, read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _stored(spark: SparkSession, data_dir: str, model_name: str) -> ModelBundle:
    return load_bundles(read_table(spark, data_dir, "model_bundles"), model_name)[0]


def _score_anomalies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelBundle]:
    autoencoder = _stored(spark, data_dir, AUTOENCODER)
    return (
        scoring.with_anomalies(
            repartition_if_small(_load_readings(spark, data_dir)), autoencoder
        ),
        autoencoder,
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request within the input limits with all three models and write the predictions."""
    models = released_models(read_table(spark, data_dir, "model_bundles"))
    requests = read_table(spark, data_dir, "scoring_requests")
    return answer_requests(requests, models, Folder.for_output(spark, "verdicts"))


def reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconstruction error and anomaly flag of each stored reading."""
    errors, _ = _score_anomalies(spark, data_dir)
    return errors.select("udi", "product_id", LABEL, "error", "threshold", "anomaly")


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the released models on all labelled readings: confusion counts, cost, rates and AUCs."""
    models = released_models(read_table(spark, data_dir, "model_bundles"))
    return scoring.model_metrics(
        repartition_if_small(_load_readings(spark, data_dir)), models
    )


def anomaly_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin density histograms of the reconstruction error for healthy and failed readings."""
    errors, _ = _score_anomalies(spark, data_dir)
    return histogram(errors, "error", [LABEL])


def anomaly_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate error percentiles 80 to 99 as anomaly thresholds and flag the one with the lowest cost."""
    errors, _ = _score_anomalies(spark, data_dir)
    return percentile_thresholds(
        score_counts(errors.selectExpr(f"{LABEL} AS label", "error AS score"), [])
    )


def anomaly_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return estimated Shapley values for each anomaly's error. Also write the feature ranking."""
    errors, autoencoder = _score_anomalies(spark, data_dir)
    folder = Folder.for_output(spark, "attributions")
    attributions = folder.write(
        "attributions", shapley.attributions(errors.filter("anomaly = 1"), autoencoder)
    )
    folder.write("attribution_ranking", shapley.attribution_ranking(attributions))
    return attributions


def kernel_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly's error to the input features using Kernel SHAP with 100 coalitions."""
    errors, autoencoder = _score_anomalies(spark, data_dir)
    return shapley.attributions(
        errors.filter("anomaly = 1"), autoencoder, shapley.kernel_regression
    )


def attribution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and accuracy of the Shapley estimators on the 100 readings with the highest error."""
    errors, autoencoder = _score_anomalies(spark, data_dir)
    estimators = {
        **{
            f"kernel_{samples}": partial(shapley.kernel_regression, samples=samples)
            for samples in (100, 500)
        },
        **{
            f"paired_orders_{pairs}": partial(shapley.paired_orders, pairs=pairs)
            for pairs in (1, 4)
        },
    }
    top_errors = errors.orderBy(F.desc("error"), "udi").limit(
        shapley.EXPLAINED_READINGS
    )
    return shapley.estimation_errors(top_errors, autoencoder, estimators)


def top_anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their exact Shapley values on the 100 readings with the highest error."""
    errors, autoencoder = _score_anomalies(spark, data_dir)
    top_errors = errors.orderBy(F.desc("error"), "udi").limit(
        shapley.EXPLAINED_READINGS
    )
    return shapley.attribution_ranking(
        shapley.attributions(top_errors, autoencoder, shapley.all_subsets)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the drop in the random forest's average precision when each feature is permuted."""
    forest = _stored(spark, data_dir, RELEASED_CLASSIFIER)
    importances = importance.permutation_importance(
        _load_readings(spark, data_dir), forest
    )
    return Folder.for_output(spark, "importance").write(
        "permutation_importance", importances
    )


def drift_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the anomaly detector's response to simulated upward drift in air temperature and torque."""
    drift = scoring.drift_sensitivity(
        repartition_if_small(_load_readings(spark, data_dir)),
        _stored(spark, data_dir, AUTOENCODER),
    )
    return Folder.for_output(spark, "drift").write("drift", drift)


def strategy_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the maintenance cost of using no model, the anomaly detector and the random forest."""
    autoencoder, forest = load_bundles(
        read_table(spark, data_dir, "model_bundles"), AUTOENCODER, RELEASED_CLASSIFIER
    )
    scored = repartition_if_small(_load_readings(spark, data_dir)).withColumns(
        {
            "unusual": autoencoder.score() > autoencoder.threshold,
            "at_risk": forest.score() >= forest.threshold,
        }
    )
    return scoring.strategy_costs(
        scored, {"Autoencoder": "unusual", "Random Forest": "at_risk"}
    )


def early_warning_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean error and anomaly rate at each of the ten steps before a failure, by failure type."""
    return scoring.early_warning_by_step(
        _load_readings(spark, data_dir), _stored(spark, data_dir, AUTOENCODER)
    )


def machine_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines for inspection by the random forest's predicted failure probability."""
    return scoring.machine_risk_ranking(
        _load_readings(spark, data_dir), _stored(spark, data_dir, RELEASED_CLASSIFIER)
    )
