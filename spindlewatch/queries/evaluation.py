"""Evaluate the models in the score log, tuning on the validation split and reporting on the test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.evaluation import calibration, ranking, reports, thresholds
from spindlewatch.evaluation.reports import BY_MODEL
from spindlewatch.evaluation.scores import score_counts, valid_scores
from spindlewatch.evaluation.thresholds import TiePolicy, cheapest_thresholds
from spindlewatch.operators.events import failure_events
from spindlewatch.operators.profiling import histogram
from spindlewatch.operators.reshape import union_by_name
from spindlewatch.sources.storage import Folder, read_table

BY_MODEL_AND_SPLIT = ["model", "split"]
COMPARED_MODELS = ("linear_v0", "tree_v0", "forest_v0", "boosting_v0", "network_v0")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_scores(read_table(spark, data_dir, "score_log"))


def _load_validation_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = _load_scores(spark, data_dir)
    return scores.filter("split = 'validation'"), scores.filter("split = 'test'")


def _write_report(name: str, df: DataFrame) -> DataFrame:
    return Folder.for_output(df.sparkSession, "reports").write(name, df)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's validation error counts and cost at all 99 thresholds."""
    validation, _ = _load_validation_and_test(spark, data_dir)
    return _write_report(
        "threshold_sweeps", thresholds.threshold_sweep(validation, BY_MODEL)
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-cost threshold under both tie-breaking policies."""
    validation, _ = _load_validation_and_test(spark, data_dir)
    sweep = thresholds.threshold_sweep(validation, BY_MODEL)
    return union_by_name(
        thresholds.best_threshold(sweep, BY_MODEL, policy).withColumn(
            "policy", F.lit(policy.name.lower())
        )
        for policy in TiePolicy
    ).select(
        "model",
        "policy",
        "threshold",
        "false_negatives",
        "false_positives",
        "business_cost",
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact ROC AUC, average precision and Brier score per model and split."""
    counts = score_counts(_load_scores(spark, data_dir), BY_MODEL_AND_SPLIT)
    return ranking.ranking_metrics(counts, BY_MODEL_AND_SPLIT)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per model and split without sorting the scores."""
    return ranking.estimated_ranking_metrics(
        _load_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each model's ROC and precision-recall curves on the test split."""
    _, test = _load_validation_and_test(spark, data_dir)
    return ranking.curve_points(score_counts(test, BY_MODEL), BY_MODEL)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the leaderboard of models ranked by minimum validation cost."""
    validation, _ = _load_validation_and_test(spark, data_dir)
    return _write_report(
        "leaderboard", reports.leaderboard(score_counts(validation, BY_MODEL))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's test metrics at the threshold selected on the validation split."""
    validation, test = _load_validation_and_test(spark, data_dir)
    metrics = reports.held_out_metrics(
        score_counts(test, BY_MODEL), cheapest_thresholds(validation, BY_MODEL)
    )
    return _write_report("model_comparison", metrics)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test precision, recall and F1 per class at each model's highest minimum-cost threshold."""
    validation, test = _load_validation_and_test(spark, data_dir)
    return reports.per_class_report(
        test, cheapest_thresholds(validation, BY_MODEL, TiePolicy.NETWORK)
    )


def predictions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five models' probabilities and predictions, pivoted to one row per test reading."""
    validation, test = _load_validation_and_test(spark, data_dir)
    predictions = reports.predictions_wide(
        test, cheapest_thresholds(validation, BY_MODEL), COMPARED_MODELS
    )
    return _write_report("test_predictions", predictions)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return calibrated test probabilities. Also write the calibration knots and Brier scores."""
    validation, test = _load_validation_and_test(spark, data_dir)
    output = Folder.for_output(spark, "calibration")
    knots = output.write(
        "calibration",
        calibration.fit_isotonic(score_counts(validation, BY_MODEL), BY_MODEL),
    )
    calibrated = calibration.calibrate(
        test.select("model", "udi", "label", "score"), knots, BY_MODEL
    )
    saved_scores = output.write("calibrated_scores", calibrated)
    output.write("brier_scores", calibration.brier_scores(saved_scores, BY_MODEL))
    return saved_scores


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean test score and observed failure rate in ten quantile bins."""
    _, test = _load_validation_and_test(spark, data_dir)
    return calibration.reliability_bins(score_counts(test, BY_MODEL), BY_MODEL)


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's reliability bins on the test split, before and after calibration."""
    validation, test = _load_validation_and_test(spark, data_dir)
    knots = calibration.fit_isotonic(score_counts(validation, BY_MODEL), BY_MODEL)
    return calibration.calibration_effect(
        calibration.calibrate(test, knots, BY_MODEL), BY_MODEL
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 60-bin density histogram of test scores per model and label."""
    _, test = _load_validation_and_test(spark, data_dir)
    return histogram(test, "score", ["model", "label"])


def detection_by_failure_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's detection rate per failure mode on the test split."""
    validation, test = _load_validation_and_test(spark, data_dir)
    events = failure_events(read_table(spark, data_dir, "sensor_readings"))
    return reports.detection_by_failure_mode(
        test, cheapest_thresholds(validation, BY_MODEL), events
    )
