"""Feature engineering, data splitting and preprocessing queries for the models."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.models import inputs
from spindlewatch.models.shapley import BACKGROUND_READINGS, EXPLAINED_READINGS
from spindlewatch.operators import features, sampling
from spindlewatch.operators.profiling import class_balance
from spindlewatch.schema import LABEL, SENSORS
from spindlewatch.sources.storage import Folder, read_table


def machine_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-machine rolling statistics, lagged flags and prior failure counts for each stored reading."""
    history = features.with_history(read_table(spark, data_dir, "sensor_readings"))
    return history.select("udi", "product_id", *features.HISTORY_COLUMNS)


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add thermal and mechanical features to the unvalidated feed and drop the flags that leak the label."""
    return features.domain_features(
        read_table(spark, data_dir, "reading_feed").drop("received_at")
    )


def model_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled input features of all three models for each request, deduplicating retries."""
    return inputs.model_inputs(
        read_table(spark, data_dir, "scoring_requests").distinct(), keep=["request_id"]
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each reading's train/validation/test assignment (64/16/20, stratified by label)."""
    labels = read_table(spark, data_dir, "sensor_readings").select("udi", LABEL)
    assignments = sampling.with_split(labels, validation=sampling.VALIDATION_FRACTION)
    tables = {
        "split_assignments": assignments,
        "split_summary": sampling.split_summary(assignments),
    }
    return Folder.for_output(spark, "split").write_all(tables)["split_assignments"]


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, failure count and failure rate of the train, validation and test splits."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return sampling.split_summary(
        sampling.with_split(readings, validation=sampling.VALIDATION_FRACTION)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to one of three folds, stratified by label."""
    return sampling.with_folds(
        read_table(spark, data_dir, "sensor_readings").select("udi", LABEL)
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's share of the readings and its balanced class weight."""
    return class_balance(read_table(spark, data_dir, "sensor_readings"))


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two disjoint random samples: 50 readings as SHAP background data and 100 to explain."""
    readings = read_table(spark, data_dir, "sensor_readings").select(
        "udi", *SENSORS, LABEL
    )
    return sampling.draw_disjoint_samples(
        readings, {"background": BACKGROUND_READINGS, "explain": EXPLAINED_READINGS}
    )


def preprocess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the stored readings, save and reload it, then impute, scale and encode each request."""
    readings = inputs.model_inputs(
        read_table(spark, data_dir, "sensor_readings"), inputs.CLASSIFIER
    )
    fitted_params = inputs.inputs_table(
        spark, inputs.fit_preprocessing(readings, readings.columns)
    )
    loaded_params = inputs.inputs_from_table(
        Folder.for_output(spark, "preprocessing").write("inputs", fitted_params)
    )
    return inputs.apply_preprocessing(
        read_table(spark, data_dir, "scoring_requests").distinct(),
        loaded_params,
        ["request_id"],
    )
