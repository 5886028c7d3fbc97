"""Feature sets for each model, and their imputation and scaling."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.measures import MEASURES, derivable_measures, with_measures
from spindlewatch.functions.numeric import nullify_non_finite
from spindlewatch.operators.quantiles import exact_quantiles, value_counts
from spindlewatch.operators.reshape import unpivot_features
from spindlewatch.schema import LABEL, SENSORS, TYPE_INDICATORS, require_columns
from spindlewatch.session import run_concurrently
from spindlewatch.sources.storage import create_local_dataframe

NUMERIC_PREDICTORS = (*SENSORS, *(name for name in MEASURES if name != "wear_rate"))

CLASSIFIER = "classifier"
NETWORK = "network"
AUTOENCODER = "autoencoder"

# The ordered predictors of each model. Identifiers and failure mode flags are always excluded.
PREDICTORS = {
    CLASSIFIER: ("type", *NUMERIC_PREDICTORS),
    NETWORK: ("type", *SENSORS, *(name for name in MEASURES if name != "temp_x_speed")),
    AUTOENCODER: NUMERIC_PREDICTORS,
}

# The SQL expression for every possible model input, over the raw columns of a reading or request.
FORMULAS = {
    **{sensor: sensor for sensor in SENSORS},
    **MEASURES,
    **{name: f"type = '{variant}'" for name, variant in TYPE_INDICATORS.items()},
}

INPUT_COLUMNS = "feature string, fill double, mean double, scale double"


@dataclass(frozen=True)
class Input:
    """Preprocessing spec for one input: impute null or NaN with ``fill``, then apply ``(value - mean) / scale``."""

    feature: str
    fill: float
    mean: float = 0.0
    scale: float = 1.0

    @property
    def predictor(self) -> str:
        """The input's source column; all one-hot indicators map to ``type``."""
        return "type" if self.feature in TYPE_INDICATORS else self.feature

    def filled(self) -> Column:
        """Return the imputed, unscaled value, derived from a row's ``type`` and sensors."""
        return F.expr(self._filled_sql())

    def scaled(self) -> Column:
        """Return the imputed and scaled value passed to the model."""
        return F.expr(
            f"({self._filled_sql()} - double('{self.mean}')) / double('{self.scale}')"
        )

    def _filled_sql(self) -> str:
        return f"coalesce(nanvl(double({FORMULAS[self.feature]}), NULL), double('{self.fill}'))"


def model_inputs(
    df: DataFrame, model: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the unscaled predictors of one model in order, or those of all models. NaN and infinities become null."""
    features_df = with_measures(nullify_non_finite(df))
    return features_df.select(
        *keep, *(PREDICTORS[model] if model else ("type", *SENSORS, *MEASURES))
    )


def labelled_predictors(readings: DataFrame, model: str) -> DataFrame:
    """Select only the columns allowed in training: the ``udi`` key, the label and the model's predictors.

    Raises ``ValueError`` listing every column that is missing and cannot be derived. Readings without a 0/1 label
    are unusable for training and are dropped.
    """
    cleaned_df = nullify_non_finite(readings.drop(*MEASURES))
    features_df = cleaned_df.withColumns(derivable_measures(cleaned_df, MEASURES))
    required_cols = ["udi", LABEL, *PREDICTORS[model]]
    require_columns(features_df, required_cols)
    return features_df.select(*required_cols).filter(F.col(LABEL).isin(0, 1))


def fit_preprocessing(
    df: DataFrame, predictors: Sequence[str], impute_median: bool = True
) -> list[Input]:
    """Fit imputation and scaling parameters on ``df``, which must contain only training rows.

    Numeric features are imputed with their exact median, or optionally their mean, then standardised by mean and
    population standard deviation. ``type`` is one-hot encoded over the observed variants, with nulls set to the mode.
    Spark's ``Imputer`` and ``StandardScaler`` would give an approximate median and the sample standard deviation.
    """
    numeric = [name for name in predictors if name != "type"]
    one_hot = list(TYPE_INDICATORS) if "type" in predictors else []
    stats_df = df.selectExpr(
        *map(_moments, numeric),
        *(f"count_if({FORMULAS[name]}) AS {name}" for name in one_hot),
    )
    stats, medians = run_concurrently(
        df.sparkSession,
        [stats_df.first, lambda: _medians(df, numeric) if impute_median else {}],
    )
    return [
        *(
            _fit_standard_scaler(name, stats[name], medians.get(name))
            for name in numeric
        ),
        *indicator_inputs(stats.asDict()),
    ]


def indicator_inputs(counts: Mapping[str, int]) -> list[Input]:
    """Build an input for each indicator with a non-zero count. A null ``type`` is imputed with the mode."""
    observed = [name for name in TYPE_INDICATORS if counts.get(name)]
    return [
        Input(name, fill=float(name == max(observed, key=counts.get)))
        for name in observed
    ]


def _moments(name: str) -> str:
    return (
        f"struct(avg(int({name} IS NOT NULL)) AS present, avg({name}) AS mean, var_pop({name}) AS variance,"
        f" double(min({name})) AS low, double(max({name})) AS high) AS {name}"
    )


def _medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    counts_df = value_counts(unpivot_features(df, columns), ["feature"])
    return dict(
        exact_quantiles(counts_df, ["feature"], {"median": Fraction(1, 2)})
        .drop("value_count")
        .collect()
    )


def _fit_standard_scaler(name: str, stats: Row, median: float | None) -> Input:
    """Fit a scaler from summary statistics, adjusting them for median imputation in closed form to avoid a rescan."""
    if stats.low == stats.high:
        return Input(name, fill=stats.low or 0.0, mean=stats.low or 0.0)
    if median is None:
        return Input(name, stats.mean, stats.mean, math.sqrt(stats.variance) or 1.0)
    null_fraction = 1 - stats.present
    delta = median - stats.mean
    variance = stats.present * (stats.variance + null_fraction * delta * delta)
    return Input(
        name, median, stats.mean + null_fraction * delta, math.sqrt(variance) or 1.0
    )


def apply_preprocessing(
    df: DataFrame, inputs: Sequence[Input], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the scaled numeric features and all three indicators. Variants unseen in training are always 0."""
    scaled_cols = {spec.feature: spec.scaled() for spec in inputs}
    return nullify_non_finite(df).select(
        *keep,
        *(
            column.alias(name)
            for name, column in scaled_cols.items()
            if name not in TYPE_INDICATORS
        ),
        *(
            scaled_cols.get(name, F.lit(0)).cast("int").alias(name)
            for name in TYPE_INDICATORS
        ),
    )


def inputs_table(spark: SparkSession, inputs: Sequence[Input]) -> DataFrame:
    """Serialise fitted inputs as a DataFrame for storage."""
    records = ({"input_no": idx, **asdict(spec)} for idx, spec in enumerate(inputs))
    return create_local_dataframe(spark, records, f"input_no int, {INPUT_COLUMNS}")


def inputs_from_table(df: DataFrame) -> list[Input]:
    """Deserialise fitted inputs from the output of ``inputs_table``."""
    return [Input(*row[1:]) for row in sorted(df.head(len(FORMULAS)))]


def balanced_weight(df: DataFrame) -> tuple[Column, int]:
    """Return a sample weight column that gives each class half of the total weight, and the row count."""
    row_count, positives = df.selectExpr("count(*)", f"count_if({LABEL} = 1)").first()
    return (
        F.expr(
            f"try_divide({row_count}, 2d * if({LABEL} = 1, {positives}, {row_count - positives}))"
        ),
        row_count,
    )
