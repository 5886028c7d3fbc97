"""Model serialisation: one table row with everything needed for scoring, independent of the training framework."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.models.inputs import AUTOENCODER, INPUT_COLUMNS, Input
from spindlewatch.models.scorer import Scorer
from spindlewatch.sources.storage import Folder, create_local_dataframe

BUNDLE_COLUMNS = f"""
    model string,
    threshold double,
    inputs array<struct<{INPUT_COLUMNS}>>,
    layers array<struct<activation string, weights array<array<double>>, biases array<double>>>,
    trees array<array<struct<input_no int, cut double, low int, high int, probability double>>>,
    knots array<struct<raw double, probability double>>,
    background array<array<double>>,
    metadata string
"""

# A bundle is a single row, and every scoring task holds its trees in memory, at 40 bytes per node.
MAX_TREE_NODES = 4_000_000
RELOAD_TOLERANCE = 1e-9
# Round tree scores before ranking so that scores differing only by leaf summation order are tied.
RANKING_DECIMALS = 9


@dataclass(frozen=True)
class ModelBundle:
    """A model with its preprocessing, calibration and decision threshold.

    The scaled ``inputs`` pass through whichever stages are present: ``trees`` output the mean leaf value,
    ``layers`` are dense layers, and ``knots`` calibrate the result. ``background`` holds unscaled rows
    used as the baseline for explanations.
    """

    model: str
    inputs: Sequence[Input]
    threshold: float | None = None
    layers: Sequence[dict[str, Any]] = ()
    trees: Sequence[Sequence[dict[str, Any]]] = ()
    knots: Sequence[dict[str, float]] = ()
    background: Sequence[Sequence[float]] = ()
    metadata: dict[str, Any] = field(default_factory=dict)

    def scorer(self) -> Scorer:
        if not (self.layers or self.trees):
            raise ValueError(
                f"The bundle of the {self.model} holds no model; read it with export.load_model"
            )
        return Scorer(
            self.layers, self.trees, self.knots, reconstructs=self.model == AUTOENCODER
        )

    def score(self) -> Column:
        """Compute the failure probability, or autoencoder reconstruction error, from ``type`` and the five sensors.

        Inputs are derived and scaled in the JVM; only the matrix arithmetic runs in NumPy, on Arrow batches.
        """
        scorer = self.scorer()

        @F.arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(scorer(np.stack(columns)))

        # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
        return score.asNondeterministic()(*(spec.scaled() for spec in self.inputs))

    def scored(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's score to a batch or streaming DataFrame as ``output_col``."""
        return df.withColumn(output_col, self.score())


def sigmoid_unit(weights: list[float], bias: float) -> dict[str, Any]:
    """Build an output layer that converts log-odds to a probability."""
    return {"activation": "sigmoid", "weights": [weights], "biases": [bias]}


def with_scores(df: DataFrame, bundles: Mapping[str, ModelBundle]) -> DataFrame:
    """Add one score column per model, named by its key. Models embedded in their bundles share one Python call."""
    embedded = {
        name: bundle
        for name, bundle in bundles.items()
        if bundle.layers or bundle.trees
    }
    for name in sorted(bundles.keys() - embedded.keys()):
        df = bundles[name].scored(df, name)
    return df.withColumns({name: bundle.score() for name, bundle in embedded.items()})


def load_bundles(df: DataFrame, *models: str) -> list[ModelBundle]:
    """Load the named models from a table of bundles, which must have exactly one row for each."""
    records = (
        df.filter(F.col("model").isin(*models))
        .limit(len(models) + 1)
        .toArrow()
        .to_pylist()
    )
    found_models = sorted(record["model"] for record in records)
    if found_models != sorted(models):
        raise LookupError(
            f"Expected one bundle each for {sorted(models)}, found {found_models}"
        )
    for record in records:
        record["inputs"] = [Input(**spec) for spec in record["inputs"]]
        record["metadata"] = json.loads(record.get("metadata") or "{}")
    return sorted(
        (ModelBundle(**record) for record in records),
        key=lambda bundle: models.index(bundle.model),
    )


def save_bundle(bundle: ModelBundle, folder: Folder) -> ModelBundle:
    """Write the bundle to the folder's ``bundle`` table and return the reloaded copy."""
    record = vars(bundle) | {
        "inputs": [asdict(spec) for spec in bundle.inputs],
        "metadata": json.dumps(bundle.metadata, sort_keys=True),
    }
    saved_df = folder.write(
        "bundle", create_local_dataframe(folder.spark, [record], BUNDLE_COLUMNS)
    )
    return load_bundles(saved_df, bundle.model)[0]


def require_same_scores(
    reloaded: ModelBundle, scored_df: DataFrame, score_col: str
) -> None:
    """Raise ``RuntimeError`` unless the reloaded model reproduces ``score_col`` within tolerance on every row."""
    within_tolerance = f"abs(again - {score_col}) <= {RELOAD_TOLERANCE} * greatest(1, abs({score_col}))"
    mismatch_count = (
        reloaded.scored(scored_df, "again")
        .filter(f"({within_tolerance}) IS NOT TRUE")
        .count()
    )
    if mismatch_count:
        raise RuntimeError(
            f"The saved {reloaded.model} scores {mismatch_count} rows differently after reloading"
        )
