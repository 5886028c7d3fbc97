from dataclasses import replace

import numpy as np
import pytest

from spindlewatch.models.bundle import load_bundles, require_same_scores
from spindlewatch.sources.storage import read_table


@pytest.fixture(scope="module")
def bundles(spark, small_data):
    return read_table(spark, small_data, "model_bundles")


def test_missing_or_duplicate_model_raises(bundles):
    with pytest.raises(LookupError):
        load_bundles(bundles, "forest", "crystal ball")
    with pytest.raises(LookupError):
        load_bundles(bundles.union(bundles), "forest")


def test_score_mismatch_after_reload_raises(bundles, small_readings):
    (forest,) = load_bundles(bundles, "forest")
    scored_df = small_readings.withColumn("score", forest.score())
    with pytest.raises(RuntimeError, match="differently after reloading"):
        require_same_scores(replace(forest, trees=forest.trees[1:]), scored_df, "score")
