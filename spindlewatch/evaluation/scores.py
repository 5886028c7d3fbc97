"""Input formats for evaluation: one row per reading, or label counts per score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.session import checkpoint_dataframe


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the distinct rows of a score log with a 0/1 label and a score in [0, 1]."""
    return score_log.filter("label IN (0, 1) AND score BETWEEN 0 AND 1").distinct()


def with_label_counts(scores: DataFrame) -> DataFrame:
    """Add the ``failed`` and ``healthy`` reading counts that each row represents, unless already present."""
    if "failed" in scores.columns:
        return scores
    return scores.selectExpr(
        "*", "bigint(label) AS failed", "bigint(1 - label) AS healthy"
    )


def score_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return checkpointed label counts per group and distinct score. These are sufficient to compute every metric."""
    grouped = with_label_counts(scores).groupBy(*group_cols, "score")
    return checkpoint_dataframe(
        grouped.agg(F.sum("failed").alias("failed"), F.sum("healthy").alias("healthy"))
    )
