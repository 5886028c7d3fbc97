"""Size-limited sampling of training data for the text classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1000
SAMPLE_KEY_RANGE = 1 << 52


def sample_examples(labelled: DataFrame, max_examples: int, max_bytes: int) -> pa.Table:
    """Sample distinct ``(label, text)`` rows with an equal quota per label, without truncating texts.

    The sample has at most ``max_examples`` rows (or one per label, if that is more) and ``max_bytes`` of text plus
    one text per label. Rows are selected and returned in text hash order, so the sample does not depend on ids, row
    order or partitioning. Rows with a null label or text are ignored.
    """
    candidates, label_count = stratified_sample(
        labelled.select("label", "text").dropna(), "text", max_examples
    )
    rows_per_label, bytes_per_label = (
        max(1, limit // label_count) for limit in (max_examples, max_bytes)
    )
    preceding = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sample = (
        candidates.withColumns(
            {
                "rows": F.count("*").over(preceding),
                "bytes": F.sum(F.octet_length("text")).over(preceding),
            }
        )
        .filter(
            (F.col("rows") < rows_per_label)
            & (F.coalesce("bytes", F.lit(0)) < bytes_per_label)
        )
        .select("label", "text", "draw")
    )
    return (
        sample.toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
        .drop_columns("draw")
    )


def stratified_sample(
    labelled: DataFrame, key: str, sample_size: int
) -> tuple[DataFrame, int]:
    """Sample values of ``key`` per ``label``, slightly exceeding each label's equal share of ``sample_size``.

    Returns the distinct rows for the sampled keys, with a pseudo-random ``draw`` column hashed from the key, and the
    number of labels (at least 1).
    """
    hashed = labelled.withColumn(
        "draw", F.pmod(F.xxhash64(key), F.lit(SAMPLE_KEY_RANGE)) / SAMPLE_KEY_RANGE
    )
    sizes = (
        hashed.groupBy("label")
        .agg(F.approx_count_distinct("draw").alias("size"))
        .limit(MAX_LABELS + 1)
        .toArrow()
    )
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels")
    label_count = max(1, len(sizes))
    with_sizes = hashed.join(
        F.broadcast(labelled.sparkSession.createDataFrame(sizes)), "label"
    )
    is_sampled = F.col("draw") * F.col("size") < 1.1 * (sample_size // label_count) + 20
    return with_sizes.filter(is_sampled).drop("size").distinct(), label_count
