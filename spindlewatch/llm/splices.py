"""Splice adjacent texts to build pairs with known overlap, for evaluating similarity fingerprints."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import sanitized_text
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.session import checkpoint_dataframe, task_count

TEXT_BYTES_PER_TASK = (1 << 20, 24 << 20)


def spliced_texts(documents: DataFrame) -> DataFrame:
    """Replace the second half of each text with the start of the next text.

    Returns ``doc_id``, ``text``, ``next_text`` and ``spliced``. Documents are ordered by descending id, wrapping
    around from the last to the first. The last ``floor(n / 2)`` of a text's n code points are replaced with the same
    number from the start of the next text, or with the whole next text if it is shorter.

    Null texts are treated as empty, and rows are deduplicated. Null ids sort last, and ties on id are broken by
    text hash. Other columns are ignored, and empty input gives empty output. The texts are shuffled once, to
    range-partition them by id.
    """
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    row_count, distinct_id_count, max_id, total_bytes = texts.selectExpr(
        "count(*)",
        "count(DISTINCT doc_id)",
        "max(doc_id)",
        "coalesce(sum(octet_length(text)), 0)",
    ).first()
    sort_keys = ["doc_id"]
    if distinct_id_count < row_count:
        texts = checkpoint_dataframe(texts.distinct())
        sort_keys = ["doc_id", "sha2(text, 256)"]
    first_text = (
        texts.filter(F.col("doc_id").eqNullSafe(max_id))
        .selectExpr("max_by(text, sha2(text, 256))")
        .scalar()
    )
    num_slices = max(
        task_count(texts.sparkSession, total_bytes, *TEXT_BYTES_PER_TASK),
        math.ceil(row_count / 1_000_000),
    )
    paired = OrderedRows(texts, sort_keys, behind=1, slices=num_slices).windowed(
        nearby=lambda window: {"next_text": F.lag("text").over(window)}
    )
    half_length = "int(length(text) div 2)"
    return paired.withColumn(
        "next_text", F.coalesce("next_text", first_text)
    ).withColumn(
        "spliced",
        F.expr(
            f"concat(left(text, length(text) - {half_length}), left(next_text, {half_length}))"
        ),
    )
