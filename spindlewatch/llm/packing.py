"""Pack documents into padded training batches, using length bucketing to minimise padding.

Documents are split into sequences no longer than the context length. Bucket boundaries are chosen by dynamic
programming over the sequence length histogram, and each bucket's sequences are grouped into batches that fill a
token budget.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import limit_arrow_batch_size
from spindlewatch.llm.expressions import literal, sanitized_text
from spindlewatch.llm.vocabulary import Vocabulary
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.session import checkpoint_dataframe


def with_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if the text is null or empty."""
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_pieces = documents.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Vocabulary(broadcast_pieces.value).encoder()
        for texts in batches:
            yield pa.array(
                [len(encoder.encode_ordinary(text.as_py())) for text in texts],
                pa.int64(),
            )

    return documents.withColumn("n_tokens", count_tokens(sanitized_text()))


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending padded lengths that minimise padding for a ``{length: count}`` histogram.

    Ties are broken in favour of lower boundaries, starting from the last one.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    cum_counts = np.cumsum(
        [histogram[length] for length in lengths.tolist()], dtype=np.int64
    )
    # costs[end] is the minimum padded token count for all lengths up to lengths[end], using the buckets so far.
    costs, backpointers = lengths * cum_counts, []
    for bucket in range(1, buckets):
        prev_costs = costs
        costs = costs.copy()
        prev_ends = np.zeros(len(lengths), np.int64)
        for end in range(bucket, len(lengths)):
            candidates = prev_costs[bucket - 1 : end] + lengths[end] * (
                cum_counts[end] - cum_counts[bucket - 1 : end]
            )
            costs[end], prev_ends[end] = (
                candidates.min(),
                bucket - 1 + candidates.argmin(),
            )
        backpointers.append(prev_ends)
    ends = [len(lengths) - 1]
    for prev_ends in reversed(backpointers):
        ends.append(prev_ends[ends[-1]])
    return lengths[ends[::-1]].tolist()


def plan_batches(
    documents: DataFrame,
    context: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of the ``(doc_id, n_tokens)`` rows to a batch. The result has one row per sequence:

    * ``doc_id``, ``token_start`` (0-based) and ``n_tokens`` identify its token range;
    * ``bucket`` (0-based), ``padded_length`` and ``padding`` describe its padding;
    * ``batch_id`` (0-based, contiguous) and ``slot`` give its batch and its position in that batch.

    No batch exceeds ``token_budget`` tokens including padding, and only the last batch of a bucket can be partial.
    Sequence order depends on ``seed``, not on the partitioning. A document with a null or non-positive token count
    gets one row with 0 tokens and no bucket or batch. Every input row is packed, even if its id is null or
    duplicated, and empty input returns no rows. Other columns are ignored.
    Only the histogram, at most ``context`` rows, is collected to the driver.
    """
    if not (1 <= context <= token_budget and buckets >= 1):
        raise ValueError(
            "Packing needs a bucket, and a token budget that holds the context"
        )
    # The row id is only a tiebreaker, so that heavily duplicated rows can be split across tasks.
    token_counts = checkpoint_dataframe(
        documents.selectExpr(
            "doc_id",
            "bigint(greatest(n_tokens, 0)) AS total",
            "monotonically_increasing_id() AS row",
        )
    )
    sequences = token_counts.selectExpr(
        "*", f"explode(sequence(0L, greatest(total - 1, 0), {context})) AS token_start"
    ).selectExpr(
        "doc_id",
        "row",
        "token_start",
        f"least(total - token_start, {context}) AS n_tokens",
    )

    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    boundaries = optimal_boundaries(histogram, buckets)
    bucket_by_length = literal(
        [-1, *np.searchsorted(boundaries, range(1, context + 1)).tolist()], "array<int>"
    )
    bucketed = sequences.withColumn(
        "bucket", bucket_by_length[F.col("n_tokens").cast("int")]
    )
    sort_keys = [f"xxhash64({seed}, doc_id, token_start, n_tokens)", "row"]
    numbered = OrderedRows(bucketed, sort_keys, by=["bucket"]).numbered("number")

    layouts = _bucket_layouts(histogram, boundaries, token_budget)
    layout = F.get(
        literal(layouts, "array<struct<length long, rows long, first_batch long>>"),
        F.col("bucket"),
    )
    return numbered.withColumn("layout", layout).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "nullif(bucket, -1) AS bucket",
        "layout.length AS padded_length",
        "layout.length - n_tokens AS padding",
        "layout.first_batch + (number - 1) DIV layout.rows AS batch_id",
        "int((number - 1) % layout.rows) AS slot",
    )


def _bucket_layouts(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[dict[str, int]]:
    layouts, next_batch_id = [], 0
    for prev_length, length in zip([0, *boundaries], boundaries):
        batch_size = token_budget // length
        layouts.append(
            {"length": length, "rows": batch_size, "first_batch": next_batch_id}
        )
        n_sequences = sum(
            count for size, count in histogram.items() if prev_length < size <= length
        )
        next_batch_id += (n_sequences + batch_size - 1) // batch_size
    return layouts


def fill_batches(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Return one ``(batch_id, lengths, input_ids)`` row per batch of ``plan``, with padded sequences in slot order.

    ``encoded`` contains the planned ``(doc_id, token_ids)`` rows, and every planned slot is filled once. Rows with
    duplicate or null ids are indistinguishable, so all their slots use the tokens of the longest row. Sequences
    with no matching row are dropped, and an empty plan returns no batches.
    """
    sequence_tokens = F.expr("slice(token_ids, int(token_start) + 1, int(n_tokens))")
    padded = F.concat(
        sequence_tokens, F.array_repeat(F.lit(pad_id), F.col("padding").cast("int"))
    )
    longest_tokens = F.max(F.struct(F.size("token_ids"), "token_ids"))[
        "token_ids"
    ].alias("token_ids")
    tokens_by_id = encoded.groupBy(F.col("doc_id").alias("encoded_id")).agg(
        longest_tokens
    )
    return (
        plan.filter("batch_id IS NOT NULL")
        .join(tokens_by_id, F.col("doc_id").eqNullSafe(F.col("encoded_id")))
        .groupBy("batch_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "n_tokens", padded.alias("ids")))
            ).alias("rows")
        )
        .select(
            "batch_id",
            F.col("rows.n_tokens").alias("lengths"),
            F.col("rows.ids").alias("input_ids"),
        )
    )
