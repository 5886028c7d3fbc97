"""Helpers for joining narrow tables of findings to wide document tables without shuffling the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import unique_column_name
from spindlewatch.session import checkpoint_dataframe

MAX_BROADCAST_ROWS = 1_000_000
# Bloom filter size in 64-bit words. The false positive rate is about 10% with 10 million ids.
FILTER_WORDS = 1 << 20
FILTER_BITS_PER_ID = 3


def with_join_hint(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count fixed-width rows, then hint a broadcast join if they are few, else a sort-merge join."""
    checkpointed = checkpoint_dataframe(df)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= max_broadcast_rows
        else checkpointed.hint("merge")
    )


def anti_join_findings(
    documents: DataFrame, findings: DataFrame, extra_condition: Column | None = None
) -> DataFrame:
    """Drop documents whose ``doc_id`` matches a finding's ``found_id`` and that satisfy ``extra_condition``, if given.

    A small findings table is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead, and only
    the documents that pass it are shuffled for the exact join.
    """
    checkpointed = checkpoint_dataframe(findings)
    join_condition = F.col("doc_id") == F.col("finding.found_id")
    join_condition = (
        join_condition if extra_condition is None else join_condition & extra_condition
    )
    if checkpointed.count() <= MAX_BROADCAST_ROWS:
        return documents.join(
            F.broadcast(checkpointed.alias("finding")), join_condition, "left_anti"
        )

    (word_index, mask), temp_col = _bloom_filter_bits("found_id"), unique_column_name(
        documents
    )
    words = (
        checkpointed.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .select(F.struct("*").alias(temp_col))
    )
    (word_index, mask), entry = _bloom_filter_bits("doc_id"), F.col(temp_col)
    bloom = F.broadcast(checkpoint_dataframe(words))
    might_contain = (word_index == entry["word"]) & (
        entry["bits"].bitwiseAND(mask) == mask
    )
    candidates = documents.join(bloom, might_contain, "left_semi")
    unmatched_candidates = candidates.join(
        checkpointed.alias("finding").hint("merge"), join_condition, "left_anti"
    )
    return documents.join(bloom, might_contain, "left_anti").union(unmatched_candidates)


def _bloom_filter_bits(key: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for the id in column ``key``."""
    hash_expr = f"xxhash64(bigint({key}))"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {40 + 6 * i}) & 63))"
        for i in range(FILTER_BITS_PER_ID)
    )
    return F.expr(f"pmod({hash_expr}, {FILTER_WORDS})"), F.expr(" | ".join(bit_exprs))
