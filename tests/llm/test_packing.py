import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.packing import (
    fill_batches,
    optimal_boundaries,
    plan_batches,
    with_token_counts,
)
from tests.llm import made_up
from tests.llm.made_up import collect_column, table

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"


def padding(histogram, boundaries):
    return sum(
        count * (min(end for end in boundaries if end >= size) - size)
        for size, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, max_buckets):
    *shorter, longest = sorted(histogram)
    candidates = [
        [*ends, longest]
        for count in range(max_buckets)
        for ends in combinations(shorter, count)
    ]
    boundaries = optimal_boundaries(histogram, max_buckets)
    assert boundaries in candidates
    assert padding(histogram, boundaries) == min(
        padding(histogram, ends) for ends in candidates
    )


def test_plan_assigns_each_token_once_and_respects_token_budget(spark):
    rng = random.Random(0)
    token_counts = [
        (doc_id, 7 if doc_id % 3 else rng.randint(1, 150)) for doc_id in range(1500)
    ]
    docs_df = table(spark, token_counts, TOKEN_COUNT_SCHEMA).withColumn(
        "bucket", F.lit("clashing")
    )
    plan = sorted(
        plan_batches(docs_df, context=64, buckets=4, token_budget=200).collect()
    )
    assert plan == sorted(
        plan_batches(
            docs_df.repartition(5), context=64, buckets=4, token_budget=200
        ).collect()
    )
    assert [row[:3] for row in plan] == [
        (doc_id, start, min(64, total - start))
        for doc_id, total in token_counts
        for start in range(0, total, 64)
    ]
    histogram = Counter(row.n_tokens for row in plan)
    assert sum(row.padding for row in plan) == padding(
        histogram, optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (length,) = {row.padded_length for row in rows}
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != rows[0].bucket
        )
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) == 200 // length or (
            is_last_in_bucket and len(rows) < 200 // length
        )


def test_empty_documents_are_unbatched_and_duplicate_rows_are_packed(spark):
    plan = plan_batches(
        table(spark, [(1, None), (2, 0), (3, 5), (3, 5), (None, 5)], TOKEN_COUNT_SCHEMA)
    ).collect()
    assert sorted(
        (row.doc_id, row.n_tokens) for row in plan if row.batch_id is None
    ) == [(1, 0), (2, 0)]
    assert sorted(row.slot for row in plan if row.batch_id == 0) == [0, 1, 2]
    with pytest.raises(ValueError, match="budget"):
        plan_batches(table(spark, [], TOKEN_COUNT_SCHEMA), context=8, token_budget=4)


def test_fill_batches_returns_padded_token_ids(spark):
    encoded_df = table(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, [])],
        "doc_id long, token_ids array<int>",
    )
    plan_df = plan_batches(
        encoded_df.withColumn("n_tokens", F.size("token_ids")),
        context=4,
        buckets=2,
        token_budget=4,
    )
    batches = sorted(fill_batches(plan_df, encoded_df, pad_id=-1).collect())
    assert [sorted(zip(row.lengths, row.input_ids)) for row in batches] == [
        [(1, [5, -1]), (2, [6, 7])],
        [(4, [1, 2, 3, 4])],
    ]


def test_fills_each_slot_once_with_duplicate_and_null_ids(spark):
    encoded_df = table(
        spark,
        [(1, [1, 2]), (1, [1, 2]), (None, [3, 4])],
        "doc_id long, token_ids array<int>",
    )
    (batch,) = fill_batches(
        plan_batches(encoded_df.withColumn("n_tokens", F.lit(2))), encoded_df, pad_id=0
    ).collect()
    assert sorted(batch.input_ids) == [[1, 2], [1, 2], [3, 4]]


def test_counts_tokens_without_truncation(spark, vocabulary):
    texts = [None, "", "Hello world", " " * 257 + "a", " " * 1_500_000 + "a"]
    counts_df = with_token_counts(
        made_up.make_documents(spark, texts).withColumn("n_tokens", F.lit("old")),
        vocabulary,
    )
    assert collect_column(counts_df, "n_tokens") == [0, 0, 2, 257, 1_500_000]


def test_length_bucket_batches_packs_all_sample_tokens(
    spark, medium_data, sample_documents, vocabulary
):
    totals_df = (
        queries.length_bucket_batches(spark, medium_data)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    encoder = vocabulary.encoder()
    assert dict(totals_df.collect()) == {
        row["doc_id"]: len(encoder.encode(row["text"])) for row in sample_documents
    }
