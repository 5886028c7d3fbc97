from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spindlewatch.llm import neighbours, queries
from spindlewatch.llm.kdtree import KdTree
from spindlewatch.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
    search_shard,
)
from tests.llm.made_up import table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_id, k):
    scores = vectors.astype(float) @ vectors[query_id].astype(float)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def assert_neighbour_recall(rows, vectors, query_ids, k):
    rows, hits = sorted(rows), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        assert row.score == pytest.approx(
            vectors[row.query_id].astype(float) @ vectors[row.vec_id], rel=1e-12
        )
        hits += row.vec_id in brute_force_neighbours(vectors, row.query_id, k)
    assert hits >= 0.95 * len(rows)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_kdtree_visits_points_within_radius_once_and_prunes_most_others():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 2))
    query_points = rng.normal(size=(20, 2))
    tree = KdTree(points, 16)
    visits = np.zeros((20, 5000), int)
    for wave in tree.waves(query_points, np.full(20, 0.05)):
        for leaf, query_indices in wave:
            visits[np.ix_(query_indices, tree.order[leaf])] += 1
    within_radius = ((query_points[:, None] - points) ** 2).sum(axis=2) <= 0.05
    assert visits.max() == 1 and visits[within_radius].all() and visits.mean() < 0.1


def test_early_stopping_confidence_controls_recall():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 5)) @ rng.normal(size=(5, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))

    def compute_recall(confidence):
        settings = SearchSettings(count=10, confidence=confidence, leaf_size=4)
        neighbour_ids, _ = search_shard(
            ids[:100], vectors[:100], ids, vectors, settings
        )
        return np.mean(
            [
                np.isin(neighbour_ids[i], brute_force_neighbours(vectors, i, 10))
                for i in range(100)
            ]
        )

    assert compute_recall(0.01) < 0.95 <= compute_recall(0.95)


def test_sharded_search_finds_top_inner_products_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = SearchSettings(count=5, leaf_size=8, shard_size=400, block_size=20)
    rows = nearest_neighbours(df.filter("vec_id < 50"), df, settings).collect()
    assert_neighbour_recall(rows, vectors, range(50), 5)


def test_probed_cell_fraction_is_small_and_decreases_as_clustered_data_grows(
    spark, monkeypatch
):
    probed_fractions = []
    original_further_visits = neighbours.ProjectedIndex.further_visits

    def spy_further_visits(index, queries_df, home_results_df):
        visits_df = original_further_visits(index, queries_df, home_results_df)
        probed_fractions.append(
            (1 + visits_df.count() / queries_df.count()) / index.tree.leaf_count
        )
        return visits_df

    monkeypatch.setattr(neighbours.ProjectedIndex, "further_visits", spy_further_visits)
    rng = np.random.default_rng(0)
    for count in (2000, 8000):
        vectors = np.repeat(
            rng.normal(size=(count // 40, 32)), 40, axis=0
        ) + rng.normal(0, 0.05, (count, 32))
        vectors = rng.permutation(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).astype(np.float32)
        df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        result_df = nearest_neighbours(
            df.filter("vec_id < 60"), df, SearchSettings(count=5, task_entries=32 * 150)
        )
        assert_neighbour_recall(result_df.collect(), vectors, range(60), 5)
    assert probed_fractions[1] < probed_fractions[0] / 2 and probed_fractions[1] < 0.1


def test_duplicate_vectors_exceeding_shard_size_are_ranked_by_id(spark):
    vectors = [
        [1.0, 2.0] if vec_id % 3 else [-1.0, 1 / (1 + vec_id)] for vec_id in range(900)
    ]
    df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id = 2"), df, SearchSettings(count=3, shard_size=100)
    )
    assert sorted(result_df.collect()) == [
        (2, 1, 1, 5.0),
        (2, 2, 4, 5.0),
        (2, 3, 5, 5.0),
    ]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
        (2, [-3.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    df = table(
        spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)], VECTOR_SCHEMA
    )
    result_df = nearest_neighbours(
        df.filter("vec_id = 0 OR vec_id >= 10"),
        df.withColumn("score", F.lit("clashing")),
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 2, -1.0),
    ]


def test_search_shard_ranks_duplicate_vectors_by_id():
    vectors = np.tile(np.random.default_rng(0).normal(size=64), (1000, 1))
    ids = np.arange(1000)
    neighbour_ids, _ = search_shard(
        ids[1:2], vectors[1:2], ids[::-1], vectors, SearchSettings(count=3)
    )
    assert neighbour_ids.tolist() == [[0, 2, 3]]


def test_recall_on_sample_data(spark, medium_data):
    embeddings = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist(), np.float32)
    result_df = queries.embedding_neighbours(spark, medium_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_neighbour_recall(
        result_df.collect(), vectors, range(0, len(vectors), 20), 20
    )
