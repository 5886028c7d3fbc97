"""Approximate maximum inner product search using a low-dimensional random projection index.

Adding one coordinate reduces maximum inner product search to nearest-neighbour search. Vectors are then projected to
a few Gaussian (2-stable) coordinates and indexed by a kd-tree. Each query's projected neighbours are rescored on the
original vectors, nearest first. The ratio of projected to true squared distance is chi-square distributed, so the
search can stop once any better neighbour would already have been found with the required confidence (Sun et al.,
"SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a Tiny Index", 2014).

The top-level kd-tree is built on a sample, and its cells partition the candidates into shards. Each query probes its
own cell first, then only the cells that the chi-square test cannot prune given those results. Each task builds a
local tree over a bounded partition of one cell and searches it for a bounded block of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.kdtree import KdTree
from spindlewatch.session import checkpoint_dataframe

# Upper bound on the relative rounding error of a matrix product, whose summation order is not fixed.
ROUNDING_TOLERANCE = 1e-9
NO_NEIGHBOUR = np.iinfo(np.int64).max
# Number of queries in a block that traverse the tree together.
QUERY_BATCH_SIZE = 1024
# These cap the sample, the top-level tree and all per-cell tables. Oversized cells are split into partitions.
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 64


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding each of a query's ``count`` true neighbours with probability at least ``confidence``.

    ``projections`` is the index dimension and must be even. A task holds at most about ``shard_size`` candidates and
    ``block_size`` queries, or fewer if their vector components would exceed ``task_entries``.
    """

    count: int = 20
    confidence: float = 0.95
    projections: int = 8
    seed: int = 0
    leaf_size: int = 64
    shard_size: int = 32_768
    block_size: int = 32_768
    task_entries: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            self.count < 1
            or not 0 < self.confidence < 1
            or self.projections < 2
            or self.projections % 2
        ):
            raise ValueError(
                "A search needs a positive count, a confidence below 1 and an even number of projections"
            )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` neighbours for two DataFrames of ``(vec_id, embedding)``.

    Each query gets the top ``count`` candidates found, or all if there are fewer, ranked from 1 by descending inner
    product and then ascending id. Scores are exact, summed sequentially in double precision. Candidates with the
    query's own id or a different dimension are excluded. Rows with a null id are ignored, as are vectors that are
    null, empty, all zero or contain a null or non-finite component. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    index = ProjectedIndex(candidates, settings)
    projected_df = checkpoint_dataframe(
        index.placed(_valid_vectors(queries), lifted=False)
    )
    results_df = index.search(projected_df.withColumn("floor", F.lit(-np.inf)))
    if index.tree.leaf_count > 1:
        first_pass_df = checkpoint_dataframe(_rank_top_k(results_df, settings.count))
        results_df = first_pass_df.drop("rank").unionByName(
            index.search(index.further_visits(projected_df, first_pass_df))
        )
    return _rank_top_k(results_df, settings.count)


class ProjectedIndex:
    """An index of the valid ``candidates``, each assigned to the top-level kd-tree ``cell`` of its projection."""

    def __init__(self, candidates: DataFrame, settings: SearchSettings):
        vectors_df = checkpoint_dataframe(_valid_vectors(candidates))
        self._settings = settings
        norm_sql = "sqrt(aggregate(embedding, 0d, (total, value) -> total + double(value) * value))"
        count, max_dim, self._radius = vectors_df.selectExpr(
            "count(*)", "max(size(embedding))", f"max({norm_sql})"
        ).first()
        max_rows = max(1, settings.task_entries // (max_dim or 1))
        self._shard_size = min(settings.shard_size, max_rows)
        self._block_size = min(settings.block_size, max_rows)

        num_cells = min(
            MAX_CELLS, 1 << (max(1, ceil(count / self._shard_size)) - 1).bit_length()
        )
        self.tree = KdTree(np.zeros((1, settings.projections)), 1)
        if num_cells > 1:
            is_sampled = (
                F.pmod(F.xxhash64("vec_id"), F.lit(count))
                < num_cells * SAMPLES_PER_CELL
            )
            sample_df = (
                self.placed(vectors_df.filter(is_sampled))
                .select("vec_id", "point")
                .limit(2 * num_cells * SAMPLES_PER_CELL)
            )
            points = _to_matrix(sample_df.toArrow().sort_by("vec_id")["point"])
            self.tree = KdTree(points, max(1, len(points) // num_cells))
        self._stored = self.placed(vectors_df)
        if num_cells > 1:
            self._stored = checkpoint_dataframe(self._stored)
            bound_exprs = (
                F.array(*(agg_fn(F.col("point")[i]) for i in range(points.shape[1])))
                for agg_fn in (F.min, F.max)
            )
            cell_ids, *bounds = (
                self._stored.groupBy("cell").agg(*bound_exprs).toArrow().columns
            )
            self.tree.enclose(
                cell_ids.to_numpy(), *(_to_matrix(bound) for bound in bounds)
            )

    def placed(self, vectors_df: DataFrame, lifted: bool = True) -> DataFrame:
        """Add each vector's projected ``point`` and ``cell``. ``lifted`` is True for candidates, False for queries."""
        tree = self.tree
        settings = self._settings
        max_norm = self._radius if lifted else None

        @F.arrow_udf("point array<double>, cell int")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            points = np.zeros((len(embeddings), settings.projections))
            dims = embeddings.value_lengths().to_numpy()
            for dim in np.unique(dims):
                points[dims == dim] = _project_vectors(
                    _to_matrix(embeddings.filter(dims == dim)), settings, max_norm
                )
            offsets = np.arange(
                0, points.size + 1, settings.projections, dtype=np.int32
            )
            columns = [
                pa.ListArray.from_arrays(offsets, points.ravel()),
                tree.homes(points),
            ]
            return pa.StructArray.from_arrays(columns, ["point", "cell"])

        return vectors_df.withColumn("place", assign_cells("embedding")).select(
            "vec_id", "embedding", "place.*"
        )

    def further_visits(
        self, queries_df: DataFrame, first_pass_df: DataFrame
    ) -> DataFrame:
        """Return one row per query and additional ``cell`` that may beat its ``floor``, the k-th first-pass score."""
        tree = self.tree
        settings = self._settings
        max_norm = self._radius
        chunk_size = max(
            1,
            min(
                QUERY_BATCH_SIZE,
                settings.task_entries // settings.projections // tree.leaf_count,
            ),
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                norms = np.array(
                    [
                        np.linalg.norm(np.asarray(vector.values, float))
                        for vector in chunk["embedding"]
                    ]
                )
                sq_radii = _squared_search_radius(
                    chunk["floor"].to_numpy(), max_norm * norms, settings
                )
                rows, cells = tree.leaves_within(_to_matrix(chunk["point"]), sq_radii)
                offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                yield chunk.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells)
                )

        min_scores_df = first_pass_df.filter(
            F.col("rank") == settings.count
        ).selectExpr("query_id AS vec_id", "score AS floor")
        joined_df = queries_df.join(
            min_scores_df.hint("merge"), "vec_id", "left"
        ).fillna(-np.inf, "floor")
        routed_df = joined_df.mapInArrow(
            route_queries,
            joined_df.selectExpr("*", "array(cell, NULL) AS cells").schema,
        )
        return routed_df.selectExpr(
            "vec_id", "embedding", "floor", "explode(array_remove(cells, cell)) AS cell"
        )

    def search(self, probes_df: DataFrame) -> DataFrame:
        """Return the top candidates scoring at least ``floor`` for each query and ``cell`` pair."""
        settings, max_norm = self._settings, self._radius

        def search_group(table: pa.Table) -> pa.Table:
            return _search_partition(settings, max_norm, table)

        def count_splits(df: DataFrame, split_size: int, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / split_size).alias(output_col)
            )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str, min_score: Column
        ) -> DataFrame:
            return df.join(split_counts_df, "cell").select(
                *(
                    "cell",
                    "vec_id",
                    "embedding",
                    min_score.alias("floor"),
                    F.size("embedding").alias("width"),
                ),
                F.expr(f"pmod(xxhash64(vec_id, cell), {salt_col}s) AS {salt_col}"),
                F.expr(f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}"),
            )

        part_counts_df = count_splits(self._stored, self._shard_size, "parts")
        block_counts_df = count_splits(probes_df, self._block_size, "blocks")
        split_counts_df = F.broadcast(
            checkpoint_dataframe(part_counts_df.join(block_counts_df, "cell"))
        )
        return (
            salt_and_replicate(probes_df, "block", "part", F.col("floor"))
            .unionByName(salt_and_replicate(self._stored, "part", "block", F.lit(None)))
            .groupBy("width", "cell", "part", "block")
            .applyInArrow(search_group, "query_id long, vec_id long, score double")
        )


def _rank_top_k(results_df: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _search_partition(
    settings: SearchSettings, max_norm: float, table: pa.Table
) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    min_scores = table["floor"].to_numpy()
    vectors = _to_matrix(table["embedding"])
    is_query = ~np.isnan(min_scores)
    neighbour_ids, scores = search_shard(
        ids[is_query],
        vectors[is_query],
        ids[~is_query],
        vectors[~is_query],
        settings,
        max_norm,
        min_scores[is_query],
    )
    is_valid = scores > -np.inf
    return pa.table(
        {
            "query_id": ids[is_query][is_valid.nonzero()[0]],
            "vec_id": neighbour_ids[is_valid],
            "score": scores[is_valid],
        }
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _project_vectors(
    vectors: np.ndarray, settings: SearchSettings, max_norm: float | None = None
) -> np.ndarray:
    """Map vectors onto the unit sphere and apply a Gaussian random projection.

    Candidates are divided by ``max_norm`` and augmented to unit length. Queries (no ``max_norm``) are L2-normalised.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = norms if max_norm is None else max_norm
    unit_vectors = np.hstack(
        [vectors / scales, np.sqrt(np.maximum(0, 1 - (norms / scales) ** 2))]
    )
    return unit_vectors @ np.random.default_rng(settings.seed).standard_normal(
        (unit_vectors.shape[1], settings.projections)
    )


def _squared_search_radius(
    scores: np.ndarray, scales: np.ndarray, settings: SearchSettings
) -> np.ndarray:
    """Return the projected squared radius that contains any higher-scoring candidate at the configured confidence.

    The squared distance on the unit sphere is ``2 - 2 * score / scale``.
    """
    return chi_square_quantile(settings.confidence, settings.projections) * (
        2 - 2 * scores / scales + ROUNDING_TOLERANCE
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile for an even number of degrees of freedom by bisection on the closed-form tail."""
    low, high = 0.0, 100.0 + 10.0 * dof
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail = exp(-half_mid) * sum(half_mid**k / factorial(k) for k in range(dof // 2))
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    settings: SearchSettings,
    max_norm: float | None = None,
    min_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k ids and scores, best first. Unused slots have a score of negative infinity.

    ``max_norm`` is the largest norm across all shards. Candidates below a query's ``min_scores`` entry are pruned.
    """
    top_k = _TopKCandidates(len(queries), settings.count)
    if not len(queries) or not len(vectors):
        return top_k.ids, top_k.scores

    max_norm = max_norm or np.linalg.norm(vectors, axis=1).max()
    min_scores = np.full(len(queries), -np.inf) if min_scores is None else min_scores
    scales = max_norm * np.linalg.norm(queries, axis=1)
    projected = _project_vectors(queries, settings)
    tree = KdTree(_project_vectors(vectors, settings, max_norm), settings.leaf_size)
    ids, vectors = ids[tree.order], vectors[tree.order]

    def score_leaf(leaf: slice, query_idx: np.ndarray) -> None:
        """Prefilter candidates with a matrix product, then rescore with a sequential sum so equal vectors tie."""
        thresholds = (
            np.maximum(top_k.scores[query_idx, -1], min_scores[query_idx])
            - ROUNDING_TOLERANCE * scales[query_idx]
        )
        rows, columns = np.nonzero(
            queries[query_idx] @ vectors[leaf].T >= thresholds[:, None]
        )
        not_self = query_ids[query_idx[rows]] != ids[leaf][columns]
        query_idx = query_idx[rows[not_self]]
        vector_idx = leaf.start + columns[not_self]
        top_k.offer(
            query_idx,
            ids[vector_idx],
            np.cumsum(queries[query_idx] * vectors[vector_idx], axis=1)[:, -1],
        )

    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        sq_radii = _squared_search_radius(min_scores[batch], scales[batch], settings)
        for search_round in tree.waves(projected[batch], sq_radii):
            for leaf, query_idx in search_round:
                score_leaf(leaf, start + query_idx)
            sq_radii[:] = _squared_search_radius(
                np.maximum(top_k.scores[batch, -1], min_scores[batch]),
                scales[batch],
                settings,
            )
    return top_k.ids, top_k.scores


class _TopKCandidates:
    """The running top-k candidates per query, ordered by descending score and then ascending id."""

    def __init__(self, num_queries: int, count: int):
        self.ids = np.full((num_queries, count), NO_NEIGHBOUR)
        self.scores = np.full((num_queries, count), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top k. ``query_idx`` must be sorted in ascending order."""
        if not len(query_idx):
            return
        updated_idx, group_starts, rows = np.unique(
            query_idx, return_index=True, return_inverse=True
        )
        count = self.ids.shape[1]
        columns = count + np.arange(len(query_idx)) - group_starts[rows]
        shape = (len(updated_idx), columns.max() + 1)
        all_ids = np.full(shape, NO_NEIGHBOUR)
        all_scores = np.full(shape, -np.inf)
        all_ids[:, :count], all_scores[:, :count] = (
            self.ids[updated_idx],
            self.scores[updated_idx],
        )
        all_ids[rows, columns], all_scores[rows, columns] = ids, scores
        top_idx = np.lexsort((all_ids, -all_scores))[:, :count]
        self.ids[updated_idx] = np.take_along_axis(all_ids, top_idx, axis=1)
        self.scores[updated_idx] = np.take_along_axis(all_scores, top_idx, axis=1)


def _valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors_df.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
