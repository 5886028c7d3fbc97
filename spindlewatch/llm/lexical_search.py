"""Exact ranked search using a term-partitioned pipeline (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Each term is assigned to one pipeline stage, its ``owner``. Queries (items) pass through the stages in batches
(bundles), each query with a sparse accumulator of partial document scores. Each stage cogroups the bundles with the
postings for its terms and adds their integer score contributions. The last stage selects the top documents.

Rare terms are assigned to early stages and the most frequent to the last, which keeps accumulators small during
shuffles. Each index shard has its own pipeline, so group size is bounded by the bundle and shard sizes.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import sanitized_text
from spindlewatch.llm.postings import SHARD_DOCUMENTS, inverted_index, extract_terms
from spindlewatch.operators.skew import salted_join
from spindlewatch.session import checkpoint_dataframe, task_count
from spindlewatch.sources.storage import Folder, create_local_dataframe

# Each stage's terms are about e**2 times rarer than those of the next stage.
WEIGHT_PER_TERM_GROUP = 2000
DOCUMENTS_PER_TASK = (1000, 8192)
ROW_OVERHEAD_BYTES = 48

_PARTIAL_SCORES_SCHEMA = (
    "shard long, bundle int, item_id long, slots array<int>, scores array<long>"
)
_TOP_DOCUMENTS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    """``k1_tenths`` and ``b_percent`` are the BM25 parameters. The fields after them only affect performance.

    If the query terms fit in ``max_broadcast_bytes``, they are broadcast and only those terms are indexed.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    owners: int = 4
    bundle_items: int = 256
    shard_documents: int = SHARD_DOCUMENTS
    max_broadcast_bytes: int = 8 << 20


DEFAULT_SEARCH_SETTINGS = SearchSettings()


def ranked_search(
    items: DataFrame,
    documents: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top`` positive-scoring documents per ``(item_id, text)`` as ``item_id, rank, doc_id, score``.

    Scores use integer BM25. Let N be the number of documents with at least one term and L their total term count. A
    term with document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has
    length norm ``m = 100 - b + (b n N) div L`` and scores ``w ((10**9 tf) div (1000 tf + k1 m))`` for each distinct
    query term, where tf is the term's frequency in the document.

    Ties are broken by ascending ``doc_id``. Null and empty texts have no terms, and rows with a null id are ignored.
    Rows with the same ``item_id`` form one query, but each row of ``documents`` is a separate document. Other
    columns are ignored, and the result is empty if either input is empty. If ``index`` is given, it must be a stored
    ``inverted_index`` of the documents, and ``documents`` is not read.
    """
    spark = items.sparkSession
    exploded_df = items.select(
        F.col("item_id").cast("long"),
        F.explode(extract_terms(sanitized_text())).alias("term"),
    )
    terms_df = checkpoint_dataframe(exploded_df.dropna().distinct())
    num_items, size_bytes = terms_df.selectExpr(
        "count(DISTINCT item_id)",
        f"coalesce(sum(octet_length(term) + {ROW_OVERHEAD_BYTES}), 0)",
    ).first()
    use_broadcast = size_bytes <= settings.max_broadcast_bytes
    num_bundles = max(1, math.ceil(num_items / settings.bundle_items))
    if index is None:
        term_filter = (
            pc.unique(terms_df.select("term").toArrow()["term"])
            if use_broadcast
            else None
        )
        index = Folder.fresh(spark, "search").write(
            "index", inverted_index(documents, term_filter, settings.shard_documents)
        )

    shard_docs_df = index.filter("term IS NULL")
    num_slots, num_docs, total_terms = shard_docs_df.selectExpr(
        *(
            f"coalesce(sum({expr}), 0)"
            for expr in ("size(counts)", "holders", _array_sum_sql("counts"))
        )
    ).first()
    routed_df = _join_postings_to_routes(
        index,
        _build_term_routes(terms_df, index, num_docs, num_bundles, settings),
        use_broadcast,
    )
    b_percent = settings.b_percent
    norm_sql = f"100 - {b_percent} + (cast({b_percent}L * n AS decimal(18)) * {num_docs}) div {total_terms or 1}"
    doc_norms_df = shard_docs_df.selectExpr(
        "shard",
        f"explode(sequence(0, {num_bundles - 1})) AS bundle",
        "doc_ids",
        f"transform(counts, n -> {norm_sql}) AS norms",
    )
    num_partitions = task_count(spark, num_slots * num_bundles, *DOCUMENTS_PER_TASK)

    def group_by_shard_bundle(df: DataFrame):
        return df.repartition(num_partitions, "shard", "bundle").groupBy(
            "shard", "bundle"
        )

    scores_df = create_local_dataframe(spark, [], _PARTIAL_SCORES_SCHEMA)
    for stage in range(settings.owners):
        postings_df = routed_df.filter(F.col("owner") == stage).select(
            "shard", "bundle", "item_ids", "weight", "slots", "counts"
        )
        stage_fn, schema = (
            (_emit_partial_scores, _PARTIAL_SCORES_SCHEMA)
            if stage < settings.owners - 1
            else (_select_top_documents, _TOP_DOCUMENTS_SCHEMA)
        )
        cogrouped = group_by_shard_bundle(scores_df).cogroup(
            group_by_shard_bundle(
                postings_df.unionByName(doc_norms_df, allowMissingColumns=True)
            )
        )
        scores_df = cogrouped.applyInArrow(partial(stage_fn, settings), schema)

    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return scores_df.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= settings.top
    )


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0L, (total, amount) -> total + amount)"


def _build_term_routes(
    terms_df: DataFrame,
    index: DataFrame,
    num_docs: int,
    num_bundles: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return one row per query term and bundle, with its ``item_ids``, IDF ``weight`` and ``owner`` stage."""
    weight = F.floor(
        1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * F.sum("holders") + 1))
    )
    weights_df = index.groupBy("term").agg(weight.alias("weight")).filter("weight > 0")
    return checkpoint_dataframe(
        terms_df.groupBy(
            "term", F.expr(f"int(pmod(xxhash64(item_id), {num_bundles})) AS bundle")
        )
        .agg(F.collect_list("item_id").alias("item_ids"))
        .join(weights_df.hint("merge"), "term")
        .withColumn(
            "owner",
            F.expr(
                f"greatest(0, {settings.owners - 1} - weight div {WEIGHT_PER_TERM_GROUP})"
            ),
        )
    )


def _join_postings_to_routes(
    index: DataFrame, routes_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    postings_df = index.select("term", "shard", "slots", "counts").dropna(subset="term")
    return (
        postings_df.join(F.broadcast(routes_df), "term")
        if use_broadcast
        else salted_join(postings_df, routes_df, ["term"], ["shard"])
    )


def _accumulate_scores(
    settings: SearchSettings, carried: pa.Table, owned: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Add the contributions of this stage's postings (``owned``) to the partial scores so far (``carried``).

    Return the bundle's item ids and a dense score matrix with one column per document slot in the shard.
    """
    norms = _flatten_list_column(owned, "norms")
    term_item_ids = _flatten_list_column(owned, "item_ids")
    item_ids = np.union1d(carried["item_id"].to_numpy(), term_item_ids)
    score_matrix = np.zeros((len(item_ids), len(norms)), np.int64)
    rows = np.repeat(
        np.searchsorted(item_ids, carried["item_id"].to_numpy()),
        _list_lengths(carried, "slots"),
    )
    score_matrix[rows, _flatten_list_column(carried, "slots")] = _flatten_list_column(
        carried, "scores"
    )

    slots = _flatten_list_column(owned, "slots")
    term_freqs = _flatten_list_column(owned, "counts")
    lengths = _list_lengths(owned, "slots")
    weights = np.repeat(owned["weight"].fill_null(0).to_numpy(), lengths)
    term_scores = weights * (
        10**9 * term_freqs // (1000 * term_freqs + settings.k1_tenths * norms[slots])
    )
    term_idx = np.repeat(np.arange(len(owned)), _list_lengths(owned, "item_ids"))
    ends = np.cumsum(lengths)
    for row, start, end in np.stack(
        [
            np.searchsorted(item_ids, term_item_ids),
            (ends - lengths)[term_idx],
            ends[term_idx],
        ],
        1,
    ).tolist():
        score_matrix[row][slots[start:end]] += term_scores[start:end]
    return item_ids, score_matrix


def _emit_partial_scores(
    settings: SearchSettings, carried: pa.Table, owned: pa.Table
) -> pa.Table:
    item_ids, score_matrix = _accumulate_scores(settings, carried, owned)
    rows, slots = np.nonzero(score_matrix)
    offsets = np.searchsorted(rows, np.arange(len(item_ids) + 1)).astype(np.int32)
    return pa.table(
        {
            **{
                key: pa.repeat(owned[key][0], len(item_ids))
                for key in ("shard", "bundle")
            },
            "item_id": item_ids,
            "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
            "scores": pa.ListArray.from_arrays(offsets, score_matrix[rows, slots]),
        }
    )


def _select_top_documents(
    settings: SearchSettings, carried: pa.Table, owned: pa.Table
) -> pa.Table:
    """Run the final stage, returning only each item's top documents in the shard."""
    item_ids, score_matrix = _accumulate_scores(settings, carried, owned)
    top_k = min(settings.top, score_matrix.shape[1])
    rows, slots = np.nonzero(
        score_matrix
        >= np.maximum(1, np.partition(score_matrix, -top_k, axis=1)[:, [-top_k]])
    )
    doc_ids = _flatten_list_column(owned, "doc_ids")[slots]
    scores = score_matrix[rows, slots]
    top_idx = np.lexsort((doc_ids, -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < top_k
    ]
    return pa.table(
        {
            "item_id": item_ids[rows[top_idx]],
            "doc_id": doc_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().astype(np.int64, copy=False)


def _list_lengths(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_value_length(table[name]).fill_null(0).to_numpy().astype(np.int64)
