"""An exact Jaccard similarity self-join of documents on their sets of word shingles.

1. Exact duplicates are collapsed to one representative, the document with the smallest id.
2. Each representative is reduced to the weighted tokens that it shares with others (``shingles.py``).
3. Prefix filtering: with tokens ordered from rare to common, similar documents share a token in their prefixes. This
   assigns documents to blocks such that every similar pair shares a block. Oversized blocks are split into cells.
4. In each cell, an R-tree over the count vectors generates candidate pairs (``rtree.py``), which are then verified.

No step holds more than one bounded cell in memory, and no size limit causes a similar pair to be missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import limit_arrow_batch_size, concat_ranges
from spindlewatch.llm.components import connected_components
from spindlewatch.llm.expressions import sanitized_text
from spindlewatch.llm.joins import with_join_hint, anti_join_findings
from spindlewatch.llm.rtree import CountTree, meets_jaccard_threshold
from spindlewatch.llm.shingles import shared_tokens, shingle_count
from spindlewatch.operators.skew import salted_join
from spindlewatch.operators.totals import join_group_values
from spindlewatch.session import checkpoint_dataframe

TOKEN_GROUPS = 64
# Fixed load that each document adds to a cell on top of its tokens. This caps the number of documents per cell.
DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``min_percent``.

    The other settings only affect partitioning: ``cell_load`` is the approximate token limit on either side of a
    cell, and ``hot_holders`` is the document frequency at which a shingle's posting list is split.
    """

    width: int = 5
    min_percent: int = 75
    cell_load: int = 1 << 19
    hot_holders: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100 percent"
            )


class SimilarPairs(NamedTuple):
    """``links`` holds ``(left, right, similarity)`` for pairs of representatives, with ``left < right``.

    ``membership`` holds ``(doc_id, n_shingles, representative)``; a document has the same text as its representative.
    """

    links: DataFrame
    membership: DataFrame


def near_duplicate_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, identifying each connected component by its smallest id.

    A text shorter than the shingle width is treated as a single shingle. A null text or one without words has no
    shingles and matches nothing. Rows with a null id are ignored. Rows that share an id count as one document; if
    their texts differ, the one with the smallest SHA-256 is used. Empty input gives empty output.

    Pairs that are already connected are not verified. In an oversized block, documents are first compared within
    random cells, which connects most of a large near-duplicate cluster in linear time. After that, only pairs with a
    document outside the block's largest component remain to be compared.
    """
    membership, profiles = _prepare(documents, settings)
    members = _block_members(profiles)
    tile_counts = members.groupBy("block").agg(
        _tile_count(F.lit(True), settings).alias("tiles")
    )
    oversized_blocks = checkpoint_dataframe(tile_counts.filter("tiles > 1"))

    # Assign each document to two cells so that a block's cells overlap and their matches connect transitively.
    random_cells = F.array(
        *(
            F.pmod(F.xxhash64("doc_id", "block", F.lit(salt)), F.col("tiles"))
            for salt in (1, 2)
        )
    )
    assignments = join_group_values(
        members, oversized_blocks, ["block"], "left"
    ).select(
        "block",
        F.explode(F.array_distinct(random_cells)).alias("cell"),
        "doc_id",
        F.lit(True).alias("probes"),
        "indexed",
    )
    components = connected_components(
        _find_links(assignments, profiles, settings, spanning=True)
    )

    if not oversized_blocks.isEmpty():
        remaining_cells = _cells_outside_cores(
            join_group_values(members, oversized_blocks, ["block"]),
            components,
            settings,
        )
        extra_links = _find_links(
            remaining_cells, profiles, settings, spanning=True
        ).select("left", "right")
        components = connected_components(extra_links.union(components))

    labels = components.toDF("representative", "component")
    return salted_join(
        membership, labels, ["representative"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "representative").alias("component_id"),
    )


def without_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each of the ``near_duplicate_components``.

    Rows with a null id are dropped. Among rows that share an id, only the one whose text has the smallest SHA-256 is
    considered. Null and empty texts never count as duplicates and are all kept. Empty input gives empty output.
    """
    doc_id, row = F.col("doc_id"), F.struct("*")
    near_duplicates = near_duplicate_components(documents, settings).filter(
        "doc_id != component_id"
    )
    duplicate_ids = with_join_hint(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    unique_id_rows = documents.filter(doc_id.isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    resolved = documents.join(duplicate_ids, "doc_id", "left_semi").select(
        doc_id, _digest().alias("digest"), row.alias("row")
    )
    resolved = (
        resolved.groupBy("doc_id")
        .agg(F.min_by("row", "digest").alias("row"))
        .select("row.*")
    )
    deduplicated_by_id = (
        unique_id_rows
        if duplicate_ids.isEmpty()
        else unique_id_rows.unionByName(resolved)
    )
    return anti_join_findings(
        deduplicated_by_id, near_duplicates.selectExpr("doc_id AS found_id")
    )


def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return all similar pairs of distinct texts, handling edge cases as in ``near_duplicate_components``.

    The output is roughly quadratic in the size of a near-duplicate cluster, so prefer components where they suffice.
    """
    membership, profiles = _prepare(documents, settings)
    cells = _assign_grid_cells(
        _block_members(profiles).withColumns({"grid": F.lit(0), "probes": F.lit(True)}),
        settings,
    )
    return SimilarPairs(
        _find_links(cells, profiles, settings, spanning=False).distinct(), membership
    )


def _digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _prepare(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the profiles of representatives that could have a match."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna(subset="doc_id")
    digest = _digest()
    doc_digests = checkpoint_dataframe(
        texts.select(
            "doc_id",
            digest.alias("digest"),
            shingle_count(F.col("text"), settings.width).alias("n_shingles"),
        )
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "n_shingles")).alias("chosen"),
            F.max("digest").alias("other_digest"),
        )
        .selectExpr(
            "doc_id", "chosen.*", "chosen.digest != other_digest AS conflicting"
        )
    )
    representatives = (
        doc_digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    membership = checkpoint_dataframe(
        salted_join(
            doc_digests, representatives, ["digest"], ["doc_id"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first, doc_id) AS representative",
            "if(conflicting, digest, NULL) AS digest",
        )
    )

    is_representative = F.col("doc_id") == F.col("representative")
    duplicates = membership.filter(
        ~is_representative | F.col("digest").isNotNull()
    ).select(
        F.col("doc_id").alias("found_id"),
        F.when(is_representative, F.col("digest")).alias("spared"),
    )
    text_count, shingle_total = (
        membership.filter(is_representative)
        .agg(F.count("*"), F.sum("n_shingles"))
        .first()
    )
    representative_texts = anti_join_findings(
        texts, duplicates, F.col("spared").isNull() | (digest != F.col("spared"))
    )
    tokens = shared_tokens(
        representative_texts,
        settings.width,
        text_count,
        shingle_total or 0,
        settings.hot_holders,
    )
    return membership.drop("digest"), checkpoint_dataframe(
        _build_profiles(tokens, membership, settings.min_percent)
    )


def _build_profiles(
    tokens: DataFrame, membership: DataFrame, min_percent: int
) -> DataFrame:
    """Build each document's profile: its size, tokens, weights, blocks, and the blocks in which it is indexed.

    The overlap of two documents is bounded by the weight remaining in either one from their first common token on.
    For a threshold ``t``, that must be at least a fraction ``t`` of the larger document and ``2t / (1 + t)`` of the
    smaller, which is the one indexed. The blocking key is the token's anchor, so the many tokens of a near-duplicate
    cluster produce only a few blocks.
    """
    common_first = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("token")
    )
    remaining = F.col("remaining")
    size = F.col("n_shingles")
    in_probe_prefix = 100 * remaining >= min_percent * size
    in_index_prefix = (100 + min_percent) * remaining >= 2 * min_percent * size
    return (
        tokens.repartition("doc_id")
        .groupBy("doc_id", "token", "holders", "anchor")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(common_first))
        .join(membership.select("doc_id", "n_shingles").hint("merge"), "doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.collect_list(
                F.struct("token", F.col("weight").cast("int").alias("weight"))
            ).alias("shared"),
            F.collect_set(F.when(in_probe_prefix, F.col("anchor"))).alias("blocks"),
            F.collect_set(F.when(in_index_prefix, F.col("anchor"))).alias("indexed_in"),
        )
        .filter("size(blocks) > 0")
        .withColumns(
            {"tokens": F.col("shared.token"), "weights": F.col("shared.weight")}
        )
        .drop("shared")
    )


def _block_members(profiles: DataFrame) -> DataFrame:
    inline_expr = "inline(transform(blocks, block -> struct(block AS block, array_contains(indexed_in, block) AS indexed)))"
    return profiles.selectExpr(
        "doc_id", f"size(tokens) + {DOCUMENT_OVERHEAD} AS load", "blocks", "indexed_in"
    ).selectExpr("doc_id", "load", inline_expr)


def _tile_count(condition: Column, settings: JoinSettings) -> Column:
    """Return an aggregate for the number of tiles needed by the members matching ``condition``; null if none match."""
    return F.ceil(
        F.sum(F.when(condition, F.least("load", F.lit(settings.cell_load))))
        / settings.cell_load
    )


def _cells_outside_cores(
    members: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign cells that cover all pairs in a block except those within its core, the block's largest component."""
    labelled = checkpoint_dataframe(
        members.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).selectExpr(
            "block",
            "doc_id",
            "load",
            "indexed",
            "coalesce(component, doc_id) AS component",
        )
    )
    component_sizes = labelled.groupBy("block", "component").count()
    cores = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    # In grid 0, non-core members probe all indexed members; in grid 1, core members probe indexed non-core members.
    roles_expr = "stack(2, 0, component != core, indexed, 1, component = core, indexed AND component != core)"
    with_roles = join_group_values(labelled, cores, ["block"]).selectExpr(
        "block", "doc_id", "load", f"{roles_expr} AS (grid, probes, indexed)"
    )
    return _assign_grid_cells(with_roles, settings)


def _assign_grid_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign members to cells of bounded load so that, per block and grid, each (probe, indexed) pair shares a cell."""
    grid_shapes = members.groupBy("block", "grid").agg(
        _tile_count(F.col("probes"), settings).alias("rows"),
        _tile_count(F.col("indexed"), settings).alias("columns"),
    )
    row, column = (
        F.pmod(F.xxhash64("doc_id"), F.col(dimension))
        for dimension in ("rows", "columns")
    )

    def make_cell(row_index: Column, column_index: Column) -> Column:
        return F.struct("grid", row_index.alias("row"), column_index.alias("column"))

    row_cells = F.transform(
        F.expr("sequence(0L, columns - 1)"), lambda i: make_cell(row, i)
    )
    column_cells = F.transform(
        F.expr("sequence(0L, rows - 1)"), lambda i: make_cell(i, column)
    )
    target_cells = F.array_compact(
        F.array(
            F.when(F.col("probes"), row_cells), F.when(F.col("indexed"), column_cells)
        )
    )
    return (
        join_group_values(members, grid_shapes.dropna(), ["block", "grid"])
        .withColumn("cell", F.explode(F.array_distinct(F.flatten(target_cells))))
        .select(
            "block",
            "cell",
            "doc_id",
            (F.col("probes") & (F.col("cell.row") == row)).alias("probes"),
            (F.col("indexed") & (F.col("cell.column") == column)).alias("indexed"),
        )
    )


def _find_links(
    cells: DataFrame, profiles: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Find the similar pairs within each cell. If ``spanning``, return only a spanning forest per cell."""

    def join_cell(cell: pa.Table) -> pa.Table:
        doc_ids = cell["doc_id"].to_numpy()
        matches = list(_verified_pairs(cell, settings.min_percent, spanning))
        id_pairs = np.sort(
            doc_ids[np.array([pair for pair, _ in matches], np.int64).reshape(-1, 2)]
        )
        similarities = pa.array([similarity for _, similarity in matches], pa.float64())
        return pa.table(
            {
                "left": id_pairs[:, 0],
                "right": id_pairs[:, 1],
                "similarity": similarities,
            }
        )

    return (
        cells.join(
            profiles.select("doc_id", "n_shingles", "tokens", "weights"), "doc_id"
        )
        .groupBy("block", "cell")
        .applyInArrow(join_cell, "left long, right long, similarity double")
    )


def _verified_pairs(
    cell: pa.Table, min_percent: int, spanning: bool
) -> Iterator[tuple[tuple[int, int], float]]:
    """Yield the row indices and similarity of the (probe, indexed) pairs that meet the threshold."""
    indexed = np.flatnonzero(cell["indexed"].to_numpy())
    if len(cell) < 2 or not len(indexed):
        return
    sizes = cell["n_shingles"].to_numpy()
    token_lists = cell["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    lengths = token_lists.value_lengths().to_numpy()
    weights = cell["weights"].combine_chunks().flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros((len(cell), TOKEN_GROUPS), np.int32)
    np.add.at(
        counts,
        (np.repeat(np.arange(len(cell)), lengths), tokens % TOKEN_GROUPS),
        weights,
    )
    tree = CountTree(counts[indexed], sizes[indexed])

    unique_tokens, codes = np.unique(tokens, return_inverse=True)
    probe_weights = np.zeros(len(unique_tokens), np.int64)
    components = np.arange(len(cell))
    for probe in np.flatnonzero(cell["probes"].to_numpy()):
        candidates = indexed[tree.candidates(counts[probe], sizes[probe], min_percent)]
        candidates = candidates[components[candidates] != components[probe]]
        if not len(candidates):
            continue
        probe_slice = slice(starts[probe], starts[probe] + lengths[probe])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        shared_weights = probe_weights[
            codes[concat_ranges(starts[candidates], lengths[candidates])]
        ]
        probe_weights[codes[probe_slice]] = 0
        overlaps = np.add.reduceat(
            shared_weights, np.cumsum(lengths[candidates]) - lengths[candidates]
        )
        matches = np.flatnonzero(
            meets_jaccard_threshold(
                overlaps, sizes[probe] + sizes[candidates], min_percent
            )
        )
        if spanning:
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            matches = matches[first_indices]
        for candidate, overlap in zip(candidates[matches], overlaps[matches]):
            yield (probe, candidate), overlap / (
                sizes[probe] + sizes[candidate] - overlap
            )
