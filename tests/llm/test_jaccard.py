import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewatch.llm import joins
from spindlewatch.llm.components import connected_components
from spindlewatch.llm.jaccard import (
    JoinSettings,
    near_duplicate_components,
    similar_pairs,
    without_near_duplicates,
)
from spindlewatch.llm.rtree import CountTree
from tests import task_sizes
from tests.llm import made_up
from tests.llm.made_up import prose, table

# Limits low enough for the test corpus to produce oversized blocks and hot shingles.
LOW_LIMIT_SETTINGS = JoinSettings(cell_load=3000, hot_holders=64)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts):
    return {
        (left_id, right_id): len(left_set & right_set) / len(left_set | right_set)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(map(shingles, texts)), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 75 * len(left_set | right_set)
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(0, len(words), 9)] = rng.choice(["x", "y"])
        return " ".join(words)

    chain_words = prose(3, 400).split()
    boundary_words = prose(4, 44).split()
    corpus = [
        *(replace_random_words(prose(1), rng.randint(0, 5)) for _ in range(150)),
        *(f"{prose(2, 60)} {prose(100 + i, rng.randint(1, 25))}" for i in range(100)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)),
        *(" ".join(boundary_words[:length]) for length in (44, 34, 26)),
        *map(prose, range(500, 530)),
        *[prose(5)] * 20,
        *[
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "two one",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ],
    ]
    corpus += [
        "w" * length + suffix
        for length in (7, 8, 63, 64, 500)
        for suffix in ("", "\0", "x", "X")
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "settings", [JoinSettings(), LOW_LIMIT_SETTINGS], ids=["roomy", "cramped"]
)
def test_components_match_brute_force(spark, texts, settings):
    labels = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    documents_df = (
        made_up.make_documents(spark, texts)
        .withColumn("n_shingles", F.lit("clashing"))
        .repartition(3)
    )
    assert sorted(near_duplicate_components(documents_df, settings).collect()) == [
        (doc_id, len(shingles(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_finds_all_similar_pairs_between_distinct_texts(spark, texts):
    pairs_df, membership_df = similar_pairs(
        made_up.make_documents(spark, texts), LOW_LIMIT_SETTINGS
    )
    representatives = [
        texts.index(text) if shingles(text) else doc_id
        for doc_id, text in enumerate(texts)
    ]
    assert made_up.collect_column(membership_df, "representative") == representatives
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts).items()
        if set(pair) <= set(representatives)
    ]
    assert sorted(pairs_df.collect()) == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (5, prose(1), "a"),
        (3, prose(1) + " more", "b"),
        (3, prose(1) + " more", "b"),
        (None, prose(2), "c"),
    ]
    documents_df = table(
        spark,
        [*rows, (7, None, "d"), (8, None, "e")],
        "doc_id long, text string, count string",
    )
    assert sorted(without_near_duplicates(documents_df).collect()) == [
        rows[1],
        (7, None, "d"),
        (8, None, "e"),
    ]


def test_anti_join_shuffles_only_candidates_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 128)
    documents_df = spark.range(20_000).selectExpr(
        "nullif(int(id), 1) AS doc_id", "id % 3 AS found_id"
    )
    findings_df = spark.range(0, 20_000, 20).selectExpr(
        "id AS found_id", "id % 40 = 0 AS spared"
    )
    result_df = joins.anti_join_findings(documents_df, findings_df, ~F.col("spared"))
    with task_sizes.recorded(spark) as stages:
        retained_ids = sorted(row.doc_id or 0 for row in result_df.collect())
    assert retained_ids == [
        0,
        0,
        *(doc_id for doc_id in range(2, 20_000) if doc_id % 40 != 20),
    ]
    assert 2000 < sum(task.shuffled for stage in stages for task in stage) < 3500


def test_count_tree_returns_exactly_the_points_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    counts = rng.poisson(rng.uniform(0.5, 6, (700, 1)), (700, 16)).astype(np.int32)
    sizes = counts.sum(axis=1) + 1
    tree = CountTree(counts, sizes)
    for probe in range(0, 700, 23):
        overlap_bounds = np.minimum(counts, counts[probe]).sum(axis=1)
        expected = np.flatnonzero(
            100 * overlap_bounds >= 60 * (sizes + sizes[probe] - overlap_bounds)
        )
        assert (
            sorted(tree.candidates(counts[probe], sizes[probe], 60))
            == expected.tolist()
        )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_disjoint_pairs(spark, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    star_edges = [(nodes[40], node) for node in nodes[40:160]]
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *star_edges,
        *zip(nodes[160::2], nodes[161::2]),
    ]
    result_df = connected_components(
        table(spark, [*edges, edges[0], (None, 1)], "left long, right long"),
        links_per_task,
    )
    expected = [
        (node, label)
        for node, label in reference_connected_components(nodes, edges).items()
        if node != label
    ]
    assert sorted(result_df.collect()) == sorted(expected)
