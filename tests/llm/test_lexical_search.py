import math
import re
from collections import Counter
from dataclasses import replace

import pytest

from spindlewatch.llm import postings
from spindlewatch.llm.lexical_search import DEFAULT_SEARCH_SETTINGS, ranked_search
from tests.llm.made_up import prose, table

DOCUMENTS = [
    *(
        (3 * seed - 40, prose(seed, 5 + seed % 60, "ka lo mi ren tus"))
        for seed in range(150)
    ),
    *((1000 - i, "Equal copies tie") for i in range(70)),
    (2000, None),
    (2001, "?! \n"),
    (2002, "ÉCOLE école_Straße 😀 x\0y R2D2"),
    (2003, prose(1, 30_000) + " needle"),
    (2004, "needle"),
    (2004, "needle"),
    (None, "needle"),
]
ITEMS = [
    *((seed, prose(seed + 500, 12, "ka lo mi ren tus")) for seed in range(20)),
    (30, "COPIES copies"),
    (31, "École y"),
    (31, "r2d2"),
    (32, "needle"),
    (33, None),
    (34, "unheard"),
    (None, "needle"),
]


def reference_bm25_search(items, documents, top_k=10, k1=8, b=90):
    def tokenize(text):
        return re.findall(
            postings.TERM, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )

    doc_term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score_document(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * n_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & set(term_freqs)
        )

    results = []
    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        top_hits = sorted(
            (-score_document(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_hits, 1)
            if neg_score
        ]
    return sorted(results)


@pytest.fixture
def tables(spark):
    colliding_cols = "'x' AS term", "1 AS score", "2 AS shard", "3 AS rank"
    items_df = table(spark, ITEMS, "item_id long, text string")
    documents_df = table(spark, DOCUMENTS, "doc_id long, text string")
    return items_df.selectExpr(
        "*", "0 AS doc_id", *colliding_cols
    ), documents_df.selectExpr("*", "0 AS item_id", *colliding_cols)


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"owners": 1},
        {
            "owners": 3,
            "bundle_items": 5,
            "shard_documents": 16,
            "max_broadcast_bytes": 0,
        },
    ],
    ids=["standard", "one owner", "small groups without broadcasts"],
)
def test_ranking_matches_reference_regardless_of_partitioning(
    tables, monkeypatch, changes
):
    monkeypatch.setattr(postings, "TEXT_BYTES_PER_STEP", 3000)
    monkeypatch.setattr(postings, "SHARD_POSTINGS", 1000)
    result_df = ranked_search(*tables, replace(DEFAULT_SEARCH_SETTINGS, **changes))
    assert sorted(result_df.collect()) == reference_bm25_search(ITEMS, DOCUMENTS)


def test_stored_index_supports_different_bm25_parameters_without_documents(
    tables, folder
):
    items_df, documents_df = tables
    index_df = folder.write(
        "index",
        postings.inverted_index(documents_df.repartition(3), shard_documents=50),
    )
    assert index_df.selectExpr("max(size(counts))").first()[0] == 50
    settings = replace(DEFAULT_SEARCH_SETTINGS, top=80, k1_tenths=12, b_percent=75)
    result_df = ranked_search(items_df, documents_df.limit(0), settings, index_df)
    assert sorted(result_df.collect()) == reference_bm25_search(
        ITEMS, DOCUMENTS, 80, 12, 75
    )


def test_plan_has_one_cogroup_per_owner_and_does_not_shuffle_text(tables, capsys):
    ranked_search(*tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("FlatMapCoGroupsInArrow") == DEFAULT_SEARCH_SETTINGS.owners
    assert not re.search("text#|NestedLoop|Cartesian", plan)


def test_returns_no_results_without_items_or_document_terms(tables):
    items_df, documents_df = tables
    assert ranked_search(items_df.limit(0), documents_df).collect() == []
    assert (
        ranked_search(items_df, documents_df.filter("doc_id IN (2000, 2001)")).collect()
        == []
    )
