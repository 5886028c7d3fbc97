import pytest

from spindlewatch.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm import made_up

RULE_BASED_QUERIES = (
    queries.quality_verdicts,
    queries.license_findings,
    queries.secret_spans,
)
QUERIES_WITH_SQL = (
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_search,
)
CROSS_ROW_QUERIES = (
    queries.embedding_neighbours,
    queries.length_bucket_batches,
    queries.winnowed_fingerprints,
    queries.whitened_embeddings,
)
PER_ROW_QUERIES = (
    queries.secret_spans,
    queries.license_findings,
    queries.bpe_round_trip,
    queries.toxicity_scores,
    queries.language_predictions,
)


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("corpus", ["medium_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    sql = getattr(queries_sql, query.__name__.upper())
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize("query", PER_ROW_QUERIES, ids=name_of)
def test_returns_non_null_results_for_every_edge_case_row(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in made_up.edge_case_tables()["documents"]
    )
    assert all(None not in row[1:] for row in rows)


@pytest.mark.parametrize("query", [*PER_ROW_QUERIES, *CROSS_ROW_QUERIES], ids=name_of)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", RULE_BASED_QUERIES, ids=name_of)
def test_rule_based_queries_avoid_python_udfs_and_hash_shuffles(
    spark, small_data, capsys, query
):
    query(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
