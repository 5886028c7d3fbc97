import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spindlewatch.llm.language import fit_dictionaries
from spindlewatch.llm.secrets import PLACEHOLDER
from spindlewatch.sources.storage import Folder, read_table
from tests.llm import made_up
from tests.llm.made_up import prose


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output rows for the edge-case corpus plus a document in an unrecognized script."""
    tables = made_up.edge_case_tables()
    tables["documents"].append(
        (20, prose(20, 40, "ко ло ми рен тус ве").replace("the", "и"), None, None, None)
    )
    data_dir = made_up.write_corpus(tables, tmp_path_factory.mktemp("pipeline"))
    docs_df = read_table(spark, data_dir, "documents").selectExpr(
        "*", "0 AS kept", "0 AS extra"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = Folder(spark, data_dir).write(name, stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def test_each_filter_stage_keeps_expected_documents(stages):
    assert ids(stages["quality_rules"]) == [-14, 1, 1, 2, 20, 3, 2**62, 7, 8, 8, None]
    assert ids(stages["language_id"]) == [-14, 1, 1, 2, 3, 2**62, 7, 8, 8, None]
    assert (
        ids(stages["near_duplicates"])
        == ids(stages["secret_scan"])
        == [-14, 1, 2**62, 7, 8]
    )
    assert all(
        tuple(stages[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for name in list(stages)[:-1]
    )


def test_redacts_only_documents_with_secrets(stages):
    (changed,) = set(stages["secret_scan"]) - set(stages["near_duplicates"])
    assert (
        changed.doc_id == -14
        and changed.text.endswith(f" {PLACEHOLDER}")
        and changed.n_chars == len(changed.text)
    )


def test_packs_all_tokens_after_redaction(stages, vocabulary):
    encoder = vocabulary.encoder()
    expected = sum(len(encoder.encode(row.text)) for row in stages["secret_scan"])
    assert sum(row.n_tokens for row in stages["packing"]) == expected


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_language_filter_skips_unlabelled_corpus_unless_given_dictionaries(
    spark, odd_corpus
):
    docs_df = read_table(spark, odd_corpus, "documents")
    unlabelled_df = docs_df.withColumn("lang", F.lit(None).cast("string"))
    with pytest.warns(UserWarning, match="names its language"):
        assert (
            corpus_pipeline.drop_unclear_language(
                spark, unlabelled_df, odd_corpus
            ).count()
            == docs_df.count()
        )
    result_df = corpus_pipeline.drop_unclear_language(
        spark, unlabelled_df, odd_corpus, fit_dictionaries(docs_df)
    )
    assert ids(result_df.collect()) == ids(
        corpus_pipeline.drop_unclear_language(spark, docs_df, odd_corpus).collect()
    )
