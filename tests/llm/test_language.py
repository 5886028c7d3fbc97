import pytest
import regex
from pyspark.sql import functions as F

from spindlewatch.llm import language, queries
from spindlewatch.llm.examples import sample_examples
from spindlewatch.llm.language import fit_dictionaries, with_language
from tests.llm import made_up
from tests.llm.made_up import prose, table

SYLLABLES = {"xa": "ka lo mi ren tus ve", "xb": "zu ich ög fü sch ach"}


def make_text(lang, seed, n_words=80):
    return prose(seed, n_words, SYLLABLES[lang])


def predict_languages(spark, texts, dictionaries, **options):
    result_df = with_language(
        made_up.make_documents(spark, texts).withColumn("lang_pred", F.lit(1)),
        dictionaries,
        **options,
    )
    return [(row.lang_pred, row.lang_rejected) for row in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(make_text(lang, seed), lang) for lang in SYLLABLES for seed in range(20)]
    return fit_dictionaries(
        table(
            spark,
            [*rows, (None, "xc"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(
    spark, dictionaries
):
    cases = {
        make_text("xa", 100): ("xa", False),
        make_text("xb", 100).upper().replace(" ", "!! "): ("xb", False),
        make_text("xb", 101, 4): ("xb", False),
        "Zuichög": ("xb", False),
        make_text("xa", 102, 2000) + " " + make_text("xb", 102, 30_000): ("xb", False),
        **dict.fromkeys([None, "", "12 + 3 😀"], ("und", True)),
    }
    assert list(dictionaries) == ["xa", "xb"]
    assert predict_languages(spark, cases, dictionaries) == list(cases.values())


def test_predictions_and_margins_match_per_text_compression(spark, dictionaries):
    def reference_predict(text):
        normalized = regex.sub(
            r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " ", text.lower()
        ).encode()
        chunks = [
            b" " + chunk + language.PADDING
            for chunk in regex.findall(b"(?s).{1,2048}", normalized)
        ]
        (best_size, lang), (second_size, _) = sorted(
            (
                sum(
                    len(language._compressor(dictionary).compress(chunk))
                    for chunk in chunks
                ),
                lang,
            )
            for lang, dictionary in dictionaries.items()
        )
        return lang, 1 - best_size / second_size, 1 - best_size / second_size < 0.02

    texts = [
        f"{make_text('xa', seed, 13 * seed)}; 42 {make_text('xb', seed, 300).title()}!"
        for seed in range(60)
    ]
    result_df = with_language(made_up.make_documents(spark, texts), dictionaries)
    assert [row[2:] for row in sorted(result_df.collect())] == list(
        map(reference_predict, texts)
    )


def test_low_margin_predictions_are_rejected_but_keep_a_known_language(
    spark, dictionaries
):
    texts = [
        f"{make_text('xa', 100)} {make_text('xb', 100)}",
        "совсем другие буквы " * 3,
    ]
    predictions = predict_languages(spark, texts, dictionaries, min_margin=0.1)
    assert all(lang in SYLLABLES and rejected for lang, rejected in predictions)


def test_handles_ties_and_fewer_than_two_dictionaries(spark, dictionaries):
    texts = [make_text("xa", 100)]
    xa_dictionary = dictionaries["xa"]
    assert predict_languages(
        spark, texts, {"z": xa_dictionary, "y": xa_dictionary}
    ) == [("y", True)]
    assert predict_languages(spark, texts, {"xa": xa_dictionary}) == [("xa", False)]
    assert predict_languages(spark, texts, {}) == [("und", True)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [("common", f"text {i}") for i in range(2000)] + [("rare", "only one")] * 500
    labelled_df = table(spark, rows, "label string, text string")
    sample = sample_examples(labelled_df, max_examples=40, max_bytes=10_000)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 20 + ["rare"]
    assert sample.equals(
        sample_examples(labelled_df.repartition(7), max_examples=40, max_bytes=10_000)
    )
    assert len(sample_examples(labelled_df, max_examples=40, max_bytes=2)) == 2


def test_held_out_accuracy_on_sample_data(spark, medium_data, sample_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.language_predictions(spark, medium_data).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
