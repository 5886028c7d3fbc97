"""Queries with the signature ``(spark, data_dir)`` that run the corpus operators on full tables with default settings.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.llm import (
    bpe,
    jaccard,
    language,
    lexical_search,
    licenses,
    neighbours,
    packing,
    quality,
    secrets,
    toxicity,
    whitening,
    winnowing,
)
from spindlewatch.llm.expressions import literal
from spindlewatch.llm.lattice import lattice_point, scaled_deviation
from spindlewatch.llm.splices import spliced_texts
from spindlewatch.llm.vocabulary import Vocabulary
from spindlewatch.session import checkpoint_dataframe, repartition_if_small
from spindlewatch.sources.storage import read_table

QUERY_STRIDE = 20


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into token sequences and return each sequence's bucket, batch and slot."""
    return packing.plan_batches(
        packing.with_token_counts(
            repartition_if_small(_read_texts(spark, data_dir)), Vocabulary.read()
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.with_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive usage and the matching sentences."""
    return licenses.with_licenses(_read_texts(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, whether it is kept, and its failed rules."""
    base_rules = F.lit([rule.name for rule in quality.BASE_THRESHOLDS])
    return quality.with_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = Vocabulary.read()
    # Several times faster than casting each id to a string.
    spaced_ids = F.replace(
        F.btrim(F.to_json("token_ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    return bpe.with_token_ids(
        repartition_if_small(_read_texts(spark, data_dir)), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(spaced_ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at a Jaccard threshold of 0.75."""
    return jaccard.near_duplicate_components(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four of five folds; the other is ``held_out``."""
    texts = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        texts, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.with_toxicity(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds; the other is ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    dictionaries = language.fit_dictionaries(documents.filter(~held_out))
    return language.with_language(
        documents.select("doc_id", "text"), dictionaries
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def winnowed_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, as ``position:hash`` entries, and its sensitivity to a known edit.

    The edit replaces the second half of the text with the start of the next document in descending id order.
    ``near_edited`` is the fingerprint similarity to the edited text, and ``near_next`` to the next document.
    """

    def format_fingerprint(name: str) -> Column:
        entries = f"zip_with({name}.positions, {name}.hashes, (position, hash) -> concat(position, ':', hex(hash)))"
        return F.array_join(F.expr(entries), ",")

    source_columns = {"own": "text", "edited": "spliced", "following": "next_text"}
    return (
        spliced_texts(_read_texts(spark, data_dir))
        .withColumns(
            {
                name: winnowing.fingerprint(F.col(source))
                for name, source in source_columns.items()
            }
        )
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("spliced", 256).alias("edited_sha256"),
            format_fingerprint("own").alias("fingerprint"),
            format_fingerprint("edited").alias("edited_fingerprint"),
            winnowing.fingerprint_similarity(F.col("own"), F.col("edited")).alias(
                "near_edited"
            ),
            winnowing.fingerprint_similarity(F.col("own"), F.col("following")).alias(
                "near_next"
            ),
        )
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return lexical_search.ranked_search(
        read_table(spark, data_dir, "benchmark"),
        repartition_if_small(_read_texts(spark, data_dir)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each finite vector to a lattice point and project it onto 16 whitened components.

    The components are fitted on the ``n`` distinct lattice points. ``deviation`` is n squared times a point's
    squared distance from their mean, and ``explained`` is a component's explained variance ratio.
    """
    point = F.col("embedding")
    points = read_table(spark, data_dir, "embeddings").select(
        "vec_id", lattice_point(point).alias("embedding")
    )
    distinct_points = checkpoint_dataframe(
        points.select(point).distinct().filter(whitening.is_finite(point))
    )
    model = whitening.fit_whitening(distinct_points)
    deviation = scaled_deviation(
        point, distinct_points.filter(F.size(point) == len(model.mean)), model.count
    )
    return (
        whitening.with_whitened(points, model)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(literal(model.explained.tolist(), "array<double>"), "place").alias(
                "explained"
            ),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
