"""Pipeline that turns raw documents into a training batch plan.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema and drop any other columns. Empty input produces empty output at every stage.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.llm import jaccard, language, packing, quality, secrets
from spindlewatch.llm.vocabulary import Vocabulary
from spindlewatch.session import repartition_if_small
from spindlewatch.sources.storage import Folder, read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality.with_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_unclear_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    dictionaries: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Keep documents that clearly match one language in ``dictionaries``, which are fitted from ``lang`` by default.

    Null texts, empty texts and ties between languages are dropped; duplicate rows get the same result. If there are
    no dictionaries, for example when ``lang`` is all null, every document is kept and a warning is issued.
    """
    dictionaries = (
        language.fit_dictionaries(docs) if dictionaries is None else dictionaries
    )
    if dictionaries:
        docs = language.with_language(docs, dictionaries).filter("NOT lang_rejected")
    elif not docs.isEmpty():
        warnings.warn(
            "No document names its language, so none is dropped for being unclear",
            stacklevel=2,
        )
    return docs.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with a null id are dropped, and rows sharing an id count once. Null and empty texts never match as duplicates.
    """
    return jaccard.without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``.

    Overlapping secrets share a placeholder. All rows are kept, duplicates included. Null and empty texts are unchanged.
    """
    return (
        secrets.with_secrets(docs)
        .withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
        .withColumn(
            "n_chars",
            F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document's tokens to positions in length-bucketed batches.

    A null or empty text yields one row with no batch. Duplicate rows are all packed, and equal lengths share a bucket.
    """
    return packing.plan_batches(packing.with_token_counts(docs, Vocabulary.read()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the output folder as Parquet and read back."""
    folder = Folder.for_output(spark, "corpus")
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs
