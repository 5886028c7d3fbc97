"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed with every
dictionary and assigned the language with the smallest output. The prediction is rejected if its margin over the
second-best language is too small.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    limit_arrow_batch_size,
    letters_only,
    iter_text_slices,
)
from spindlewatch.llm.examples import sample_examples
from spindlewatch.llm.expressions import sanitized_text, with_fields

UNDETERMINED = "und"
# Compress in chunks; otherwise a long text would mostly match its own earlier content instead of the dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 6
MIN_MATCH = 4
# Very short texts would be stored uncompressed, at the same size for every dictionary. Padding forces compression.
PADDING = b" " * 32


def fit_dictionaries(
    documents: DataFrame,
    dictionary_bytes: int = 1 << 16,
    max_examples: int = 8000,
    max_bytes: int = 32 << 20,
) -> dict[str, bytes]:
    """Fit one dictionary of at most ``dictionary_bytes`` per ``lang`` value from the ``text`` column.

    The training sample is capped at ``max_examples`` distinct texts and about ``max_bytes``, split evenly across
    languages. Rows with a null text or language are ignored; the result is empty if no rows remain.
    """
    labelled_df = documents.select(
        F.col("lang").alias("label"), F.make_valid_utf8("text").alias("text")
    )
    sample = sample_examples(labelled_df, max_examples, max_bytes)
    doc_freqs = defaultdict(Counter)
    for language, text in zip(
        sample["label"].to_pylist(), letters_only(sample["text"])
    ):
        doc_freqs[language].update(set(text.as_py().encode().split()))
    # Put the most frequent words last, where back-references to them are shortest.
    return {
        language: b" ".join(sorted(counts, key=lambda word: (counts[word], word)))[
            -dictionary_bytes:
        ]
        for language, counts in sorted(doc_freqs.items())
    }


def with_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected`` columns, based on the letters of the full ``text``.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best, or over an
    empty dictionary if there is only one. Rows below ``min_margin`` are flagged as rejected but keep their
    prediction. Ties are broken by language sort order. If the text is null or has no letters, or there are no
    dictionaries, the row is labelled ``und`` with margin 0 and rejected. Rows are classified independently,
    existing columns with the same names are overwritten, and empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("lang_pred string, lang_margin double, lang_rejected boolean")
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = [
                pred
                for span in iter_text_slices(texts)
                for pred in classifier.classify(texts[span])
            ]
            languages = pa.array(
                [UNDETERMINED if lang is None else lang for lang, _ in predictions],
                pa.string(),
            )
            margins = pa.array([margin for _, margin in predictions], pa.float64())
            rejected = pa.array(
                [lang is None or margin < min_margin for lang, margin in predictions],
                pa.bool_(),
            )
            yield pa.StructArray.from_arrays(
                [languages, margins, rejected],
                ["lang_pred", "lang_margin", "lang_rejected"],
            )

    return with_fields(documents, identify_language(sanitized_text()))


class _Classifier:
    """Per-task language classifier with one compressor per dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        contents = [*dictionaries.values(), *[b""] * (len(dictionaries) == 1)]
        self._compressors = list(map(_compressor, contents))

    def classify(self, texts: pa.Array) -> Iterator[tuple[str | None, float]]:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        for letters, has_letter in zip(
            letters_only(texts).cast(pa.large_binary()).to_pylist(), letter_mask
        ):
            yield self._best(letters) if has_letter and self._languages else (None, 0.0)

    def _best(self, letters: bytes) -> tuple[str, float]:
        chunks = [
            b" " + letters[i : i + CHUNK_BYTES] + PADDING
            for i in range(0, len(letters), CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_idx = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return self._languages[best_idx], max(0.0, 1 - best_size / min(sizes))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
