"""NumPy and Arrow helpers for tasks that process batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Intermediate arrays take roughly 20 times as much memory as the input text.
TEXT_BYTES_PER_STEP = 4 << 20
BATCH_BYTES = 2 * TEXT_BYTES_PER_STEP
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    With long texts, batches reach Spark's 64 MB default, and each task holds several copies in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = TEXT_BYTES_PER_STEP
) -> Iterator[slice]:
    """Iterate over consecutive slices of ``texts``, each covering at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace anything other than letters and combining marks with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's text index, its dictionary code, and the dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(word_lists.flatten())
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return (
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
        codes[is_word],
        words.dictionary,
    )


def hashes(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
