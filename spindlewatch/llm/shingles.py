"""Word shingling and detection of shingles shared between documents.

A shingle is represented by a 64-bit hash. Words are split on ASCII whitespace, and only A-Z are lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    concat_ranges,
    run_starts,
    iter_text_slices,
    utf8_bytes,
)
from spindlewatch.session import task_count

MIN_POSTINGS_PER_BUCKET = 100_000
MAX_POSTINGS_PER_BUCKET = 2_000_000
# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 100_000
# Expected sample count for a shingle at the hot threshold. A quarter of this count is enough to flag it as hot.
HOT_SAMPLE_HITS = 32
# Caps the size of the broadcast hot shingle table, at 24 bytes per row.
MAX_HOT_SHINGLES = 500_000
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Words up to this length use a vectorised hash, eight bytes at a time. Longer words are hashed individually.
SHORT_WORD_BYTES = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle) pairs as two arrays, sorted by text index and then shingle.

    A text with fewer than ``width`` words produces a single shingle of all its words. A text with no words
    produces none.
    """
    word_hashes, word_counts = _word_hashes(pc.ascii_lower(texts))
    lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = np.cumsum(lengths) - lengths
    padded = np.zeros(lengths.sum() + width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes

    windows = np.zeros(lengths.sum(), np.uint64)
    for offset in range(width):
        windows *= GOLDEN_RATIO
        windows += padded[offset : offset + len(windows)]
    window_counts = np.maximum(lengths - width + 1, 0)
    for start, count in zip(starts.tolist(), window_counts.tolist()):
        windows[start : start + count].sort()
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    shingles = windows[concat_ranges(starts, window_counts)]
    distinct_indices = run_starts(text_indices, shingles)
    return text_indices[distinct_indices], shingles[distinct_indices]


def shingle_count(text: Column, width: int) -> Column:
    """Count the distinct shingles in ``text``, which must not be null."""

    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        counts = np.empty(len(texts), np.int64)
        for chunk in iter_text_slices(texts):
            counts[chunk] = np.bincount(
                shingle_sets(texts[chunk], width)[0], minlength=chunk.stop - chunk.start
            )
        return pa.array(counts)

    return count_shingles(text)


def shared_tokens(
    texts: DataFrame,
    width: int,
    text_count: int,
    total_shingles: int,
    hot_threshold: int,
) -> DataFrame:
    """Return the shingles that each ``(doc_id, text)`` row shares with other documents, as weighted tokens.

    Shingles that occur in exactly the same documents are grouped into one token. Output rows are
    ``(doc_id, token, holders, anchor, weight)``, where ``holders`` is the token's document frequency, ``anchor`` is
    its lowest document id and ``weight`` is its shingle count. A token's weight may be split across several rows.
    The overlap of two documents is the total weight of their common tokens. Shingles that occur in only one
    document are dropped.

    Postings are packed into buckets of bounded size and shuffled once. A shingle in roughly ``hot_threshold`` or
    more documents would skew its bucket, so these hot shingles are detected first by sampling. Each becomes its own
    token, with ``holders`` and ``anchor`` estimated from the sample, and its postings are salted by document id.
    This does not affect the overlaps.
    """
    spark = texts.sparkSession
    buckets = task_count(
        spark, total_shingles, MIN_POSTINGS_PER_BUCKET, MAX_POSTINGS_PER_BUCKET
    )
    texts_to_sample = texts.filter(F.lit(text_count >= hot_threshold))
    hot = spark.sparkContext.broadcast(
        _hot_shingles(texts_to_sample, width, hot_threshold)
    )

    def build_tokens(postings: pa.Table) -> pa.Table:
        return _postings_to_tokens(postings, hot.value)

    pack_postings = partial(_pack_postings, width=width, buckets=buckets, hot=hot)
    return (
        texts.mapInArrow(pack_postings, "bucket int, shingles binary, doc_ids binary")
        .repartitionById(min(buckets, MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            build_tokens,
            "doc_id long, token long, holders long, anchor long, weight long",
        )
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    lengths = ends - starts

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    hashes = lengths.view(np.uint64) * GOLDEN_RATIO
    for offset in range(0, min(SHORT_WORD_BYTES, lengths.max(initial=0)), 8):
        remaining = np.flatnonzero(lengths > offset) if offset else slice(None)
        blocks = uint64_view[starts[remaining] + offset] & masks.take(
            lengths[remaining] - offset, mode="clip"
        )
        hashes[remaining] = _splitmix64(hashes[remaining] ^ blocks)
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection that mixes every input bit into all 64 output bits."""
    values = values + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def _postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shingles and document ids. Rows are deduplicated by ``doc_id`` within each batch."""
    for batch in batches:
        doc_ids, first_indices = np.unique(
            batch["doc_id"].to_numpy(), return_index=True
        )
        texts = batch["text"].take(first_indices)
        for chunk in iter_text_slices(texts):
            text_indices, shingles = shingle_sets(texts[chunk], width)
            yield shingles.view(np.int64), doc_ids[chunk][text_indices]


def _hot_shingles(texts: DataFrame, width: int, hot_threshold: int) -> pa.Table:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), ["token", "doc_id"])
            for columns in _postings(batches, width)
        )

    stride = max(1, hot_threshold // HOT_SAMPLE_HITS)
    return (
        texts.filter(F.xxhash64("doc_id") % stride == 0)
        .mapInArrow(explode_shingles, "token long, doc_id long")
        .groupBy("token")
        .agg((F.count("*") * stride).alias("holders"), F.min("doc_id").alias("anchor"))
        .filter(4 * F.col("holders") >= hot_threshold)
        .orderBy(F.desc("holders"), "token")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )


def _hot_shingle_indices(shingles: np.ndarray, hot: pa.Table) -> np.ndarray:
    """Return each shingle's index in the hot shingle table, or -1 if it is not hot."""
    return pc.index_in(shingles, hot["token"].combine_chunks()).fill_null(-1).to_numpy()


def _pack_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    for shingles, doc_ids in _postings(batches, width):
        keys = shingles.astype(np.uint64)
        is_hot = _hot_shingle_indices(shingles, hot.value) >= 0
        keys[is_hot] += _splitmix64(doc_ids[is_hot].view(np.uint64))
        bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[order])
        parts = np.split(order, starts)[1:]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "shingles": pa.array(
                    [shingles[part].tobytes() for part in parts], pa.binary()
                ),
                "doc_ids": pa.array(
                    [doc_ids[part].tobytes() for part in parts], pa.binary()
                ),
            }
        )


def _postings_to_tokens(postings: pa.Table, hot: pa.Table) -> pa.Table:
    """Convert one bucket's postings to ``shared_tokens`` rows. A non-hot token's id is a hash of its document set."""
    shingles = _unpack_integers(postings["shingles"])
    # Most shingles occur only once. Drop them first to keep the intermediate arrays small.
    is_shared = _duplicate_mask(shingles) | (_hot_shingle_indices(shingles, hot) >= 0)
    shingles, doc_ids = (
        shingles[is_shared],
        _unpack_integers(postings["doc_ids"])[is_shared],
    )
    hot_indices = _hot_shingle_indices(shingles, hot)
    hot_rows = hot.take(hot_indices[hot_indices >= 0]).append_column(
        "doc_id", [doc_ids[hot_indices >= 0]]
    )
    shingles, doc_ids = _distinct_postings(
        shingles[hot_indices < 0], doc_ids[hot_indices < 0]
    )

    starts = run_starts(shingles)
    doc_freqs = np.diff(starts, append=len(shingles))
    token_ids = np.add.reduceat(_splitmix64(doc_ids.view(np.uint64)), starts).view(
        np.int64
    )
    columns = [
        *(
            np.repeat(column, doc_freqs)
            for column in (token_ids, doc_freqs, doc_ids[starts])
        ),
        doc_ids,
    ]
    cold_rows = pa.table(columns, schema=hot_rows.schema).filter(
        pc.field("holders") > 1
    )

    keys = hot_rows.column_names
    rows = pa.concat_tables(
        [
            cold_rows,
            hot_rows.group_by(keys, use_threads=False)
            .aggregate([])
            .cast(hot_rows.schema),
        ]
    )
    weighted = rows.group_by(keys, use_threads=False).aggregate([([], "count_all")])
    return weighted.rename_columns({"count_all": "weight"})


def _unpack_integers(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column of packed int64 values into one flat array, preserving order."""
    parts = []
    for chunk in packed.cast(pa.binary()).chunks:
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(chunk) + 1, 4 * chunk.offset)
        parts.append(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]])
    return np.concatenate(parts).view(np.int64)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a Boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate


def _distinct_postings(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate postings and sort them by shingle and document id."""
    order = np.lexsort((doc_ids, shingles))
    order = order[run_starts(shingles[order], doc_ids[order])]
    return shingles[order], doc_ids[order]
