"""An inverted index of a corpus, built in the scan stage in shards of bounded size."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    run_starts,
    split_words,
    iter_text_slices,
    utf8_bytes,
)
from spindlewatch.llm.expressions import sanitized_text

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

INDEX_COLUMNS = "shard long, term string, holders int, slots array<int>, counts array<int>, doc_ids array<long>"
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 2_000_000
TEXT_BYTES_PER_STEP = 2 << 20

_FOLDED = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class _PartialIndex(NamedTuple):
    """Postings for a batch of documents. ``codes`` index into ``terms``, and ``slots`` index into ``doc_ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    slots: np.ndarray
    counts: np.ndarray


def extract_terms(text: Column) -> Column:
    """Return the terms of a text in order, lowercasing only A-Z."""
    return F.regexp_extract_all(
        F.translate(text, UPPER_CASE, UPPER_CASE.lower()), F.lit(TERM), 0
    )


def inverted_index(
    documents: DataFrame,
    only: pa.Array | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Index the full ``text`` of every row with a non-null ``doc_id``, restricted to the terms in ``only`` if given.

    Each row is one term's posting list in one shard: its document frequency (``holders``), shard-local document
    indices (``slots``) and term frequencies (``counts``). Each shard also has a row with a null term, whose
    ``doc_ids`` and ``counts`` give every slot's document id and length in terms. Sharding keeps posting lists short
    even for a term that occurs in every document. Shards depend on the input partitioning, so materialise the index
    before using it.
    """
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(only)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna(subset="doc_id")
    build_shards = partial(_build_shards, shard_documents=shard_documents)
    return texts.mapInArrow(
        lambda batches: build_shards(batches, broadcast_terms.value), INDEX_COLUMNS
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], only: pa.Array | None, shard_documents: int
) -> Iterator[pa.RecordBatch]:
    shard_ids, parts = count(TaskContext.get().partitionId() << 32), []
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], TEXT_BYTES_PER_STEP):
            remaining = batch[text_slice]
            while len(remaining):
                capacity = shard_documents - sum(len(part.doc_ids) for part in parts)
                parts.append(_build_partial_index(remaining[:capacity], only))
                if (
                    len(remaining) >= capacity
                    or sum(len(part.codes) for part in parts) >= SHARD_POSTINGS
                ):
                    yield _merge_partial_indexes(next(shard_ids), parts)
                    parts = []
                remaining = remaining[capacity:]
    if parts:
        yield _merge_partial_indexes(next(shard_ids), parts)


def _build_partial_index(
    documents: pa.RecordBatch, only: pa.Array | None
) -> _PartialIndex:
    size, (data, offsets) = len(documents), utf8_bytes(documents["text"])
    folded = pa.StringArray.from_buffers(
        size, pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(_FOLDED))
    )
    slots, codes, terms = split_words(folded)
    lengths = np.bincount(slots, minlength=size)
    if only is not None:
        is_selected = pc.is_in(terms, only).to_numpy(zero_copy_only=False)
        selected = np.flatnonzero(is_selected[codes])
        slots = slots[selected]
        codes = (np.cumsum(is_selected) - 1)[codes[selected]]
        terms = terms.filter(is_selected)
    posting_keys, counts = np.unique(
        codes.astype(np.int64) * size + slots, return_counts=True
    )
    postings = (
        values.astype(np.int32)
        for values in (posting_keys // size, posting_keys % size, counts)
    )
    return _PartialIndex(
        np.array(documents["doc_id"]), lengths.astype(np.int32), terms, *postings
    )


def _merge_partial_indexes(shard: int, parts: list[_PartialIndex]) -> pa.RecordBatch:
    doc_ids, lengths, terms, codes, slots, counts = zip(*parts)
    encoded_terms = pc.dictionary_encode(pa.concat_arrays(terms))
    codes = encoded_terms.indices.to_numpy()[_to_global_indices(codes, terms)]
    slots = _to_global_indices(slots, doc_ids)
    order = np.argsort(codes, kind="stable")
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    codes = codes[order]
    starts = run_starts(codes)

    def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(offsets, len(values)).astype(np.int32), values
        )

    offsets = np.append(starts, len(codes))
    return pa.record_batch(
        {
            "shard": np.full(len(offsets), shard),
            "term": pa.concat_arrays(
                [encoded_terms.dictionary.take(codes[starts]), pa.nulls(1, pa.string())]
            ),
            "holders": np.append(np.diff(offsets), np.count_nonzero(lengths)).astype(
                np.int32
            ),
            "slots": to_list_array(offsets, slots[order]),
            "counts": to_list_array(
                offsets, np.append(np.concatenate(counts)[order], lengths)
            ),
            "doc_ids": to_list_array(np.zeros(len(offsets)), doc_ids),
        }
    )


def _to_global_indices(
    local_indices: tuple[np.ndarray, ...], arrays: tuple
) -> np.ndarray:
    """Convert indices into each of ``arrays`` to indices into their concatenation."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return np.concatenate(
        [indices + offset for indices, offset in zip(local_indices, offsets)]
    )
