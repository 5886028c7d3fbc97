"""Byte-level BPE encoding and decoding.

Merging is a Spark expression: higher-order functions apply the merges in rank order to the array of a word's bytes,
looking up ranks in a literal map. The most frequent words in the corpus are encoded once and broadcast as a lookup
table; rarer words are encoded inline at each occurrence. Arrow is only used to pre-tokenize the texts and look up
the token ids of frequent words. Texts and tokens are never shuffled.
"""

import base64
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import iter_text_slices, utf8_bytes
from spindlewatch.llm.expressions import (
    bind,
    literal,
    prefix_scan,
    unique_column_name,
    sanitized_text,
)
from spindlewatch.llm.vocabulary import (
    MAX_TOKENS,
    TOKEN_BITS,
    Vocabulary,
    word_splitter,
)
from spindlewatch.session import checkpoint_dataframe, task_count

# These two limits cap the size of the broadcast lookup table: at most 170 MB, and about 40 MB for natural text.
MAX_SHARED_WORDS = 1_000_000
MAX_SHARED_WORD_BYTES = 32
WORDS_PER_TASK = (10_000, 100_000)
TEXT_BYTES_PER_STEP = 8 << 20
# Spark map lookups are linear scans, so the rank map is bucketed into this many small maps. The count is prime.
RANK_BUCKETS = 16_381
# Even a no-op step copies the word, so steps are grouped into iterations that a fully merged word can skip.
STEPS_PER_ITERATION = 1024
# Sentinel that pads both ends of a word's tokens and serves as the rank of a pair with no merge.
NO_TOKEN = MAX_TOKENS - 1
NO_MERGE = NO_TOKEN * MAX_TOKENS
# These Latin letters are letters in every version of Unicode, so a run of them is one word.
PLAIN_WORD = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{17F}]+\z"


def with_token_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_shared_words: int = MAX_SHARED_WORDS,
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full ``text``, matching tiktoken without special tokens.

    Rows are encoded independently; a null or empty text has no tokens. ``max_shared_words`` trades memory for speed
    and never affects the result. The texts are scanned twice, the first time eagerly when this function is called.
    An existing ``token_ids`` column is replaced, and empty input gives empty output.
    """
    encode = word_encoder(vocabulary)
    splitter = word_splitter()
    frequent_words = _frequent_words(
        documents.select(sanitized_text().alias("text")), splitter, max_shared_words
    )
    encoded_words = frequent_words.select("word", encode(F.col("word")).alias("ids"))
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        encoded_words.toArrow()
    )
    pa.default_memory_pool().release_unused()

    @F.arrow_udf("runs array<array<int>>, rare array<string>")
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_words, known_ids = (
            column.combine_chunks() for column in broadcast_lookup.value.columns
        )
        for texts in batches:
            for text_slice in iter_text_slices(texts, TEXT_BYTES_PER_STEP):
                yield _encode_known_words(
                    *_pretokenize(texts[text_slice], splitter), known_words, known_ids
                )

    def append_rare_word(run: Column, rare_word: Column) -> Column:
        return F.when(rare_word.isNull(), F.array(run)).otherwise(
            F.array(run, encode(rare_word))
        )

    temp_col = unique_column_name(documents)
    token_ids = F.flatten(
        F.flatten(
            F.zip_with(
                F.col(temp_col)["runs"], F.col(temp_col)["rare"], append_rare_word
            )
        )
    )
    return (
        documents.withColumn(temp_col, look_up_words(sanitized_text()))
        .withColumn("token_ids", token_ids)
        .drop(temp_col)
    )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. An out-of-vocabulary id raises an error, and null input returns null."""
    pieces = literal(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces],
        "array<binary>",
    )
    # array_join only accepts strings. The casts preserve the bytes, even for incomplete UTF-8 sequences.
    strings = pieces.cast("array<string>")
    return F.array_join(F.transform(token_ids, lambda token: strings[token]), "").cast(
        "binary"
    )


def word_encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Return a function that encodes a word as an array of token ids.

    Merging operates on an array of bit-packed entries. Each entry stores a token in its low bits and the rank of
    merging it with the next token in its high bits, so the minimum entry is the next merge.
    """
    buckets = [{} for _ in range(RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges().items():
        pair_key = left * MAX_TOKENS + right
        buckets[pair_key % RANK_BUCKETS][pair_key] = rank * MAX_TOKENS + left
    rank_map = literal(buckets, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )
    byte_ids = literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<long>"
    )

    def encode(word: Column) -> Column:
        byte_chars = F.regexp_extract_all(
            F.decode(word.cast("binary"), "ISO-8859-1"), F.lit("(?s)."), 0
        )
        sentinel = F.array(F.lit(NO_TOKEN).cast("long"))
        tokens = F.concat(
            sentinel,
            F.transform(byte_chars, lambda char: byte_ids[F.ascii(char)]),
            sentinel,
        )
        entries = bind(
            rank_map,
            lambda ranks: _apply_merges(
                tokens, ranks, max(map(len, vocabulary.pieces))
            ),
        )
        return F.transform(entries, lambda entry: _token(entry).cast("int"))

    return encode


def _token(entry: Column) -> Column:
    return entry.bitwiseAND(MAX_TOKENS - 1)


def _rank(entry: Column) -> Column:
    return F.shiftright(entry, TOKEN_BITS)


def _apply_merges(tokens: Column, rank_map: Column, max_token_len: int) -> Column:
    """Merge ``tokens`` until no merge applies, and return the packed entries without the sentinels.

    Each step applies the lowest-ranked merge, leftmost first. For a long word, a step applies many independent
    merges at once, which keeps the runtime linear in the word length.
    """

    def pack_entry(left: Column, right: Column) -> Column:
        pair_key = F.shiftleft(left, TOKEN_BITS).bitwiseOR(right)
        return F.coalesce(
            rank_map[pair_key % RANK_BUCKETS][pair_key], left.bitwiseOR(NO_MERGE)
        )

    def pack_entries(ids: Column) -> Column:
        return F.transform(ids, lambda token, i: pack_entry(token, F.get(ids, i + 1)))

    def merge_first(entries: Column, min_entry: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            merged = _rank(min_entry)
            updated = F.array(
                pack_entry(_token(entries[pos - 2]), merged),
                pack_entry(merged, _token(entries[pos + 1])),
            )
            return F.concat(
                F.slice(entries, 1, pos - 2),
                updated,
                F.slice(entries, pos + 2, 2 * max_token_len),
            )

        return bind(F.array_position(entries, min_entry).cast("int"), merge_at)

    def merge_selected(entries: Column, mask: Column) -> Column:
        ids = F.zip_with(
            entries,
            mask,
            lambda entry, selected: F.when(selected, _rank(entry)).otherwise(
                _token(entry)
            ),
        )
        return bind(
            F.filter(ids, lambda _, i: (i == 0) | ~F.get(mask, i - 1)), pack_entries
        )

    def merge_or_finish(entries: Column, min_entry: Column) -> Column:
        return (
            F.when(min_entry >= NO_MERGE, F.slice(entries, 2, F.size(entries) - 2))
            .when(F.size(entries) < 2 * max_token_len, merge_first(entries, min_entry))
            .otherwise(
                bind(
                    _independent_merges(entries, min_entry, max_token_len),
                    lambda mask: merge_selected(entries, mask),
                )
            )
        )

    def repeat_until_done(
        iterations: Column, initial: Column, step_fn: Callable[[Column], Column]
    ) -> Column:
        """Apply ``step_fn`` once per element of ``iterations``, until it has removed the sentinels."""
        return F.aggregate(
            iterations,
            initial,
            lambda acc, _: F.when(
                _token(F.get(acc, 0)) == NO_TOKEN, step_fn(acc)
            ).otherwise(acc),
        )

    def run_step(entries: Column) -> Column:
        return bind(
            F.array_min(entries), lambda min_entry: merge_or_finish(entries, min_entry)
        )

    def run_iteration(entries: Column) -> Column:
        return repeat_until_done(
            F.slice(entries, 1, STEPS_PER_ITERATION), entries, run_step
        )

    def merge_all(ids: Column) -> Column:
        return repeat_until_done(
            F.sequence(F.lit(0), F.size(ids), F.lit(STEPS_PER_ITERATION)),
            pack_entries(ids),
            run_iteration,
        )

    return bind(tokens, merge_all)


def _independent_merges(
    entries: Column, min_entry: Column, max_token_len: int
) -> Column:
    """Return a mask of the merges that are safe to apply: those with no lower-ranked merge within ``max_token_len``.

    Overlapping merges, as in "aaa", are deferred until they are the global minimum, then applied at alternate
    positions.
    """

    def window_min(start: Column) -> Column:
        return F.array_min(
            F.transform(
                F.sequence(start, start + max_token_len - 1),
                lambda i: F.get(entries, i),
            )
        )

    def mark_local_minima(minima: Column) -> Column:
        def is_local_min(entry: Column, i: Column) -> Column:
            nearby_minima = (
                F.get(minima, (i / max_token_len).cast("int") + offset)
                for offset in (-1, 0, 1)
            )
            neighbours = (F.get(entries, i + offset) for offset in (-1, 1))
            return (
                (entry < NO_MERGE)
                & (entry == F.least(*nearby_minima))
                & ~entry.isin(*neighbours)
            )

        return F.transform(entries, is_local_min)

    window_minima = F.transform(
        F.sequence(F.lit(0), F.size(entries) - 1, F.lit(max_token_len)), window_min
    )
    non_min_indices = F.transform(
        entries, lambda entry, i: F.when(entry == min_entry, -1).otherwise(i)
    )
    alternating_mask = F.transform(
        prefix_scan(non_min_indices, F.greatest), lambda last, i: (i - last) % 2 == 1
    )
    min_overlaps = entries[F.array_position(entries, min_entry)] == min_entry
    return F.when(min_overlaps, alternating_mask).otherwise(
        bind(window_minima, mark_local_minima)
    )


def _pretokenize(
    texts: pa.Array, splitter: re.Pattern
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts into words, returning a flat array of words in order and each text's offsets into it.

    There is always a word boundary before a space followed by a visible character, and between a letter and a
    following non-letter. The texts are first chunked at those boundaries, where single bytes are enough to detect
    them, so that only the distinct chunks need to be split.
    """
    data, text_offsets = utf8_bytes(texts)
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    # Ignore the lookahead at the last byte of each text, since the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )

    chunks = pc.dictionary_encode(chunks)
    chunk_words = _pretokenize_chunks(chunks.dictionary, splitter)
    dict_encoded = pc.dictionary_encode(chunk_words.values)
    codes = pa.ListArray.from_arrays(chunk_words.offsets, dict_encoded.indices).take(
        chunks.indices
    )
    words = pa.DictionaryArray.from_arrays(codes.values, dict_encoded.dictionary)
    return words, codes.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]


def _pretokenize_chunks(chunks: pa.Array, splitter: re.Pattern) -> pa.ListArray:
    """Split each chunk into words. Most chunks are a single ``PLAIN_WORD`` and bypass ``splitter``."""
    is_plain = pc.match_substring_regex(chunks, PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    plain_chunks = chunks.filter(is_plain)
    other_chunks = chunks.filter(~is_plain).to_numpy(zero_copy_only=False)
    plain_words = pa.ListArray.from_arrays(
        np.arange(len(plain_chunks) + 1, dtype=np.int32), plain_chunks
    )
    chunk_words = pa.concat_arrays(
        [plain_words, pa.array(map(splitter.findall, other_chunks), plain_words.type)]
    )
    return chunk_words.take(
        np.where(
            is_plain, np.cumsum(is_plain), len(plain_chunks) + np.cumsum(~is_plain)
        )
        - 1
    )


def _frequent_words(
    texts: DataFrame, splitter: re.Pattern, max_words: int
) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words, taking the cutoff from a histogram to avoid a sort."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], TEXT_BYTES_PER_STEP):
                words, _ = _pretokenize(batch["text"][text_slice], splitter)
                yield pa.record_batch(
                    {
                        "word": words.dictionary,
                        "count": np.bincount(words.indices.to_numpy()),
                    }
                )

    word_levels = checkpoint_dataframe(
        texts.mapInArrow(count_words, "word string, count long")
        .filter(F.octet_length("word") <= MAX_SHARED_WORD_BYTES)
        .groupBy("word")
        .agg(F.floor(8 * F.log2(F.sum("count"))).alias("level"))
        .filter("level > 0")
    )
    histogram = dict(
        sorted(word_levels.groupBy("level").count().collect(), reverse=True)
    )
    top_levels = {
        level: total
        for level, total in zip(histogram, accumulate(histogram.values()))
        if total <= max_words
    }
    num_partitions = task_count(
        texts.sparkSession, max(top_levels.values(), default=0), *WORDS_PER_TASK
    )
    return word_levels.filter(F.col("level").isin(list(top_levels))).repartition(
        num_partitions
    )


def _encode_known_words(
    words: pa.DictionaryArray,
    text_offsets: np.ndarray,
    known_words: pa.Array,
    known_ids: pa.ListArray,
) -> pa.StructArray:
    """For each text, return the words missing from ``known_words`` and the token id runs before, between and after."""
    # Build the hash table from this batch's words, which are far fewer than the known words.
    codes = (
        pc.index_in(known_words.cast(pa.string()), words.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    matched_indices = np.flatnonzero(codes >= 0)
    code_to_index = np.full(len(words.dictionary), -1, np.int32)
    code_to_index[codes[matched_indices]] = matched_indices
    lookup_indices = pa.array(code_to_index, mask=code_to_index < 0).take(words.indices)
    ids = known_ids.take(lookup_indices)
    rare_indices = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)
    )
    rare_offsets = np.searchsorted(rare_indices, text_offsets).astype(np.int32)
    runs = pa.ListArray.from_arrays(
        ids.offsets.to_numpy()[np.sort(np.concatenate([text_offsets, rare_indices]))],
        ids.values,
    )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(
                rare_offsets + np.arange(len(text_offsets), dtype=np.int32), runs
            ),
            pa.ListArray.from_arrays(
                rare_offsets, words.take(rare_indices).dictionary_decode()
            ),
        ],
        ["runs", "rare"],
    )
