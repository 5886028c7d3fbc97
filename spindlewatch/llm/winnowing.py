"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of a text gets a rolling hash. The minimum of each sliding window of hashes, the rightmost on a tie,
is selected along with its position. Selection depends only on the window, so two texts that share a substring
of ``WinnowingSettings.guarantee`` characters share a hash located within that substring in both.

Characters are code points. Spaces and ASCII control characters are skipped, and A-Z are lowercased. Fingerprints
are computed during the scan, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    concat_ranges,
    run_starts,
    iter_text_slices,
    utf8_bytes,
)
from spindlewatch.llm.expressions import bind

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"
# Number of windows hashed at a time, sized to keep the working arrays in the CPU cache.
WINDOWS_PER_BLOCK = 1 << 15
TEXT_BYTES_PER_STEP = 1 << 18

# BASE is odd, so it is invertible modulo 2**64. SPREAD mixes the weak low bits of the polynomial hash.
BASE = 0x9E3779B97F4A7C15
SPREAD = 0xBF58476D1CE4E5B9
# Sentinel larger than any 63-bit hash, so it is never selected as a window minimum.
_NO_HASH = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. Substrings shorter than ``gram`` never match; hash density is about 2 / (window + 1)."""

    gram: int = 25
    window: int = 40

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window < 2**16:
            raise ValueError(
                "A gram needs at least one character, and a window from 1 to 65,535 hashes"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared substring is guaranteed to match."""
        return self.gram + self.window - 1


STANDARD_WINNOWING = WinnowingSettings()


def with_fingerprints(
    documents: DataFrame, settings: WinnowingSettings = STANDARD_WINNOWING
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over each document's full ``text``.

    Rows are processed independently, so ids may be null or duplicated, and empty input gives empty output.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), settings))


def fingerprint(
    text: Column, settings: WinnowingSettings = STANDARD_WINNOWING
) -> Column:
    """Return a text's selected ``hashes`` and their k-gram start ``positions``, as ascending 0-based code point offsets.

    A text shorter than one window gets a single hash: its minimum, or the hash of the whole text if it is shorter
    than a k-gram. Null, empty and blank texts get no hashes.
    """

    @F.arrow_udf(FINGERPRINT_TYPE)
    def winnow(texts: pa.Array) -> pa.Array:
        powers = _powers(WINDOWS_PER_BLOCK + settings.guarantee)
        chunks = list(iter_text_slices(texts, TEXT_BYTES_PER_STEP)) or [slice(0, 0)]
        return pa.concat_arrays(
            [_fingerprints(texts[chunk], settings, powers) for chunk in chunks]
        )

    return winnow(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def jaccard(n_union: Column) -> Column:
        return F.when(
            n_union > 0,
            F.size(F.array_intersect(left["hashes"], right["hashes"])) / n_union,
        ).otherwise(1.0)

    return bind(F.size(F.array_union(left["hashes"], right["hashes"])), jaccard)


def matching_positions(left: Column, right: Column) -> Column:
    """Pair each ``position`` of a shared hash in ``left`` with its first occurrence in ``right`` (``other_position``)."""

    @F.arrow_udf("array<struct<position: int, other_position: int>>")
    def align(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = (
            _align_fingerprints(lhs.as_py(), rhs.as_py())
            for lhs, rhs in zip(left_batch, right_batch)
        )
        return pa.array(
            matches,
            pa.list_(pa.struct({"position": pa.int32(), "other_position": pa.int32()})),
        )

    return align(left, right)


def _align_fingerprints(left: dict | None, right: dict | None) -> list[tuple[int, int]]:
    if not left or not right:
        return []
    first_pos = dict(zip(reversed(right["hashes"]), reversed(right["positions"])))
    return [
        (pos, first_pos[value])
        for value, pos in zip(left["hashes"], left["positions"])
        if value in first_pos
    ]


def _fingerprints(
    texts: pa.Array, settings: WinnowingSettings, powers: np.ndarray
) -> pa.StructArray:
    """Fingerprint a batch of texts as one concatenated array, padding short texts to a full window."""
    codes = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    text_bounds = np.append(
        0, np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
    )
    source_idx = np.flatnonzero(codes > ord(" "))
    bounds = np.searchsorted(source_idx, text_bounds)
    sizes = np.diff(bounds)

    codes = codes[source_idx]
    codes |= (codes - np.uint32(ord("A")) < 26) * np.uint32(32)
    padding = np.where(sizes > 0, np.maximum(settings.guarantee - sizes, 0), 0)
    codes = (
        np.insert(codes, np.repeat(bounds[1:], padding), 0) if padding.any() else codes
    )
    starts = np.append(0, np.cumsum(sizes + padding))

    def start_mask(length: int) -> np.ndarray:
        """Mark the positions where a span of ``length`` can start without crossing a text boundary."""
        counts = np.minimum(sizes, np.maximum(sizes - length + 1, 1))
        is_start = np.ones(len(codes), bool)
        is_start[concat_ranges(starts[:-1] + counts, sizes + padding - counts)] = False
        return is_start

    selected, hashes = _winnow(
        codes,
        start_mask(settings.gram),
        start_mask(settings.guarantee),
        settings,
        powers,
    )
    offsets = np.searchsorted(selected, starts).astype(np.int32)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    positions = (
        source_idx[selected - starts[text_idx] + bounds[text_idx]]
        - text_bounds[text_idx]
    ).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (hashes.view(np.int64), positions)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])


def _winnow(
    codes: np.ndarray,
    gram_mask: np.ndarray,
    window_mask: np.ndarray,
    settings: WinnowingSettings,
    powers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated positions of the window minima, in ascending order, and their hashes."""
    positions = [np.zeros(0, np.int64)]
    selected_hashes = [np.zeros(0, np.uint64)]
    for start in range(0, len(codes) - settings.guarantee + 1, WINDOWS_PER_BLOCK):
        block = codes[start : start + WINDOWS_PER_BLOCK + settings.guarantee - 1]
        hashes = _rolling_hashes(block, settings.gram, powers)
        hashes[~gram_mask[start : start + len(hashes)]] = _NO_HASH
        min_offsets = _rightmost_minima(hashes, settings.window)
        min_idx = (np.arange(len(min_offsets)) + min_offsets)[
            window_mask[start : start + len(min_offsets)]
        ]
        min_idx = min_idx[run_starts(min_idx)]
        positions.append(start + min_idx)
        selected_hashes.append(hashes[min_idx])
    positions = np.concatenate(positions)
    selected_hashes = np.concatenate(selected_hashes)
    first_occurrences = run_starts(positions)
    return positions[first_occurrences], selected_hashes[first_occurrences]


def _powers(count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of ``BASE`` and of its modular inverse."""
    return np.cumprod(
        np.repeat(np.uint64([[BASE], [pow(BASE, -1, 2**64)]]), count, axis=1), axis=1
    )


def _rolling_hashes(
    codes: np.ndarray, gram_size: int, powers: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each k-gram in constant time, as the difference of two prefix sums."""
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[0, : len(codes)], out=prefix_sums[1:])
    hashes = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    hashes *= powers[1, : len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(SPREAD)
    hashes >>= np.uint64(1)
    return hashes


def _rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the rightmost minimum in each window. Each pass merges two windows into a wider one."""
    minima = hashes
    offsets = np.zeros(len(hashes), np.uint16)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        use_right = minima[step:] <= minima[:-step]
        offsets = offsets[:-step] + use_right * (
            offsets[step:] + np.uint16(step) - offsets[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return offsets
