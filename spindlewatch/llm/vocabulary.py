"""A byte-level BPE vocabulary, loaded from a tiktoken rank file."""

import base64
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex: splits a text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Caps the size of the constants that a vocabulary adds to query plans and broadcasts.
TOKEN_BITS = 18
MAX_TOKENS = 1 << TOKEN_BITS


@dataclass(frozen=True)
class Vocabulary:
    """The byte strings of all tokens. A token's index in ``pieces`` is both its id and its merge rank."""

    pieces: tuple[bytes, ...]

    def __post_init__(self) -> None:
        if len(self.pieces) >= MAX_TOKENS:
            raise ValueError(f"A vocabulary must have fewer than {MAX_TOKENS} tokens")
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load the rank file at ``path``, defaulting to the 50k vocabulary in the ``TOKENIZER_DIR`` directory."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        fields = file.read_bytes().split()
        by_rank = {
            int(rank): base64.b64decode(piece)
            for piece, rank in zip(fields[::2], fields[1::2])
        }
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"The ranks in {file} must count from 0 without gaps")
        return cls(tuple(by_rank[rank] for rank in range(len(by_rank))))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    def merges(self) -> dict[tuple[int, int], int]:
        """Map pairs of token ids to the id of their concatenation, where that id is greater than both."""
        ranks = self.ranks
        return {
            (ranks[piece[:split]], ranks[piece[split:]]): rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if ranks.get(piece[:split], rank) < rank
            and ranks.get(piece[split:], rank) < rank
        }

    def encoder(self) -> tiktoken.Encoding:
        """Build a tiktoken encoder.

        Whitespace is matched in chunks, because a run of a million characters overflows tiktoken's regex engine.
        """
        pattern = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s+(?!\S)")
        return tiktoken.Encoding(
            "vocabulary", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


@cache
def word_splitter() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with character classes expanded to match tiktoken's, since Unicode versions differ."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    unicode_chunks = [
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 64)
    ]
    byte_ranks = {bytes([value]): value for value in range(256)}

    def expand_class(category: str) -> str:
        encoder = tiktoken.Encoding(
            "sieve", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matches = enumerate(
            "".join(
                encoder.decode(encoder.encode_ordinary(chunk))
                for chunk in unicode_chunks
            )
        )
        runs = (
            [character for _, character in run]
            for _, run in groupby(matches, lambda item: ord(item[1]) - item[0])
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs)

    classes = {
        category: expand_class(category) for category in (r"\s", r"\p{L}", r"\p{N}")
    }
    pattern = SPLIT_PATTERN.replace("".join(classes), "".join(classes.values()))
    for category, characters in (classes | {r"\S": "^" + classes[r"\s"]}).items():
        pattern = pattern.replace(category, f"[{characters}]")
    return re.compile(pattern)
