import random
from hashlib import sha256
from string import ascii_letters

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlewatch.llm import bpe, queries
from spindlewatch.llm.bpe import decode_tokens, with_token_ids
from spindlewatch.llm.vocabulary import SPLIT_PATTERN, Vocabulary, word_splitter
from tests.llm import made_up

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's they'll I'M  two   spaces \n\n end \t",
    "<|endoftext|> is ordinary text",
    "a \u00a0b \u2003 c \x85d \x1ce\u3000 \u1680",
    "naïve Straße 東京 😀😀 ٣٤٥ Ⅷ \U00031350\U00010d4a\U000323b0 \x00",
    "a" * 1001,
    "ab" * 400 + "aaa" * 7,
    "=" * 50_000,
    "x" * 300_000,
    *(
        "".join(random.Random(1).choices(alphabet, k=5000))
        for alphabet in ("aeinst", ascii_letters, "-=", "..!", "01")
    ),
]


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoder = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoder.encode_ordinary(text or "")


def expected_digest_row(doc_id, text, ids):
    return (
        doc_id,
        len(ids),
        *(
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        ),
    )


@pytest.mark.parametrize("max_shared_words", [0, 50])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, max_shared_words
):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("aab  '\n\tsé1.\u00a0\u2028😀", k=rng.randint(1, 40)))
        for _ in range(300)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    name_collision_df = made_up.make_documents(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "word": F.lit(1)}
    )
    encoded_df = with_token_ids(name_collision_df, vocabulary, max_shared_words)
    rows = sorted(
        encoded_df.withColumn(
            "bytes", decode_tokens(F.col("token_ids"), vocabulary)
        ).collect()
    )
    assert encoded_df.columns == name_collision_df.columns
    assert [row.token_ids for row in rows] == list(map(expected_ids, texts))
    assert [row.bytes for row in rows] == [(text or "").encode() for text in texts]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(
            "aAzZstlrev@[`{  ''\n\t\x1c\x7f1.À×÷ÿſƀ\xa0\u2028\u0301東😀", max_size=30
        ),
        max_size=6,
    )
)
def test_chunked_pretokenization_matches_split_pattern(texts):
    words, offsets = bpe._pretokenize(pa.array(texts, pa.string()), word_splitter())
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_round_trip_query_returns_digests_for_all_documents(
    spark, medium_data, sample_documents, expected_ids
):
    expected = [
        expected_digest_row(row["doc_id"], row["text"], expected_ids(row["text"]))
        for row in sample_documents
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, medium_data).collect())
    ) == sorted(expected)


def test_vocabulary_rejects_missing_bytes_and_rank_gaps(tmp_path):
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary((b"a", b"b"))
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        Vocabulary.read(str(tmp_path / "ranks"))
