"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column_by_key, get_physical_plan
from ticketmill.llm.bpe import SPLIT_PATTERN, BytePairCodec
from ticketmill.llm.corpus import load_multilingual_codec
from ticketmill.llm.queries import token_round_trip

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(codec):
    ranks = {
        token: rank for rank, token in enumerate(codec.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return load_multilingual_codec()


@pytest.fixture(scope="module")
def encode(codec):
    return make_tiktoken_encoder(codec)


def assert_matches_reference(codec, encode, texts):
    encoded = codec.encode_array(pa.array(texts, pa.string()))
    assert [
        text
        for text, ids in zip(texts, encoded.to_pylist(), strict=True)
        if ids != encode(text or "")
    ] == []
    assert codec.decode_array(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text()
        | st.text("ab 's\n\t1é<|>", max_size=200),
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_text_matches_reference_and_round_trips(codec, encode, texts):
    assert_matches_reference(codec, encode, texts)


def test_assigned_unicode_characters_match_reference(codec, encode):
    chars = [
        char
        for char in map(chr, range(0x20000))
        if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    assert_matches_reference(
        codec, encode, [f"{char}'s  {char}{char} 1{char}" for char in chars]
    )


def test_short_and_long_pieces_match_reference(codec, encode):
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 1023, 1024, 1025, 30_001]
    assert_matches_reference(
        codec,
        encode,
        [
            "".join(rng.choices(chars, k=n))
            for n in lengths
            for chars in ("a", " ", "theé")
        ],
    )


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    codec = BytePairCodec.from_ranks(BYTE_RANKS | {b"aa": 256, b"xyz": 300})
    assert codec.encode_array(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [300],
        list(b"xyzx"),
    ]
    assert_matches_reference(
        codec, make_tiktoken_encoder(codec), ["aaaaa xyz", "a" * 2001]
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec.from_ranks({b"a": 0})


def test_unknown_ids_decode_to_null(spark):
    codec = BytePairCodec.from_ranks(BYTE_RANKS | {b"ab": 300})
    ids_df = table(
        spark,
        enumerate([[300, 255], [], None, [None], [-1], [299], [301]]),
        "at long, ids array<int>",
    )
    decoded = column_by_key(
        ids_df.withColumn("data", codec.decode(col("ids"))), "data", "at"
    )
    assert decoded == dict.fromkeys(range(7)) | {0: b"ab\xff", 1: b""}


def test_encoding_ignores_conflicting_columns(spark, codec, encode):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "ids", codec.encode(col("text"))
    )
    assert column_by_key(docs, "ids", "doc_id") == {
        i: encode(text or "") for i, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_query_hashes_token_ids_and_decoded_bytes(spark, corpus_dir, encode):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := encode(row["text"] or "")),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }
        for row in read_corpus(corpus_dir, "documents")
    ]
    assert_same_rows(token_round_trip(spark, corpus_dir), expected)


def test_plan_encodes_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(token_round_trip(spark, sample_dir))
    assert plan.count("bpe_encode(") == 1
    assert "Exchange" not in plan
