"""Tests that vectorised tokenisation and hashing match a word-by-word reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, shingles_of, split_words
from ticketmill.llm import arrays
from ticketmill.llm.words import Words, shingle_sets

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("aAb \n\x00é", max_size=60)
    | st.text(max_size=30),
    max_size=8,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_hashed_shingle_intersection_sizes_match_reference(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    hashed_sets = [set(part) for part in np.split(hashes, offsets[1:])[:-1]]
    reference_sets = [shingles_of(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_long_word_hash_depends_on_every_byte_and_position():
    words = ["a" * 40] + ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


def test_slice_by_bytes_covers_all_texts_in_order():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "f"] * 3)
    assert [
        text
        for row_slice in arrays.slice_by_bytes(texts, 8)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()


def test_partial_counts_sum_to_total_counts(monkeypatch):
    monkeypatch.setattr(arrays, "MAX_PENDING_KEYS", 50)
    chunks = list(np.random.default_rng(0).integers(-9, 9, (11, 20)))
    batches = list(arrays.count_keys(chunks))
    total_counts = sum(
        (Counter(dict(zip(*batch.to_pydict().values()))) for batch in batches),
        Counter(),
    )
    assert len(batches) == 4
    assert total_counts == Counter(np.concatenate(chunks).tolist())
