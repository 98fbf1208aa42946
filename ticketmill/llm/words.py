"""Vectorized word tokenization and hashing that avoids allocating a Python object per word.

Words are identified by 64-bit hashes; two distinct words collide with probability 2^-64.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketmill.llm.arrays import (
    GOLDEN,
    distinct_by_row,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables for word bytes in UTF-8 text: everything but ASCII whitespace, or only letters, digits and non-ASCII.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `data`. Text i spans words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Tokenize texts into maximal runs of `word_bytes`. A null text has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * _LANE_BYTES])
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy() + 1
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word after lowercasing A-Z."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data.lower(), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        )
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        n_tail_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, n_tail_lanes)
        offset = _LANE_BYTES * concat_ranges(1, n_tail_lanes)
        tail = (
            lanes[self.starts[word_idx] + offset]
            & _LANE_MASKS[np.minimum(lengths[word_idx] - offset, _LANE_BYTES)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail) + offset.view(np.uint64) * GOLDEN),
            lengths_to_offsets(n_tail_lanes)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, and the per-text offsets.

    A text with fewer than `width` words forms a single shingle, and a text without words has none.
    """
    words = Words.of(texts)
    counts = words.counts
    padded_offsets = lengths_to_offsets(counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    windows = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        windows *= GOLDEN
        windows += padded[shift : shift + len(windows)]
    n_windows = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles, offsets, _ = distinct_by_row(
        mix64(windows[concat_ranges(padded_offsets[:-1], n_windows)]),
        lengths_to_offsets(n_windows),
    )
    return shingles, offsets
