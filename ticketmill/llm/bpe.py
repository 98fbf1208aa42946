"""Vectorised byte-level byte-pair encoding (BPE) with a given vocabulary.

Texts are pre-tokenised into pieces with a regex. The distinct pieces in each slice of texts are bucketed by length
into padded matrices. At each step, every row merges its leftmost lowest-ranked pair and shifts the remaining tokens
left. Rows with no mergeable pair are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ticketmill.llm.arrays import lengths_to_offsets, slice_by_bytes, concat_ranges

# Standard byte-level pre-tokenisation pattern: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as row padding and as the rank of a pair that can't be merged.
NO_RANK = np.iinfo(np.int32).max
MATRIX_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024])
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder in which a token's id is also its merge rank. It is serialised to every task."""

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Build a codec from a token-to-rank mapping, which must include all 256 single bytes.

        Two tokens can be merged if their concatenation is also a token.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        merges = {
            ranks[token[:split_pos]] * (NO_RANK + 1) + ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            pattern,
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), NO_RANK], np.int32),
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text gives an empty array.

        This is a scalar function, so it is unaffected by other columns, duplicate rows or empty tables.
        """

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.encode_array(texts[chunk])
                    for chunk in slice_by_bytes(texts, SLICE_BYTES)
                ]
            )

        # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for each use of its result.
        return bpe_encode.asNondeterministic()(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_array(id_lists)

        return bpe_decode(ids)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. Task-local equivalent of `encode`."""
        split = regex.compile(self.pattern).findall
        pieces = pa.array(
            [split(text or "") for text in texts.to_pylist()], pa.list_(pa.string())
        )
        dict_array = pieces.flatten().dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary.cast(pa.binary())).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pieces.offsets), encoded.values
        )

    def decode_array(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of token id lists. Task-local equivalent of `decode`."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, writing its token ids over its leading byte ids. Pieces in the vocabulary skip merging."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces), b""
        )[0].as_py()
        ids = self.byte_ids[np.frombuffer(joined, np.uint8)]
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        is_token = vocab_ids != NO_RANK
        ids[starts[is_token]], lengths[is_token] = vocab_ids[is_token], 1
        buckets = np.where(lengths > 1, np.searchsorted(MATRIX_WIDTHS, lengths), -1)
        for bucket, width in enumerate(MATRIX_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 1), NO_RANK, np.int32)
            matrix[np.arange(width + 1) < lengths[indices, None]] = ids[
                concat_ranges(starts[indices], lengths[indices])
            ]
            for done_indices, rows in self._merge_rows(indices, matrix):
                lengths[done_indices] = np.count_nonzero(rows != NO_RANK, axis=1)
                ids[concat_ranges(starts[done_indices], lengths[done_indices])] = rows[
                    rows != NO_RANK
                ]
        for piece_idx in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged = self._merge_long(
                ids[starts[piece_idx] :][: lengths[piece_idx]].tolist()
            )
            ids[starts[piece_idx] :][: len(merged)], lengths[piece_idx] = merged, len(
                merged
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids[concat_ranges(starts, lengths)]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (NO_RANK + 1) + right
        return self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_rows(
        self, indices: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges, yielding piece indices and their rows once fully merged. The last column is always padding."""
        ranks = self._ranks(matrix, np.roll(matrix, -1, axis=1))
        while len(matrix):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(matrix)), pos]
            active = merged != NO_RANK
            yield indices[~active], matrix[~active]
            indices = indices[active]
            matrix = matrix[active]
            ranks = ranks[active]
            pos = pos[active]
            merged = merged[active]
            shift = np.arange(matrix.shape[1] - 1) > pos[:, None]
            matrix = np.where(shift, matrix[:, 1:], matrix[:, :-1])
            ranks = np.where(shift, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(matrix))
            matrix[rows, pos] = merged
            ranks[rows, pos] = self._ranks(merged, matrix[rows, pos + 1])
            ranks[rows, pos - 1] = self._ranks(matrix[rows, pos - 1], merged)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply the same merges using a heap, for long pieces where one pass per merge would be too slow."""
        size = len(ids)
        ids.append(NO_RANK)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if (key := ids[left] * (NO_RANK + 1) + ids[right]) in self.pairs:
                heapq.heappush(
                    heap,
                    (
                        int(self.pair_ranks[self.pairs.get_loc(key)]),
                        left,
                        ids[left],
                        ids[right],
                    ),
                )

        for pos in range(size - 1):
            push_pair(pos, pos + 1)
        while heap:
            rank, pos, left_id, right_id = heapq.heappop(heap)
            if (ids[pos], ids[next_pos[pos]]) == (left_id, right_id):
                ids[pos], ids[next_pos[pos]] = rank, NO_RANK
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos], pos)
                push_pair(pos, next_pos[pos])
        return [token for token in ids if token != NO_RANK]
