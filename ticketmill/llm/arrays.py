"""Task-local helpers for ragged arrays, stored as flat values plus row start offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

PORTION_BYTES = 1 << 19
MAX_PENDING_KEYS = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= MIXERS[0]
    mixed ^= mixed >> 27
    mixed *= MIXERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, the new row offsets, and the per-row value counts."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_offsets = find_run_offsets(values, offsets_to_row_indices(offsets))
    return (
        values[run_offsets[:-1]],
        np.searchsorted(run_offsets, offsets),
        np.diff(run_offsets),
    )


def slice_by_bytes(texts: pa.Array, size: int = PORTION_BYTES) -> list[slice]:
    """Return slices of `texts` of about `size` bytes each, to limit a task's memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, end)
        for start, end in pairwise(find_run_offsets(starts // size).tolist())
    ] or [slice(0, 0)]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def count_keys(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (`key, n`) of 64-bit keys, buffering about `MAX_PENDING_KEYS` keys at a time."""

    def aggregate_counts(key_chunks: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_chunks).view(np.int64)
        keys.sort()
        run_offsets = find_run_offsets(keys)
        return pa.record_batch(
            {"key": keys[run_offsets[:-1]], "n": np.diff(run_offsets)}
        )

    pending, n_pending = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_pending += len(chunk)
        if n_pending >= MAX_PENDING_KEYS:
            yield aggregate_counts(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield aggregate_counts(pending)
