"""SetSketch (Ertl, 2021): a compact, mergeable, locality-sensitive sketch for sets.

Each element generates an exponentially distributed value for every register. A register stores the minimum over the
set, quantised to an integer power of `BASE`, so a larger register value represents a smaller minimum.
"""

import numpy as np

from ticketmill.llm.arrays import GOLDEN, mix64, offsets_to_row_indices

# The paper's parameters b, a and q + 1 for two-byte registers, which cover sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0
MAX_REGISTER = 65535


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. The registers of an empty set are 0.

    Each element draws values in ascending order, with exponential spacings, and assigns each to a random register.
    It stops once it can no longer lower any of its set's minima, which for a large set is after the first draw.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    rows = offsets_to_row_indices(offsets)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64
        )
        bits = mix64((draw_indices * GOLDEN)[:, None] + elements)
        values = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / (
            -RATE * n_registers
        )
        values[0] += last_values
        if len(draw_indices) > 1:
            np.cumsum(values, axis=0, out=values)
        registers = ((bits & 0xFFFFFF).view(np.int64) * n_registers) >> 24
        np.minimum.at(
            minima.ravel(), (rows * n_registers + registers).ravel(), values.ravel()
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1][active]
        n_drawn = n_drawn + len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, MAX_REGISTER).astype(
        "<u2"
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of sketches. The sets must be non-empty.

    The counts of greater, smaller and equal registers are multinomial, with probabilities determined by the
    similarity and the two set sizes. For a base this close to 1, the likelihood is maximised at the root of a quadratic.
    """
    n_registers = left.shape[1]
    n_greater = _count_by_row(left > right)
    n_smaller = _count_by_row(left < right)
    left_share = left_size / (left_size + right_size)
    right_share = 1 - left_share
    left_term = left_share**2 * (n_registers - n_greater)
    right_term = right_share**2 * (n_registers - n_smaller)
    root = np.sqrt(
        (left_term - right_term) ** 2
        + 4 * n_greater * n_smaller * (left_share * right_share) ** 2
    )
    return (left_term + right_term - root) / (
        2 * n_registers * left_share * right_share
    )


def _count_by_row(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=1, dtype=np.uint16).astype(np.float64)
