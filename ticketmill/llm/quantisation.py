"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into keys for multi-index hashing."""

import math
from dataclasses import dataclass, replace

import numpy as np

from ticketmill.llm.vectors import normalise_rows

ITERATIONS = 20
MAX_ROTATION_BITS = 64
MAX_KEY_BITS = 31
MAX_TABLES = 256
SIGNATURE_BITS = 256
MIN_PROBES = 2048
# Ensures a probe has an orthogonal direction to rotate towards even if all sampled vectors are collinear.
JITTER = 1e-6


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing over the sign bits of `(unit_vector - mean) @ projection`, with `key_bits` bits per table.

    Codes whose Hamming distance is less than the number of tables always share a key; others may do so by chance.
    The first `SIGNATURE_BITS` of a code are its signature. Vectors that share a key are candidates if their
    signatures differ in at most `radius` bits.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    n_tables: int
    radius: int = SIGNATURE_BITS

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in every table."""
        return compute_bucket_keys(
            self._bits(unit_vectors, self.n_tables * self.key_bits),
            self.key_bits,
            self.n_tables,
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature, packed into 64-bit words."""
        return np.packbits(self._bits(unit_vectors, SIGNATURE_BITS), axis=1).view(
            np.int64
        )

    def _bits(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        return (unit_vectors - self.mean) @ self.projection[:, :n_bits] > 0


def compute_bucket_keys(bits: np.ndarray, key_bits: int, n_tables: int) -> np.ndarray:
    """Return each row's bucket keys for the first `n_tables` tables, or fewer if there are not enough bits."""
    n_tables = min(n_tables, bits.shape[1] // key_bits) if key_bits else n_tables
    bits_by_table = bits[:, : n_tables * key_bits].reshape(
        len(bits), n_tables, key_bits
    )
    return bits_by_table @ (1 << np.arange(key_bits, dtype=np.int32))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Hamming distances between signatures packed along the last axis. The other axes are broadcast."""
    word_pairs = zip(
        *(
            np.moveaxis(signatures.view(np.uint64), -1, 0)
            for signatures in (left, right)
        )
    )
    return sum(
        np.bitwise_count(left_word ^ right_word).astype(np.int16)
        for left_word, right_word in word_pairs
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation to centred points by alternating between binarising them and solving for the rotation."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int
) -> HammingIndex:
    """Fit an index that reaches the target `recall` for pairs exactly at `min_cosine`; closer pairs have higher recall.

    Half of the sampled unit vectors are used to fit rotations of their principal components, each with its own random
    initialisation. The rest are paired with synthetic neighbours at the threshold, and tables are added until enough
    pairs share a key. Keys are shortened if `MAX_TABLES` is not enough. The radius covers all the synthetic pairs.
    """
    rng = np.random.default_rng(seed)
    training, held_out = sample[::2], sample[1::2]
    mean = training.mean(axis=0)
    single_bucket_index = HammingIndex(
        mean, np.zeros((len(mean), SIGNATURE_BITS)), 0, 1
    )
    if len(mean) < 2 or not len(held_out):
        return single_bucket_index
    components = np.linalg.svd(training - mean, full_matrices=False)[2][
        :MAX_ROTATION_BITS
    ].T
    points = (training - mean) @ components
    probes = np.tile(held_out, (math.ceil(MIN_PROBES / len(held_out)), 1))
    neighbours = _sample_vectors_at_cosine(probes, min_cosine, held_out - mean, rng)
    projection = np.empty((len(mean), 0))
    for n_bits in range(min(key_bits, MAX_KEY_BITS), 0, -1):
        has_collision = np.zeros(len(probes), bool)
        for n_tables in range(1, MAX_TABLES + 1):
            while projection.shape[1] < max(n_tables * n_bits, SIGNATURE_BITS):
                projection = np.hstack(
                    [projection, components @ learn_rotation(points, rng)]
                )
            table = HammingIndex(
                mean, projection[:, (n_tables - 1) * n_bits :], n_bits, 1
            )
            has_collision |= (table.keys(probes) == table.keys(neighbours)).ravel()
            if has_collision.mean() >= recall:
                index = HammingIndex(mean, projection, n_bits, n_tables)
                distances = hamming_distances(
                    index.signatures(probes), index.signatures(neighbours)
                )
                return replace(index, radius=int(distances.max()))
    return single_bucket_index


def _sample_vectors_at_cosine(
    unit_vectors: np.ndarray,
    cosine: float,
    deviations: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a neighbour at similarity `cosine` for each vector, following the covariance of `deviations`.

    Uniform directions would mostly miss the principal components of high-dimensional vectors and overestimate recall.
    """
    correlated_noise = (
        rng.standard_normal((len(unit_vectors), len(deviations))) @ deviations
    )
    noise = correlated_noise + JITTER * rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
