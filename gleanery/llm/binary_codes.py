"""Binary vector quantization and multi-index hash tables for search within a single task.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ROTATION_STEPS = 30


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, truncating or zero-padding each row to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class Coder:
    """Binary encoder that maps larger query-vector inner products to smaller Hamming distances.

    Indexed vectors are centred, which preserves rankings, and lifted onto a sphere with an extra
    coordinate that is 0 for queries. Maximizing the inner product then minimizes the angle.
    """

    centre: np.ndarray
    sphere: float
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> "Coder":
        """Fit the rotation of the top principal components that minimizes quantization error."""
        centre = sample.mean(axis=0)
        sphere_radius = np.linalg.norm(sample - centre, axis=1).max()
        lifted = _lift_to_sphere(sample - centre, sphere_radius)
        axes = np.linalg.eigh(lifted.T @ lifted).eigenvectors[:, -bits:]
        projected = lifted @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(axes.shape[1], bits))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(
                projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
            )
        return cls(centre, sphere_radius, axes @ rotation)

    def encode_rows(self, rows: np.ndarray) -> np.ndarray:
        """Encode indexed vectors as bit-packed codes, one row of bytes per vector."""
        return np.packbits(
            _lift_to_sphere(rows - self.centre, self.sphere) @ self.rotation > 0, axis=1
        )

    def encode_queries(self, queries: np.ndarray) -> np.ndarray:
        """Encode query vectors as bit-packed codes, one row of bytes per vector."""
        return np.packbits(queries @ self.rotation[:-1] > 0, axis=1)


class MultiIndex:
    """Index with one hash table per code substring, for exact search within a Hamming `radius`.

    With m substrings and a radius of `m * r + a`, a matching code differs by at most r bits in one
    of the first `a + 1` substrings, or by at most `r - 1` in one of the others.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int, radius: int):
        self.codes, self.radius = codes, radius
        self.substring = np.dtype(f"<u{substring_bits // 8}")
        n_tables = codes.shape[1] // self.substring.itemsize
        self.tables = np.arange(n_tables) << substring_bits
        buckets = (codes.view(self.substring) + self.tables).reshape(-1)
        self.postings = np.argsort(buckets, kind="stable") // n_tables
        self.sizes = np.bincount(buckets, minlength=n_tables << substring_bits)
        self.ends = np.cumsum(self.sizes)
        probe_radii = radius // n_tables - (np.arange(n_tables) > radius % n_tables)
        popcounts = np.bitwise_count(np.arange(2**substring_bits))
        self.probed_table, self.flips = np.nonzero(popcounts <= probe_radii[:, None])

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the indices of all codes within the radius of `code`, in ascending order."""
        buckets = (code.view(self.substring) + self.tables)[
            self.probed_table
        ] ^ self.flips
        sizes = self.sizes[buckets]
        offsets = np.repeat(self.ends[buckets] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        is_candidate = np.zeros(len(self.codes), bool)
        is_candidate[self.postings[offsets]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self.codes, candidates, code) <= self.radius
        ]


def hamming_distances(
    codes: np.ndarray, indices: np.ndarray, code: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance from `code` to each of the codes at `indices`."""
    word_pairs = zip(codes.view(np.uint64).T, code.view(np.uint64))
    return sum(
        np.bitwise_count(words[indices] ^ query_word).astype(np.int32)
        for words, query_word in word_pairs
    )


def _lift_to_sphere(centred: np.ndarray, sphere_radius: float) -> np.ndarray:
    extra_coordinate = np.sqrt(
        np.maximum(sphere_radius**2 - (centred**2).sum(axis=1), 0)
    )
    return np.column_stack([centred, extra_coordinate])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
