"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011).

A code consists of several 64-bit words, each from its own learnt rotation. Each substring is the
key for one hash table, and the first words form a sketch whose Hamming distance estimates the angle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

SKETCH_WORDS = 4

_WORD_BITS = 64
_ROTATION_STEPS = 20
_TRIAL_PAIRS = 2000
_SEEDS_TRIED, _SMALLEST_CLIQUE = 1000, 16
# Centring balances the bits but widens angles. A centre with this norm at most doubles them.
_MAX_CENTRE_NORM = 0.5


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows without overflow or underflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def learn_rotation(
    centred: np.ndarray, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Start from a random rotation, then alternate between binarising and refitting the rotation."""
    rotation = _nearest_orthogonal(rng.normal(size=(centred.shape[1], _WORD_BITS)))
    for _ in range(steps):
        signs = np.sign(centred @ rotation)
        # The small regularisation term preserves directions that the sample does not constrain.
        rotation = _nearest_orthogonal(centred.T @ signs + 1e-3 * rotation)
    return rotation


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder with concatenated rotations, a key width and a candidate Hamming radius."""

    centre: np.ndarray
    rotations: np.ndarray
    key_bits: int
    radius: int = SKETCH_WORDS * _WORD_BITS

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, threshold: float, recall: float
    ) -> Quantiser:
        """Learn enough rotations to reach the target ``recall`` for pairs exactly at the threshold.

        Keys widen with ``n_vectors`` to keep buckets small. Half of the sample trains the
        rotations; recall is measured on the other half, each rotated by the threshold angle.
        """
        rng = np.random.default_rng(0)
        unit_vectors = normalise_rows(sample)
        mean = unit_vectors.mean(axis=0)
        centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
        key_bits = min(max(n_vectors.bit_length() - 2, 8), 32)
        left, right = _make_trial_pairs(
            unit_vectors[len(unit_vectors) // 2 :], threshold, rng
        )
        train_vectors = unit_vectors[: len(unit_vectors) // 2] - centre

        collision_prob = (1 - math.acos(threshold) / math.pi) ** key_bits
        expected_words = (
            -math.log1p(-recall) / collision_prob / (_WORD_BITS // key_bits)
        )
        rotations, found = [], np.zeros(len(left), bool)
        while len(rotations) < SKETCH_WORDS or found.mean() < recall:
            # Rotations that converge to the same solution find no new pairs; random ones always do.
            steps = (
                _ROTATION_STEPS
                if len(rotations) < 2 * expected_words + SKETCH_WORDS
                else 0
            )
            rotations.append(learn_rotation(train_vectors, steps, rng))
            encoder = cls(centre, rotations[-1], key_bits)
            found |= (
                encoder.keys(encoder.encode(left))
                == encoder.keys(encoder.encode(right))
            ).any(axis=0)

        quantiser = cls(centre, np.hstack(rotations), key_bits)
        distances = _hamming_distances(quantiser.encode(left), quantiser.encode(right))
        return replace(quantiser, radius=int(distances.max() + distances.std()) + 1)

    @property
    def code_words(self) -> int:
        """The number of 64-bit words in a code."""
        return self.rotations.shape[1] // _WORD_BITS

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of signed 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.rotations > 0, axis=1
        ).view(np.int64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Split codes into hash keys, with one row per table and one column per code."""
        shifts = np.arange(_WORD_BITS // self.key_bits)[:, None] * self.key_bits
        substrings = (codes.T[:, None, :] >> shifts) & ((1 << self.key_bits) - 1)
        return np.ascontiguousarray(substrings.reshape(-1, len(codes)))

    def close(
        self, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of row pairs whose sketches are within the radius. Row indices broadcast."""
        sketches = codes[:, :SKETCH_WORDS]
        return _hamming_distances(sketches[left], sketches[right]) <= self.radius


@dataclass(frozen=True)
class Cliques:
    """Balls around pivot vectors, small enough that all vectors in a ball are pairwise linked."""

    pivots: np.ndarray
    least_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> Cliques:
        """Fit a ball with a radius of half the threshold angle to each large cluster in a sample.

        A pivot is a sample vector or the centroid of the vectors linked to it. In high dimensions,
        cluster members are much closer to their centroid than to one another.
        """
        unit_vectors = normalise_rows(sample)
        min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        seeds = unit_vectors[:_SEEDS_TRIED]
        candidates = np.vstack(
            [
                seeds,
                normalise_rows((seeds @ unit_vectors.T >= threshold) @ unit_vectors),
            ]
        )
        in_ball = np.vstack(
            [chunk @ unit_vectors.T >= min_cosine for chunk in np.split(candidates, 2)]
        )
        pivot_indices = []
        uncovered = np.ones(len(unit_vectors), bool)
        for index in np.argsort(-in_ball.sum(axis=1), stable=True):
            if np.sum(in_ball[index] & uncovered) >= _SMALLEST_CLIQUE:
                pivot_indices.append(index)
                uncovered &= ~in_ball[index]
        return cls(candidates[pivot_indices], min_cosine)

    def assign(self, unit_vectors: np.ndarray) -> np.ma.MaskedArray:
        """Return the index of the first ball containing each unit vector, masked if there is none."""
        in_ball = unit_vectors @ self.pivots.T >= self.least_cosine
        first_index = np.sum(np.cumsum(in_ball, axis=1) == 0, axis=1)
        return np.ma.masked_equal(first_index, len(self.pivots))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    xor_words = (
        (left[..., i] ^ right[..., i]).view(np.uint64) for i in range(SKETCH_WORDS)
    )
    return sum(np.bitwise_count(word).astype(np.int16) for word in xor_words)


def _make_trial_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with copies rotated towards other samples, at the given cosine."""
    anchors, directions = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _TRIAL_PAIRS))
    ]
    directions = directions + 1e-3 * rng.normal(size=directions.shape)
    orthogonal = normalise_rows(
        directions - anchors * np.sum(anchors * directions, axis=1, keepdims=True)
    )
    return anchors, normalise_rows(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )
