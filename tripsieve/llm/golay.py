"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one
codeword, its nearest. If two words differ by one bit, the nearest codeword of one is therefore
among the at most six codewords within distance 4 of the other.

Each fingerprint is split into three segments. Four differing bits either leave two segments with
at most one each, or are distributed as 0, 2 and 2. For each pair of segments, the keys therefore
combine the nearest codeword of one with every nearby codeword of the other, and each segment is
also a key by itself. Fingerprints within distance 4 always share one of these at most 36 keys;
two random fingerprints collide with a probability of about 1 in 70,000.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GUARANTEED_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code's dimensions.
_GENERATOR = 0xC75
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4.

    Each row has the minimum-weight pattern first, followed by five others or five repeats of it.
    """
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    syndromes = _compute_syndromes(errors)
    groups = np.split(
        errors[np.argsort(syndromes, stable=True)], np.cumsum(np.bincount(syndromes))
    )
    return np.array([np.resize(group, 6) for group in groups[:-1]], np.int32)


_ERROR_TABLE = _build_error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indices per word, covering all codewords within distance 4, nearest first."""
    return (words[:, None] ^ _ERROR_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each signed 64-bit fingerprint and the row index of each key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    tables = [segment[:, None] for segment in segments]
    for left, right in combinations(map(nearby_codewords, segments), 2):
        left = left << _INDEX_BITS
        tables.append(np.hstack([left[:, :1] | right, left[:, 1:] | right[:, :1]]))
    keys = np.hstack(
        [table | table_id << 2 * _INDEX_BITS for table_id, table in enumerate(tables)]
    )
    keys.sort(axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], np.nonzero(is_distinct)[0]
