"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12, 7) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
the 4,096 codewords, its *nearest codeword*. Either one or six codewords lie within distance 4 of a
word. If two words differ in one bit, the nearest codeword of each is within distance 4 of the
other. Keying each word by the codewords within distance 4 that are no greater than its nearest
therefore guarantees a shared key: the smaller of the two nearest codewords.

A fingerprint has three segments. Four differing bits either leave two segments with at most one
each, or are distributed 2 + 2 + 0. Pairs of codewords from two segments cover the first case, and
the raw segments cover the second.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

_WORD_BITS = 23
_CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
# (bit offset, bit width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    rows = [[] for _ in range(2**_CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns)), strict=True):
        rows[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in rows], np.int32)


_ERROR_TABLE = _build_error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within distance 4 of each word, nearest first, padded with -1."""
    errors = _ERROR_TABLE[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, keys), with about 33 keys per fingerprint.

    Fingerprints within Hamming distance ``MAX_DISTANCE`` always share a key.
    """
    segments = [
        (fingerprints >> offset) & ((1 << n_bits) - 1) for offset, n_bits in _SEGMENTS
    ]
    indices = [nearby_codewords(segment) for segment in segments]
    key_masks = [(index >= 0) & (index <= index[:, :1]) for index in indices]
    key_groups = [(np.arange(len(fingerprints)), segment) for segment in segments]
    for s, t in combinations(range(len(segments)), 2):
        rows, i, j = np.nonzero(key_masks[s][:, :, None] & key_masks[t][:, None, :])
        key_groups.append((rows, indices[s][rows, i] << 12 | indices[t][rows, j]))
    return (
        np.concatenate([rows for rows, _ in key_groups]),
        np.concatenate(
            [group_id << 24 | keys for group_id, (_, keys) in enumerate(key_groups)]
        ),
    )
