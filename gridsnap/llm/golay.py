"""Generate fuzzy join keys for 64-bit fingerprints using the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4096 codewords. Decoding a word
and its 23 neighbours yields one codeword index, or six if the word is exactly 3 bits from its
nearest codeword. Two words within distance 2 have a common neighbour, so they share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
GENERATOR = 0b110001110101
MAX_INDICES = 6

# (bit offset, width) of each fingerprint segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_masks(width: int, max_bits: int) -> list[int]:
    """Return all `width`-bit masks with at most `max_bits` bits set, by ascending Hamming weight."""
    return [
        sum(1 << bit for bit in bits)
        for weight in range(max_bits + 1)
        for bits in combinations(range(width), weight)
    ]


class GolayCode:
    """Syndrome decoder for the (23, 12, 7) Golay code. A codeword's index is its upper 12 bits."""

    def __init__(self) -> None:
        remainders = np.arange(1 << INDEX_BITS) << CHECK_BITS
        for bit in reversed(range(INDEX_BITS)):
            remainders ^= (remainders >> (bit + CHECK_BITS) & 1) * (GENERATOR << bit)
        self._checks = remainders
        error_patterns = np.array(bit_masks(WORD_BITS, 3))
        self._errors = error_patterns[np.argsort(self._syndromes(error_patterns))]
        # By linearity, a word's indices are its error pattern's indices XOR its codeword index.
        neighbour_indices = self.decode(
            self._errors[:, None] ^ np.array(bit_masks(WORD_BITS, 1))
        )
        self._shifts = np.array(
            [np.resize(np.unique(row), MAX_INDICES) for row in neighbour_indices]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._errors[self._syndromes(words)]) >> CHECK_BITS

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word, all equal if it is within 2 bits of a codeword."""
        return self.decode(words)[:, None] ^ self._shifts[self._syndromes(words)]

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))


def generate_fuzzy_keys(
    code: GolayCode, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned fingerprints and join keys. Any two within `max_distance` bits share a key.

    Each key combines a segment with the next one, wrapping around. With up to 2 differing bits, one
    of the three segments matches exactly, so its raw bits are concatenated with the next segment's
    codeword indices, giving at most 18 keys of 33 bits or more. With up to 5 differing bits, two
    segments differ by at most 2 bits each, so the indices of both are concatenated, giving at most
    108 keys of 24 bits.
    """
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    indices = [code.nearby_indices(segment) for segment in segments]
    key_blocks = []
    for table_id, segment in enumerate(segments):
        prefixes = (
            segment[:, None] if max_distance <= 2 else indices[table_id]
        ) | table_id << WORD_BITS
        suffixes = indices[(table_id + 1) % len(segments)]
        key_blocks.extend(
            prefix[:, None] << INDEX_BITS | suffixes for prefix in prefixes.T
        )
    keys = np.sort(np.hstack(key_blocks), axis=1)
    rows, columns = np.nonzero(np.diff(keys, axis=1, prepend=-1))
    return fingerprints[rows], keys[rows, columns]
