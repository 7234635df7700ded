"""Duplicate substring detection by depth-limited most-significant-digit radix sort of suffixes."""

from __future__ import annotations

import numpy as np

from gridsnap.llm.arrays import concat_ranges, get_parent_indices

DIGIT_BYTES = 8


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` of `data` that share their first `depth` bytes with another one.

    Suffixes are start offsets with at least `depth` bytes remaining. Each pass reads the next
    digit, sorts only the groups in which it differs, and prunes singleton groups once enough have
    accumulated. The groups that still have multiple members at full depth are exactly the
    duplicate substrings; their offsets are returned in lexicographic order of those substrings.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes = suffixes.copy()
    # Marks the start of each group and the end of the last one.
    boundaries = np.zeros(len(suffixes) + 1, bool)
    boundaries[[0, -1]] = True
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_at[offset:].take(suffixes)
        if (excess_bytes := offset + DIGIT_BYTES - depth) > 0:
            digits >>= np.uint64(8 * excess_bytes)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~boundaries[1:-1])
        if len(mismatches):
            indices, order = _sort_groups_by_digit(
                np.flatnonzero(boundaries), mismatches, digits
            )
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
            boundaries[1:-1] |= digits[1:] != digits[:-1]
            unique = boundaries[:-1] & boundaries[1:]
            if 8 * np.count_nonzero(unique) > len(suffixes):
                suffixes = suffixes[~unique]
                boundaries = np.append(boundaries[:-1][~unique], True)
    return suffixes[~(boundaries[:-1] & boundaries[1:])]


def _sort_groups_by_digit(
    starts: np.ndarray, mismatches: np.ndarray, digits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices of groups with a mismatch, as is and sorted by group and digit."""
    groups = np.searchsorted(starts, mismatches, "right") - 1
    groups = groups[np.append(True, groups[1:] != groups[:-1])]
    sizes = starts[groups + 1] - starts[groups]
    indices = concat_ranges(starts[groups], sizes)
    order = np.argsort(digits[indices])
    return (
        indices,
        indices[order[np.argsort(get_parent_indices(sizes)[order], kind="stable")]],
    )
