"""Align two tokenizations of the same bytes using exponential search along diagonals.

Where two tokenizers agree, their token end offsets are equal at a constant index shift, forming a
diagonal of the alignment matrix. Exponential search finds the length of that run in a logarithmic
number of slice comparisons. Only the mismatched group that follows is scanned token by token, which
also gives the shift of the next diagonal.

The result is a path with one step per pair of overlapping tokens, recording whether token A, token
B or both end there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_ONE_TO_ONE = bytes([BOTH_END])


def compute_alignment_path(a_ends: Sequence[int], b_ends: Sequence[int]) -> np.ndarray:
    """Return the alignment path for two sequences of token end offsets.

    Both must be strictly increasing and have the same final offset.
    """
    path = bytearray()
    a = 0
    shift = 0
    size = len(a_ends)
    while a < size:
        b = a + shift
        a_end, b_end = a_ends[a], b_ends[b]
        if a_end == b_end:
            run_length = diagonal_run_length(a_ends, b_ends, a, shift)
            path += _ONE_TO_ONE * run_length
            a += run_length
            continue
        while a_end != b_end:
            if a_end < b_end:
                path.append(A_ENDS)
                a += 1
                a_end = a_ends[a]
            else:
                path.append(B_ENDS)
                b += 1
                b_end = b_ends[b]
        path.append(BOTH_END)
        a, shift = a + 1, b - a
    return np.frombuffer(path, np.uint8)


def diagonal_run_length(
    a_ends: Sequence[int], b_ends: Sequence[int], start: int, shift: int
) -> int:
    """Count consecutive end offsets that match at `shift`, assuming the one at `start` does.

    The step doubles until the first mismatch, then halves. Each step compares a whole slice rather
    than just its endpoint, because a two-to-two token mismatch leaves the shift unchanged.
    """
    run_end = start + 1
    step = 1
    is_doubling = True
    size = len(a_ends)
    while step and run_end < size:
        stop = run_end + step
        if a_ends[run_end:stop] == b_ends[run_end + shift : stop + shift]:
            run_end = stop
        else:
            is_doubling = False
        step = step * 2 if is_doubling else step // 2
    return min(run_end, size) - start


def get_linked_token_positions(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the A token and B token at each step of the path."""
    a_advances = path != B_ENDS
    b_advances = path != A_ENDS
    return np.cumsum(a_advances) - a_advances, np.cumsum(b_advances) - b_advances
