"""Minimizer-based partitioning that co-locates identical text windows without a row per window.

A window's anchor is the minimum hash over its substrings of a quarter of its length (a minimizer;
Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). It
depends only on the window's bytes, and adjacent windows usually share it, so they are shuffled
together as a single run.

A frequent line turns its anchor into a hot key. Such runs are split again using longer anchors,
which are more selective but produce shorter runs, and finally using the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridsnap.llm.arrays import (
    bounded_slices,
    concat_ranges,
    lengths_to_offsets,
    get_parent_indices,
    hash_ranges,
)

# Small enough for the window hashes to fit in the CPU cache.
_BATCH_WINDOWS = 1 << 16


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows whose anchor is at the same position in a text.

    The anchor has a different offset within each window of a run, so no two of them are equal.
    """

    stretch: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def among(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the runs whose anchor is in `anchors`, which must be sorted."""
        return anchors.searchsorted(self.anchor, "right") > anchors.searchsorted(
            self.anchor
        )

    def filter(self, mask: np.ndarray) -> AnchorRuns:
        """Return the runs selected by `mask`."""
        return AnchorRuns(*(column[mask] for column in self))


def get_anchor_sizes(width: int) -> tuple[int, int, int]:
    """Return the anchor length for each level."""
    return max(1, width // 4), width - width // 8, width


def find_anchor_runs(
    data: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    width: int,
    level: int = 0,
) -> AnchorRuns | None:
    """Split spans of consecutive windows in `data` into runs; return None if there are no windows.

    Span `i` contains `n_windows[i]` windows of `width` bytes, starting at `starts[i]`.
    """
    runs = list(
        _iter_runs_by_block(
            data, starts, n_windows, width, get_anchor_sizes(width)[level]
        )
    )
    return AnchorRuns(*map(np.concatenate, zip(*runs))) if runs else None


def _iter_runs_by_block(
    data: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    width: int,
    anchor_size: int,
) -> Iterator[AnchorRuns]:
    n_chunks = -(-n_windows // _BATCH_WINDOWS)
    span_ids = get_parent_indices(n_chunks)
    offsets = concat_ranges(0, n_chunks) * _BATCH_WINDOWS
    starts = starts[span_ids] + offsets
    n_windows = np.minimum(n_windows[span_ids] - offsets, _BATCH_WINDOWS)
    sizes = n_windows + width - 1
    for block in bounded_slices(sizes, _BATCH_WINDOWS):
        buffer = np.concatenate(
            [data[pos : pos + n] for pos, n in zip(starts[block], sizes[block])]
        )
        chunk_starts = lengths_to_offsets(sizes[block])[:-1]
        chunk_ends = chunk_starts + n_windows[block]
        anchors, is_boundary = _select_anchors(buffer, width, anchor_size)
        is_boundary[chunk_starts] = is_boundary[chunk_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
        in_chunk = boundaries[:-1] < chunk_ends[chunk]
        pos, chunk = boundaries[:-1][in_chunk], chunk[in_chunk]
        start = starts[block][chunk] + pos - chunk_starts[chunk]
        yield AnchorRuns(
            span_ids[block][chunk], start, np.diff(boundaries)[in_chunk], anchors[pos]
        )


def _select_anchors(
    data: np.ndarray, width: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask marking the run starts and the end position."""
    hashes = hash_ranges(
        data, slice(0, len(data) - anchor_size + 1), slice(anchor_size, None)
    )
    min_hashes, n_covered = hashes, 1
    while step := min(n_covered, width - anchor_size + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    is_boundary = np.ones(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes[:-1] == hashes[: len(min_hashes) - 1]
    )
    return min_hashes, is_boundary
