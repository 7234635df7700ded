"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this size to bound the size of temporary arrays.
SLICE_BYTES = 2 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; a larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text array into slices of at most `max_bytes`; a larger text gets its own slice."""
    return bounded_slices(np.diff(byte_view(texts)[1]), max_bytes)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a text array, which must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a data buffer and offsets; the inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """Build a list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into each row's top-k scores and ids, breaking ties by smaller id."""
    k = scores.shape[1]
    scores = np.hstack([scores, new_scores])
    ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    top_indices = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
        ids, top_indices, 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice):
    """Compute a 64-bit polynomial hash of each byte range, in constant time per range.

    Identical byte sequences get the same hash regardless of position. Callers use this to find
    candidates and then compare the contents, so collisions only affect performance.
    """
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(_HASH_BASE, len(data)) * data, out=prefix_sums[1:])
    inverse_powers = _powers(_HASH_BASE_INVERSE, len(data) + 1)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
