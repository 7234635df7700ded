"""Vectorized cell feature extraction and column scoring for batches of pages.

Cell values are highly repetitive, so each distinct value is processed once per batch. This runs on
executors; the module is pickled by value and imports nothing from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from xxhash import xxh64_intdigest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of feature hashing buckets, which bounds model size regardless of corpus size.
FEATURE_BUCKETS = 2**18
_FEATURES_PER_CELL = 3
# Maximum log-odds penalty a single feature can contribute to a column.
_MAX_PENALTY = 4.0
# Rows within a page are correlated, so their effective sample size is capped at this value.
_MAX_ROWS = 4
_BATCH_ROWS = 20_000
# Upper bound on log2 of the difference between any two timestamps, in minutes.
_MAX_DOUBLINGS = 33


def batch_by_report(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches of pages into single-report chunks with a bounded number of grid rows."""
    for batch in batches:
        for report in batch["report"].unique().to_pylist():
            pages = batch.filter(pc.equal(batch["report"], report))
            chunk_ids = np.cumsum(_lengths(pages["rows"])) // _BATCH_ROWS
            starts = np.unique(chunk_ids, return_index=True)[1].tolist()
            for start, end in zip(starts, [*starts[1:], len(pages)]):
                yield report, pages[start:end]


def extract_cell_features(
    pages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's page index, position and feature buckets (rows: shape, value, start).

    Pagination rows and blank rows are excluded.
    """
    rows = pages["rows"].flatten()
    page = _get_parent_indices(_lengths(pages["rows"]))
    row_widths = _lengths(rows)
    cells = rows.flatten().dictionary_encode()
    row, codes, texts = (
        _get_parent_indices(row_widths),
        cells.indices.to_numpy(),
        cells.dictionary,
    )
    position = np.arange(len(row)) - (np.cumsum(row_widths) - row_widths)[row]
    lengths = pc.utf8_length(texts)
    is_data_row = row_widths == pages["width"].fill_null(0).to_numpy()[page]
    is_data_row &= np.bincount(row, lengths.to_numpy()[codes], len(rows)) > 0
    position, codes, row = (
        values[is_data_row[row]] for values in (position, codes, row)
    )

    is_timestamp, cell_micros = (
        values[codes] for values in _to_micros(_parse_timestamps(texts))
    )
    has_capture_time, capture_micros = (
        values[page[row]] for values in _to_micros(pages["captured_at"])
    )
    row_max_micros = np.full(len(rows), np.iinfo(np.int64).min)
    np.maximum.at(row_max_micros, row[is_timestamp], cell_micros[is_timestamp])
    has_row_delay = (
        is_timestamp & (np.bincount(row[is_timestamp], minlength=len(rows)) > 1)[row]
    )
    has_capture_delay = is_timestamp & has_capture_time

    start_features = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(texts, 0, 1).cast("string"), lengths.cast("string"), " "
    )
    shape_buckets = _bucket_texts("shape", texts, codes, ~is_timestamp, _to_shapes)
    shape_buckets[is_timestamp] = _hash_to_buckets("shape", ["9-9-9 9:9:9"])[0]
    value_buckets = _bucket_texts("value", texts, codes, ~has_row_delay, _to_upper)
    value_buckets[has_row_delay] = _bucket_delays(
        "value", "behind ", (row_max_micros[row] - cell_micros)[has_row_delay]
    )
    start_buckets = _bucket_texts(
        "start", start_features, codes, ~has_capture_delay, _to_strings
    )
    start_buckets[has_capture_delay] = _bucket_delays(
        "start", "", (capture_micros - cell_micros)[has_capture_delay]
    )
    return page[row], position, np.stack([shape_buckets, value_buckets, start_buckets])


def compute_column_log_odds(
    pages: pa.RecordBatch, model_features: np.ndarray, model_counts: np.ndarray
) -> pa.Array:
    """Compute the log odds that each position in a page maps to each column of the layout.

    `model_counts` has one row of per-column counts for each of the `model_features`. Pages flagged
    as `counted` are already in those counts, so their own cells are subtracted (leave-one-out).
    """
    page, position, features = extract_cell_features(pages)
    widths = pages["width"].fill_null(0).to_numpy()
    layout_width = model_counts.shape[1]
    page_offsets = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    keys, cell_counts = np.unique(
        (page_offsets[page] + position) * FEATURE_BUCKETS + features, return_counts=True
    )
    column, feature = np.divmod(keys, FEATURE_BUCKETS)
    damping = (
        1
        + (np.bincount(column, cell_counts, page_offsets[-1]) / _FEATURES_PER_CELL - 1)
        / _MAX_ROWS
    )

    feature_lookup = np.full(FEATURE_BUCKETS, -1, np.int32)
    feature_lookup[model_features] = np.arange(len(model_features))
    model_indices = feature_lookup[feature]
    column, cell_counts, model_indices = (
        values[model_indices >= 0] for values in (column, cell_counts, model_indices)
    )
    page = _get_parent_indices(widths)[column]
    counts = model_counts[model_indices].astype(np.int64)
    held_out_counts = (
        cell_counts
        * pages["counted"].fill_null(False).to_numpy(zero_copy_only=False)[page]
    )
    position = column - page_offsets[page]
    total_counts = counts.sum(axis=1) - held_out_counts
    log_odds = np.empty((page_offsets[-1], layout_width))
    for target in range(layout_width):
        target_counts = counts[:, target] - held_out_counts * (position == target)
        log_ratios = np.fmax(
            np.log((target_counts * layout_width + 1) / (total_counts + 1)),
            -_MAX_PENALTY,
        )
        # Sum in fixed point (four decimal places) so the result is independent of row order.
        scaled_sums = np.bincount(
            column, cell_counts * np.rint(log_ratios * 10_000), page_offsets[-1]
        )
        log_odds[:, target] = scaled_sums / 10_000 / damping
    column_offsets = np.arange(0, log_odds.size + 1, layout_width, dtype=np.int32)
    column_scores = pa.ListArray.from_arrays(column_offsets, log_odds.ravel())
    return pa.ListArray.from_arrays(page_offsets.astype(np.int32), column_scores)


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _parse_timestamps(texts: pa.Array) -> pa.Array:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`, returning null for values that do not round-trip."""
    timestamps = pc.strptime(texts, "%Y-%m-%d %H:%M:%S", "s", error_is_null=True)
    is_valid = pc.and_(
        pc.equal(timestamps.cast(texts.type), texts), pc.greater(texts, "0001")
    )
    return pc.if_else(is_valid, timestamps, None)


def _to_micros(timestamps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    micros = timestamps.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(0)
    return timestamps.is_valid().to_numpy(zero_copy_only=False), micros.to_numpy()


def _to_strings(texts: pa.Array) -> Iterable[str]:
    return texts.to_numpy(zero_copy_only=False)


def _to_upper(texts: pa.Array) -> Iterable[str]:
    return map(str.upper, _to_strings(texts))


def _to_shapes(texts: pa.Array) -> Iterable[str]:
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "9")):
        texts = pc.replace_substring_regex(texts, pattern, symbol)
    return _to_strings(texts)


def _bucket_texts(
    kind: str, texts: pa.Array, codes: np.ndarray, mask: np.ndarray, transform
):
    """Return a bucket per cell, valid only where `mask` is true. `codes` index into `texts`."""
    used_codes = np.flatnonzero(np.bincount(codes[mask], minlength=len(texts)))
    buckets = np.zeros(len(texts), np.int64)
    buckets[used_codes] = _hash_to_buckets(kind, transform(texts.take(used_codes)))
    return buckets[codes]


def _bucket_delays(kind: str, prefix: str, micros: np.ndarray) -> np.ndarray:
    """Bin each delay on a signed log2 scale of minutes and return the bin's hash bucket."""
    minutes = micros / 1e6 / 60
    log2_bins = np.sign(minutes) * np.ceil(np.log(1 + np.abs(minutes)) / np.log(2))
    bin_labels = (
        f"{prefix}{exponent}.0"
        for exponent in range(-_MAX_DOUBLINGS, _MAX_DOUBLINGS + 1)
    )
    return _hash_to_buckets(kind, bin_labels)[log2_bins.astype(int) + _MAX_DOUBLINGS]


def _hash_to_buckets(kind: str, texts: Iterable[str]) -> np.ndarray:
    """Hash texts to buckets, matching Spark's `pmod(xxhash64(kind, text), FEATURE_BUCKETS)`."""
    seed = xxh64_intdigest(kind.encode(), 42)
    hashes = (xxh64_intdigest(text.encode(), seed) % FEATURE_BUCKETS for text in texts)
    return np.fromiter(hashes, np.int64)
