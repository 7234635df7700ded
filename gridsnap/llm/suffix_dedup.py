"""Exact substring deduplication of a corpus using a fixed-depth suffix sort.

A full suffix array is not needed to find duplicates of `width` bytes (Lee et al., "Deduplicating
Training Data Makes Language Models Better", 2022): sorting the suffixes by their first `width`
bytes is enough. The sort is a most-significant-digit radix sort in two stages.

1. The first digit is the window's anchor (see `anchors`), and the Spark shuffle performs that pass.
   Anchors are counted before any text is shuffled. Runs with a unique anchor are pruned because,
   like any singleton bucket in a radix sort, they cannot contain a duplicate.
2. The remaining runs are extracted as segments and bucketed by anchor. Each task sorts the suffixes
   in its buckets by the raw window bytes (see `radix`), so matches never depend on a hash.

Data skew is handled in three ways. Heavily duplicated rows get salted keys. Each task forwards only
two copies of a segment and immediately marks the rest as duplicates. Segments with a hot anchor are
split again using a longer anchor. Only if that anchor is also hot are they split into individual
windows, which are bucketed by their full content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.anchors import AnchorRuns, find_anchor_runs
from gridsnap.llm.arrays import (
    bounded_slices,
    byte_view,
    concat_ranges,
    lengths_to_offsets,
    get_parent_indices,
)
from gridsnap.llm.corpus import merge_spans, spans_or_empty, iter_text_batches
from gridsnap.llm.radix import find_repeated_suffixes
from gridsnap.session import stored

# Texts are keyed by id and a 64-bit hash whose lowest two bits are flags. Two flat columns sort
# and group several times faster than a struct, which matters with one row per run.
_KEY_COLUMNS = ["id", "digest"]
_KEY_SCHEMA = "id long, digest long"
_FLAG_BITS, _NULL_ID, _COPIED = 2, 0b01, 0b10
# A run is packed into one integer: its window count in this many low bits, and its start above.
_WINDOW_BITS = 17

# Caps each list of hot anchors or row keys sent to tasks. Any beyond the cap account for less than
# a millionth of the corpus each, and get no skew handling.
_MAX_HOT_ANCHORS = 1_000_000
_SORT_CHUNK_SIZE = 64 << 10
_SEGMENT_CACHE_SIZE = 100_000


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 200, crowded_anchor: int = 10_000
) -> DataFrame:
    """Remove all bytes covered by a `width`-byte window that occurs more than once in the corpus.

    Returns each row's `doc_id`, `n_bytes`, the maximal byte ranges `removed`, and the `kept` bytes,
    which may end mid-character. Texts are UTF-8. Matches never cross document boundaries, but may
    overlap or fall within one document, and all occurrences are removed. `crowded_anchor` is the
    skew threshold and only affects the execution plan.

    Null text is treated as empty, and text shorter than `width` bytes is unchanged. Each input row
    produces one output row, and duplicate rows match each other. Null ids are preserved, other
    columns are ignored, and empty input produces empty output. Very long texts are processed in
    full, with their windows sorted across many tasks.
    """
    if width < 1:
        raise ValueError("width must be positive")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    flags = F.when(F.isnull("doc_id"), _NULL_ID).otherwise(0)
    texts = docs.select(
        F.zeroifnull(F.col("doc_id").cast("long")).alias("id"),
        F.shiftleft(F.xxhash64("text"), _FLAG_BITS).bitwiseOR(flags).alias("digest"),
        content.alias("text"),
    )
    texts = _salt_duplicate_rows(texts, max(crowded_anchor, 1))
    unique_runs, hot_anchors = _count_anchors(texts, width, crowded_anchor)
    hot_longer_anchors = _find_hot_longer_anchors(
        texts, width, hot_anchors, crowded_anchor
    )

    # Both joins below need the same shuffle of the texts, so Spark reuses the exchange.
    segments = texts.join(unique_runs, _KEY_COLUMNS, "left").mapInArrow(
        partial(_split_segments, width, [hot_anchors, hot_longer_anchors]),
        f"{_KEY_SCHEMA}, start long, windows long, bucket long, bytes binary",
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    duplicates = buckets.mapInArrow(
        partial(_find_duplicates_by_bucket, width),
        f"{_KEY_SCHEMA}, start long, end long",
    )
    texts_with_spans = texts.join(
        merge_spans(duplicates, _KEY_COLUMNS), _KEY_COLUMNS, "left"
    )
    size = F.length("text").cast("long")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))
    )
    removed = F.when(_has_flag(_COPIED) & (size >= width), full_span).otherwise(
        spans_or_empty("spans")
    )
    return texts_with_spans.withColumn("removed", removed).select(
        F.when(~_has_flag(_NULL_ID), F.col("id")).alias("doc_id"),
        size.alias("n_bytes"),
        "removed",
        _remove_spans(F.col("text"), F.col("removed")).alias("kept"),
    )


def _has_flag(flag: int) -> Column:
    return F.col("digest").bitwiseAND(flag) != 0


def _salt_duplicate_rows(texts: DataFrame, max_copies: int) -> DataFrame:
    """Salt keys that occur more than `max_copies` times with the partition id, and set `_COPIED`.

    These rows are known to be full duplicates, so their spans never need to be looked up by key.
    """
    key_counts = texts.groupBy(_KEY_COLUMNS).count().where(F.col("count") > max_copies)
    hot_keys = (
        key_counts.orderBy(F.desc("count"), *_KEY_COLUMNS)
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
    )
    if not len(hot_keys):
        return texts
    joined = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(hot_keys)), _KEY_COLUMNS, "left"
    )
    salt = F.shiftleft(F.spark_partition_id().cast("long"), _FLAG_BITS).bitwiseOR(
        _COPIED
    )
    digest = F.col("digest").bitwiseXOR(F.when(F.isnull("count"), 0).otherwise(salt))
    return joined.withColumn("digest", digest).drop("count")


def _count_anchors(
    texts: DataFrame, width: int, crowded_anchor: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the runs with a globally unique anchor, grouped by text, and the hot anchors."""
    runs = texts.mapInArrow(
        partial(_extract_anchor_runs, width), f"{_KEY_SCHEMA}, run long, anchor long"
    )
    location_aggs = [F.min(name).alias(name) for name in (*_KEY_COLUMNS, "run")]
    anchor_counts = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"), *location_aggs
    )
    is_unique = F.col("runs") == 1
    is_hot = F.col("runs") > crowded_anchor
    unique_or_hot = anchor_counts.where(is_unique | is_hot).withColumn(
        "anchor", F.when(is_hot, F.col("anchor"))
    )
    unique_or_hot = stored(unique_or_hot, "anchors")
    by_text = (
        unique_or_hot.where(is_unique).repartition(*_KEY_COLUMNS).groupBy(_KEY_COLUMNS)
    )
    unique_runs = by_text.agg(F.sort_array(F.collect_list("run")).alias("lone"))
    return unique_runs, _collect_top_anchors(unique_or_hot.where(is_hot))


def _find_hot_longer_anchors(
    texts: DataFrame, width: int, crowded: np.ndarray, crowded_anchor: int
) -> np.ndarray:
    """Return the longer anchors that are still hot after splitting the runs of `crowded` anchors."""
    if not len(crowded):
        return crowded
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_longer_anchor_runs, width, crowded), "anchor long, runs long"
    )
    total_counts = partial_counts.groupBy("anchor").agg(F.sum("runs").alias("runs"))
    return _collect_top_anchors(total_counts.where(F.col("runs") > crowded_anchor))


def _collect_top_anchors(anchors: DataFrame) -> np.ndarray:
    """Collect up to `_MAX_HOT_ANCHORS` anchors with the most `runs`, sorted by anchor."""
    top_anchors = anchors.orderBy(F.desc("runs"), "anchor").limit(_MAX_HOT_ANCHORS)
    return np.sort(top_anchors.select("anchor").toArrow()["anchor"].to_numpy())


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`, which must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content).cast("long"))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _extract_anchor_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        data, offsets = byte_view(batch["text"])
        windows = np.maximum(np.diff(offsets) - width + 1, 0)
        if runs := find_anchor_runs(data, offsets[:-1], windows, width):
            packed = (runs.start - offsets[runs.stretch]) << _WINDOW_BITS | runs.windows
            yield _build_keyed_batch(
                batch, runs.stretch, run=packed, anchor=runs.anchor
            )


def _count_longer_anchor_runs(
    width: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        data, offsets = byte_view(batch["text"])
        windows = np.maximum(np.diff(offsets) - width + 1, 0)
        if runs := find_anchor_runs(data, offsets[:-1], windows, width):
            runs = runs.filter(runs.among(crowded))
            if refined_runs := find_anchor_runs(
                data, runs.start, runs.windows, width, level=1
            ):
                anchors, counts = np.unique(refined_runs.anchor, return_counts=True)
                yield pa.record_batch({"anchor": anchors, "runs": counts})


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the key columns of the selected `rows`, followed by `columns`."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _KEY_COLUMNS} | columns
    )


class _SegmentCounter:
    """Counts recent segments. Copies after the second are known duplicates and can skip the sort."""

    def __init__(self) -> None:
        self._seen: dict[bytes | None, int] = {}

    def unless_surplus(self, segment: bytes | None) -> bytes | None:
        """Count the segment and return it, or return None if it has already been seen twice."""
        if len(self._seen) >= _SEGMENT_CACHE_SIZE:
            self._seen.clear()
        self._seen[segment] = count = self._seen.get(segment, 0) + 1
        return segment if count <= 2 else None


def _split_segments(
    width: int, crowded: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments outside each text's unique runs, at the first level whose anchor is not hot.

    Known duplicates are not split further and are emitted with null bytes.
    """
    levels = [
        (hot_anchors, _SegmentCounter())
        for hot_anchors in (*crowded, np.zeros(0, np.int64))
    ]
    for batch in iter_text_batches(batches):
        data, offsets = byte_view(batch["text"])
        rows, starts, windows = _find_candidate_ranges(
            batch["lone"], np.diff(offsets) - width + 1
        )
        content, starts = data.tobytes(), offsets[rows] + starts
        for level, (hot_anchors, counter) in enumerate(levels):
            if not (runs := find_anchor_runs(data, starts, windows, width, level)):
                break
            byte_ranges = zip(
                runs.start.tolist(), (runs.start + runs.windows + width - 1).tolist()
            )
            segments = pa.array(
                [counter.unless_surplus(content[a:b]) for a, b in byte_ranges],
                pa.binary(),
            )
            needs_split = runs.among(hot_anchors) & segments.is_valid().to_numpy(
                zero_copy_only=False
            )
            if not needs_split.all():
                yield _build_segment_batch(
                    batch,
                    offsets,
                    runs.filter(~needs_split),
                    segments.filter(~needs_split),
                )
            starts = runs.start[needs_split]
            windows = runs.windows[needs_split]


def _find_candidate_ranges(
    unique_runs: pa.Array, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, first window and window count of each range outside the unique runs."""
    counts = unique_runs.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(counts)
    run_starts, run_windows = np.divmod(
        unique_runs.flatten().to_numpy(), 1 << _WINDOW_BITS
    )
    starts = np.insert(run_starts + run_windows, offsets[:-1], 0)
    ends = np.insert(run_starts, offsets[1:], windows)
    return get_parent_indices(counts + 1), starts, np.maximum(ends - starts, 0)


def _build_segment_batch(
    batch: pa.RecordBatch, offsets: np.ndarray, runs: AnchorRuns, contents: pa.Array
) -> pa.RecordBatch:
    """Build a batch of runs and their bytes, merging adjacent known duplicates into one row."""
    rows = np.searchsorted(offsets, runs.start, "right") - 1
    starts = runs.start - offsets[rows]
    is_duplicate = contents.is_null().to_numpy(zero_copy_only=False)
    is_adjacent = (rows[1:] == rows[:-1]) & (
        starts[1:] == starts[:-1] + runs.windows[:-1]
    )
    group_starts = np.flatnonzero(
        np.append(True, ~(is_adjacent & is_duplicate[1:] & is_duplicate[:-1]))
    )
    rows = rows[group_starts]
    starts = starts[group_starts]
    # Known duplicates need not be co-located with their matches, so spread them across buckets.
    scatter_keys = (batch["id"].to_numpy() ^ batch["digest"].to_numpy())[rows] ^ starts
    return _build_keyed_batch(
        batch,
        rows,
        start=starts,
        windows=np.add.reduceat(runs.windows, group_starts),
        bucket=np.where(
            is_duplicate[group_starts], scatter_keys, runs.anchor[group_starts]
        ),
        bytes=contents.take(group_starts),
    )


def _find_duplicates_by_bucket(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges. The input segments must be sorted by bucket."""
    counter, pending = _SegmentCounter(), None
    for batch in batches:
        contents = batch["bytes"].to_numpy(zero_copy_only=False)
        needs_sort = np.fromiter(map(counter.unless_surplus, contents), object).astype(
            bool
        )
        duplicate_rows = np.flatnonzero(~needs_sort)
        yield _to_text_ranges(
            batch,
            duplicate_rows,
            0,
            batch["windows"].to_numpy()[duplicate_rows] + width - 1,
        )
        if needs_sort.any():
            candidates = batch.filter(needs_sort)
            pending = (
                candidates
                if pending is None
                else pa.concat_batches([pending, candidates])
            )
            buckets = pending["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield _find_duplicate_ranges(pending[:last_bucket_start], width)
            pending = pending[last_bucket_start:]
    if pending is not None:
        yield _find_duplicate_ranges(pending, width)


def _find_duplicate_ranges(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets in cache-sized chunks and return duplicate ranges."""
    data, offsets = byte_view(segments["bytes"])
    windows = segments["windows"].to_numpy()
    buckets = segments["bucket"].to_numpy()
    bucket_bounds = np.append(np.unique(buckets, return_index=True)[1], len(segments))
    is_duplicate = np.zeros(len(data) + 1, bool)
    for chunk in bounded_slices(np.diff(offsets[bucket_bounds]), _SORT_CHUNK_SIZE):
        start_row = bucket_bounds[chunk.start]
        end_row = bucket_bounds[chunk.stop]
        start, end = offsets[start_row], offsets[end_row]
        suffixes = concat_ranges(
            offsets[start_row:end_row] - start, windows[start_row:end_row]
        )
        is_duplicate[
            start + find_repeated_suffixes(data[start:end], suffixes, width)
        ] = True

    is_boundary = np.diff(is_duplicate, prepend=False)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    ends = bounds[1:][is_duplicate[bounds[:-1]]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _to_text_ranges(
        segments, rows, starts - offsets[rows], ends - offsets[rows] + width - 1
    )


def _to_text_ranges(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert segment-relative byte ranges to offsets in their source texts."""
    base = segments["start"].to_numpy()[rows]
    return _build_keyed_batch(segments, rows, start=base + starts, end=base + ends)
