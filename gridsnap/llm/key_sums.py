"""Count integer keys across a corpus and sum lookup table values over each row's keys.

A document contains thousands of keys, such as n-grams or token pairs, and a few keys occur in almost
every document. Exploding to one row per document and key would produce a heavily skewed table many
times larger than the corpus, so tasks pre-aggregate their counts before the shuffle. For lookups, a
bounded set of the most frequent keys is broadcast as a sorted array and only rare keys are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.arrays import (
    list_array,
    lengths_to_offsets,
    struct_array,
    text_slices,
)
from gridsnap.session import stored

MAX_BROADCAST_KEYS = 2_000_000

# A task flushes its partial counts when more than this many keys remain after merging.
_KEYS_IN_TASK = 1 << 21


@dataclass(frozen=True)
class KeyBags:
    """Flattened 64-bit `keys` for a batch of rows, with the number of keys per row in `sizes`."""

    keys: np.ndarray
    sizes: np.ndarray


# Extracts keys from equal-length columns. The first is text or binary and is a proxy for row size.
KeyReader = Callable[..., KeyBags]


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices bounded by the size of the first column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*chunk) for chunk in _slice_columns(columns)])

    return F.arrow_udf(apply_to_slices, return_type)


def count_keys(rows: DataFrame, key_reader: KeyReader) -> DataFrame:
    """Return each `key` that `key_reader` extracts from `rows`, with its frequency as `uses`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for columns in _slice_columns(batch.columns):
                buffer.append(np.unique(key_reader(*columns).keys, return_counts=True))
                if sum(len(keys) for keys, _ in buffer) > 2 * _KEYS_IN_TASK:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0][0]) > _KEYS_IN_TASK:
                        yield from _as_batches(*buffer.pop())
        if buffer:
            yield from _as_batches(*_merge_counts(buffer))

    partial_counts_df = rows.mapInArrow(count_partition, "key long, uses long")
    return partial_counts_df.groupBy("key").agg(F.sum("uses").alias("uses"))


def sum_values(
    rows: DataFrame,
    input_cols: Sequence[str],
    key_reader: KeyReader,
    table: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace `input_cols` with the sums of the lookup table's values over each row's keys.

    `table` must be materialized and have one row per `key`, with its frequency in `uses`. Its other
    columns are the values to sum and must be integers. Missing keys contribute zero. At most
    `max_broadcast_keys` keys are broadcast; this limit does not affect the result.
    """
    value_cols = [name for name in table.columns if name not in ("key", "uses")]
    passthrough_cols = [name for name in rows.columns if name not in input_cols]
    is_frequent, has_rare_keys = _build_frequent_key_filter(table, max_broadcast_keys)
    frequent_table = (
        table.where(is_frequent).select("key", *value_cols).toArrow().sort_by("key")
    )
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent_table.columns]
    )

    def sum_frequent_values(*columns: pa.Array) -> pa.Array:
        bags, (frequent_keys, *values) = key_reader(*columns), broadcast_lookup.value
        encoded = pa.array(bags.keys).dictionary_encode()
        positions, found = find_sorted(frequent_keys, encoded.dictionary.to_numpy())
        indices = encoded.indices.to_numpy()
        row_offsets = lengths_to_offsets(bags.sizes)

        def sum_per_row(matched_values: np.ndarray) -> np.ndarray:
            values_by_key = np.zeros(len(found), np.int64)
            values_by_key[found] = matched_values
            return np.diff(lengths_to_offsets(values_by_key[indices])[row_offsets])

        sums = {
            name: sum_per_row(column[positions])
            for name, column in zip(value_cols, values)
        }
        rare_positions = np.flatnonzero(~found[indices])
        rare_counts = np.diff(np.searchsorted(rare_positions, row_offsets))
        return struct_array(
            **sums, rare=list_array(rare_counts, pa.array(bags.keys[rare_positions]))
        )

    fields = "".join(f"{name}: bigint, " for name in value_cols)
    sums = make_sliced_udf(sum_frequent_values, f"struct<{fields}rare: array<bigint>>")(
        *input_cols
    )
    sums_df = rows.select(*passthrough_cols, sums.alias("sums")).select(
        *passthrough_cols, "sums.*"
    )
    if has_rare_keys:
        sums_df = _add_rare_key_sums(sums_df, table.where(~is_frequent), value_cols)
    return sums_df.select(*passthrough_cols, *value_cols)


def find_sorted(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted array `known`, returning match positions and a match mask over `keys`."""
    positions = np.searchsorted(known, keys)
    found = positions < len(known)
    found[found] = known[positions[found]] == keys[found]
    return positions[found], found


def _build_frequent_key_filter(table: DataFrame, limit: int) -> tuple[Column, bool]:
    """Return a filter for up to `limit` of the most frequent keys, and whether it excludes any."""
    frequency_bucket = F.floor(4 * F.log2("uses"))
    for bucket, n_keys in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= n_keys
        if limit < 0:
            return frequency_bucket > bucket, True
    return F.lit(True), False


def _add_rare_key_sums(
    sums_df: DataFrame, table: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    # Materialize so that the generated row ids stay stable if an executor is lost.
    sums_df = stored(
        sums_df.withColumn("row", F.monotonically_increasing_id()), "partial-sums"
    )
    matched_df = sums_df.select("row", F.explode("rare").alias("key")).join(
        table, "key"
    )
    rare_sums_df = matched_df.groupBy("row").agg(
        F.struct([F.sum(n).alias(n) for n in value_cols]).alias("rest")
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("rest")[name]) for name in value_cols
    }
    return sums_df.join(rare_sums_df, "row", "left").withColumns(totals)


def _slice_columns(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    return (
        [column[row_slice] for column in columns]
        for row_slice in text_slices(columns[0])
    )


def _merge_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    unique_keys, group_sizes = np.unique(keys[order], return_counts=True)
    return unique_keys, np.diff(
        lengths_to_offsets(counts[order])[lengths_to_offsets(group_sizes)]
    )


def _as_batches(keys: np.ndarray, uses: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table({"key": keys, "uses": uses}).to_batches(1 << 16)
