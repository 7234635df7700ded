"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Rows are numbered in a given sort order. A keyed Feistel network permutes the row numbers, using
cycle walking whenever a result is out of range (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). The permuted positions are assigned to shards round-robin, so the mapping between
row number and (shard, slot) can be computed arithmetically in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.arrays import mix64
from gridsnap.llm.corpus import unique_column_name
from gridsnap.llm.numbering import assign_row_numbers


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in `[0, size)`, determined by `seed`."""

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers; slot `i` of shard `s` is position `i * shards + s`."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = mix64(np.full(self.rounds, self.seed % (1 << 64), np.uint64))
        return mix64(seeds + np.arange(1, self.rounds + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 up to {self.size} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        # Swapping the halves once more makes the network its own inverse under reversed keys.
        return (right << half_bits) | left


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `row_number` (sorted by `order`), `shard` and `slot` within the shard.

    Slots are contiguous from 0 and shard sizes differ by at most one row. The result depends only
    on the sort order, seed and shard count, not on input partitioning. Nulls sort first. Tied rows,
    including duplicates, get distinct positions but may swap them between runs. Existing columns
    with any of the three output names are overwritten. Empty input produces empty output. Every
    row takes one slot, regardless of text length.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = assign_row_numbers(df, order)
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    temp_col = unique_column_name(df, "place")
    permuted = numbered.select(
        "row.*", F.struct("number", permute("number").alias("position")).alias(temp_col)
    )
    position = F.col(temp_col).position
    return permuted.withColumns(
        {
            "row_number": F.col(temp_col).number,
            "shard": (position % n_shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(n_shards)),
        }
    ).drop(temp_col)


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows to a new Parquet dataset partitioned by `shard`.

    Reading a shard's files in name order yields its rows in slot order. A large shard can be
    written by multiple tasks.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
