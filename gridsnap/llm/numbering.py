"""Assign consecutive global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.arrays import lengths_to_offsets
from gridsnap.session import stored

MAX_BROADCAST_BLOCKS = 2_000_000

# Number of range partitions for the prefix sum when there are too many blocks to broadcast.
_NUM_RANGES = 1024
# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_RANK_BITS = 33


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return each `row` as a struct with its zero-based `number` in sort order, and the row count.

    Tied rows get consecutive numbers in arbitrary order and may span multiple partitions. The
    sorted rows are materialized so that the numbers stay stable if an executor is lost.
    """
    sort_keys = [*order_by, F.spark_partition_id()]
    key_cols = [f"key_{position}" for position in range(len(sort_keys))]
    keyed_df = df.select(F.struct("*"), *sort_keys).toDF("row", *key_cols)
    sorted_df = keyed_df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)
    ranked_df = sorted_df.select(
        "row",
        F.spark_partition_id().alias("task"),
        (F.monotonically_increasing_id() % (1 << _RANK_BITS)).alias("rank"),
    )
    return assign_global_ranks(stored(ranked_df, "numbered"), ["task"])


def assign_global_ranks(
    ranked_df: DataFrame,
    block_cols: Sequence[str],
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> tuple[DataFrame, int]:
    """Convert each per-block `rank` to a global `number` in block order; also return the row count.

    `ranked_df` must be materialized and its `block_cols` must be non-null. At most
    `max_broadcast_blocks` block offsets are broadcast; this limit does not affect the result.
    """
    sizes_df = ranked_df.groupBy(*block_cols).agg(F.count("*").alias("size"))
    offsets_df, total = _compute_block_offsets(
        sizes_df, block_cols, max_broadcast_blocks
    )
    joined_df = ranked_df.join(offsets_df, list(block_cols))
    numbered_df = joined_df.withColumn("number", F.col("block_start") + F.col("rank"))
    return numbered_df.drop("block_start", "rank"), total


def _compute_block_offsets(
    sizes_df: DataFrame, block_cols: Sequence[str], max_blocks: int
) -> tuple[DataFrame, int]:
    """Return each block's `block_start` (the exclusive prefix sum of `size`) and the total size.

    Above `max_blocks` blocks, sums run per range partition and only the range totals are collected.
    """
    collected = sizes_df.orderBy(*block_cols).limit(max_blocks + 1).toArrow()
    if len(collected) <= max_blocks:
        offsets = lengths_to_offsets(collected["size"].to_numpy())
        offsets_table = collected.select(block_cols).append_column(
            "block_start", pa.array(offsets[:-1])
        )
        return F.broadcast(sizes_df.sparkSession.createDataFrame(offsets_table)), int(
            offsets[-1]
        )

    ranges_df = sizes_df.repartitionByRange(min(max_blocks, _NUM_RANGES), *block_cols)
    ranges_df = stored(
        ranges_df.withColumn("range", F.spark_partition_id()), "block-sizes"
    )
    range_sizes_df = ranges_df.groupBy("range").agg(F.sum("size").alias("size"))
    range_offsets_df, total = _compute_block_offsets(
        range_sizes_df, ["range"], max_blocks
    )
    running_total = F.sum("size").over(Window.partitionBy("range").orderBy(*block_cols))
    block_start = (F.col("block_start") + running_total - F.col("size")).alias(
        "block_start"
    )
    return (
        ranges_df.join(range_offsets_df, "range").select(*block_cols, block_start),
        total,
    )
