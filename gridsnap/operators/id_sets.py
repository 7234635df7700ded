"""Compact sets of capture ids, using about one bit per id.

Ids are grouped into blocks of 32,768, matching Spark's bitmap buckets. Each block is stored as a
bitmap, or as an array of positions if it is sparse enough for that to be smaller, so sparse ids
take no more space than they would in a plain column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.operators.joins import lookup

_MAX_SPARSE_BLOCK_SIZE = 128


def encode_id_blocks(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Encode `capture_id`s as a `bitmap` or `positions`, grouped by `group_keys` and `block`."""
    position = F.bitmap_bit_position("capture_id")
    bitmap = F.bitmap_construct_agg(position)
    is_dense = F.bitmap_count(bitmap) > _MAX_SPARSE_BLOCK_SIZE
    return df.groupBy(
        *group_keys, F.bitmap_bucket_number("capture_id").alias("block")
    ).agg(
        F.when(is_dense, bitmap).alias("bitmap"),
        F.when(~is_dense, F.sort_array(F.collect_set(position.cast("int")))).alias(
            "positions"
        ),
    )


def block_cardinality() -> Column:
    """Return the number of ids in a block."""
    return F.coalesce(F.bitmap_count("bitmap"), F.array_size("positions"))


def join_id_blocks(
    df: DataFrame, blocks: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Join each row to the blocks that match the join keys in `on` and contain its `capture_id`."""
    position = F.bitmap_bit_position("capture_id").cast("int")
    byte = F.substring(F.col("bitmap"), F.shiftright(position, 3) + 1, 1)
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8)
    contains_id = F.coalesce(bit == 1, F.array_contains("positions", position))
    join_keys = {**on, "block": F.bitmap_bucket_number("capture_id")}
    return lookup(df, blocks, join_keys, where=contains_id).drop("bitmap", "positions")
