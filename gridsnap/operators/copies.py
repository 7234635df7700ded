"""Deduplicate captures without shuffling their page content.

File readers tag each row with a `delivery` id derived from its file path and row index. An id-only
scan then selects one delivery per duplicated capture. Duplicates are rare, so the selection is
broadcast and tasks drop the other copies before parsing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.operators.joins import lookup
from gridsnap.session import Metrics, compact, ensure_parallelism, stored

DELIVERY = "delivery"

# Maximum number of captures to broadcast, at three numeric values each.
BROADCAST_CAPTURES = 2_000_000
# Larger sets are broadcast as a blocked Bloom filter: each id sets a few bits in one 64-bit word.
_IDS_PER_WORD = 6
_BITS_PER_ID = 4
_MOST_WORDS = 2_000_000


def with_delivery(scan: DataFrame) -> DataFrame:
    """Tag each row of a Parquet scan with a hash of its file path and row index.

    A hash is sufficient because it is only compared between duplicates of the same capture.
    """
    return scan.withColumn(
        DELIVERY, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Keep one row per capture using a shuffle. Each task first deduplicates map-side."""
    return captures.dropDuplicates(["report", "capture_id"])


def deduplicate_and_read(
    captures: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the row-wise transformation `parse` to one copy of each capture.

    If duplicates share a delivery id or are too many to broadcast, fall back to parsing every copy
    and deduplicating the results with a shuffle.
    """
    if DELIVERY not in captures.columns:
        return deduplicate_captures(parse(captures))
    ids = compact(captures.select("capture_id", delivery(captures)))
    duplicates = (
        ids.groupBy("capture_id").agg(*dedup_aggregates()).where(F.col("_copies") > 1)
    )
    metrics = Metrics(listed=F.count("*"), alike=F.count_if("_alike"))
    duplicates = stored(metrics.watch(duplicates), "copies")
    stats = metrics.of(duplicates)
    rows = ensure_parallelism(captures)
    if stats["alike"] or stats["listed"] > BROADCAST_CAPTURES:
        return deduplicate_captures(parse(rows.drop(DELIVERY)))
    return parse(filter_chosen_copies(rows, F.broadcast(duplicates), "left"))


def delivery(captures: DataFrame) -> Column:
    """Return each row's delivery id, defaulting to 0 if it is null or the column is missing."""
    return (F.zeroifnull(DELIVERY) if DELIVERY in captures.columns else F.lit(0)).alias(
        DELIVERY
    )


def dedup_aggregates() -> list[Column]:
    """Aggregate a capture's delivery ids: count (`_copies`), min (`_chosen`), any tie (`_alike`)."""
    return [
        F.count(DELIVERY).alias("_copies"),
        F.min(DELIVERY).alias("_chosen"),
        (F.count_distinct(DELIVERY) < F.count(DELIVERY)).alias("_alike"),
    ]


def filter_chosen_copies(
    captures: DataFrame, choices: DataFrame, how: str
) -> DataFrame:
    """Join captures to `choices` on `capture_id` and drop all duplicates but the chosen copy."""
    joined = lookup(captures, choices.drop("_copies", "_alike"), ["capture_id"], how)
    should_keep = F.col("_chosen").isNull() | (F.col("_chosen") == delivery(captures))
    return joined.where(should_keep).drop("_chosen", DELIVERY)


def bloom_filter_captures(
    captures: DataFrame, listed: DataFrame, count: int
) -> DataFrame:
    """Filter captures with a Bloom filter of the `count` ids in `listed`, without shuffling pages.

    There are no false negatives. The false positive rate is about 1%, and rises once the filter
    reaches its maximum size.
    """
    id_hash = F.xxhash64(F.col("capture_id").cast("long"))
    num_words = min(count // _IDS_PER_WORD + 1, _MOST_WORDS)
    word_idx = F.pmod(F.shiftright(id_hash, 6 * _BITS_PER_ID), num_words)
    bit_positions = (
        F.pmod(F.shiftright(id_hash, 6 * i), 64).cast("int")
        for i in range(_BITS_PER_ID)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = listed.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return captures.join(F.broadcast(bloom_filter), might_contain, "left_semi")
