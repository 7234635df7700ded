"""Skew-resistant window operations for series that may be too large for one task.

A window partitioned by series sends all rows of a high-volume portal or warehouse to a single task.
These operators split each series into ordered blocks, for example by hour. Windows run within each
block, and only one or two rows per block are brought together to combine the results. The output
matches that of a plain window, provided that `block` is non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ISLAND_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate. As a running total, it starts at zero."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def count_of_rows() -> MergeableAggregate:
    """Return a row count aggregate. As a running total, it gives the zero-based row index."""
    return sum_of(F.lit(1))


def max_of(value: Column | str) -> MergeableAggregate:
    """Return a max aggregate, which is null if there are no values."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    """Return a min aggregate, which is null if there are no values."""
    return MergeableAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    series_cols: Sequence[str],
    order: Sequence[str],
    block: Column,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over the rows strictly `before` or `after` each row in its series.

    `rows` is read twice, once for the rows and once for the block aggregates, so an
    expensive input should be checkpointed first.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]
    rows_with_block = rows.withColumn(
        "_block", F.struct(*series_cols, block.alias("_at"))
    )

    block_aggregates = rows_with_block.groupBy("_block").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs]
    )
    block_series_cols = [f"_block.{name}" for name in series_cols]
    cross_block_cols = []
    in_block_cols = []
    merged_cols = []
    for name, agg, direction in agg_specs:
        cross_block_window = _preceding_window(
            block_series_cols, [direction("_block._at")]
        )
        in_block_window = _preceding_window(
            ["_block"], [direction(column) for column in order]
        )
        cross_block_cols.append(
            agg.aggregate(name).over(cross_block_window).alias(f"_outside_{name}")
        )
        in_block_cols.append(
            agg.aggregate(agg.value).over(in_block_window).alias(f"_inside_{name}")
        )
        merged_cols.append(
            agg.merge(F.col(f"_outside_{name}"), F.col(f"_inside_{name}")).alias(name)
        )

    # Use a sort-merge join instead of a broadcast: the block aggregates grow with the data and
    # share the window's partitioning.
    cross_block_aggregates = block_aggregates.select("_block", *cross_block_cols).hint(
        "merge"
    )
    return (
        rows_with_block.select("*", *in_block_cols)
        .join(cross_block_aggregates, "_block")
        .select(*rows.columns, *merged_cols)
    )


def with_lead(
    rows: DataFrame,
    series_cols: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the next row's `value_col`, or null for the last row of a series.

    Unlike `with_running_aggregates`, this reads `rows` only once.
    """
    in_block_window = Window.partitionBy(*series_cols, "_block").orderBy(*order)
    is_first = F.row_number().over(in_block_window) == 1
    is_last = F.lead(F.lit(False), 1, True).over(in_block_window)
    flagged_rows = rows.withColumn("_block", block).withColumns(
        {
            output_col: F.lead(value_col).over(in_block_window),
            "_last": is_last,
            "_edge": is_first | is_last,
        }
    )
    boundary_window = _block_boundary_window(
        series_cols, F.col("_edge"), F.col("_block")
    ).orderBy(*order)
    next_value = F.when(
        F.col("_last"), F.lead(value_col).over(boundary_window)
    ).otherwise(F.col(output_col))
    return flagged_rows.select(*rows.columns, next_value.alias(output_col))


def aggregate_islands(
    rows: DataFrame,
    series_cols: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    block_size: int = ISLAND_BLOCK_SIZE,
) -> DataFrame:
    """Return one row of `aggregates` per island (maximal run of consecutive positions) in a series.

    Positions must be non-negative integers that are unique within a series.
    """
    position = F.col(position_col)
    in_block_window = Window.partitionBy(*series_cols, "_block").orderBy(position_col)
    partial_islands = (
        rows.withColumn("_block", position - position % block_size)
        .withColumn("_piece", position - F.row_number().over(in_block_window))
        .groupBy(*series_cols, "_block", "_piece")
        .agg(
            F.min(position_col).alias("_from"),
            F.max(position_col).alias("_to"),
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()],
        )
    )
    start, end = F.col("_from"), F.col("_to") + 1
    is_boundary = (start % block_size == 0) | (end % block_size == 0)
    # Contiguous partial islands have the same number of missing positions before them.
    boundary_window = Window.partitionBy(*series_cols, "_group").orderBy("_from")
    missing_count = end - F.sum(end - start).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_islands.withColumn("_group", F.when(~is_boundary, F.col("_block")))
        .withColumn("_stretch", missing_count)
        .groupBy(*series_cols, "_group", "_stretch")
        .agg(*[agg.aggregate(name).alias(name) for name, agg in aggregates.items()])
        .drop("_group", "_stretch")
    )


def _preceding_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _block_boundary_window(
    series_cols: Sequence[str], is_boundary: Column, block: Column
) -> WindowSpec:
    """Return a window partitioning boundary rows by series, and other rows by series and block."""
    return Window.partitionBy(*series_cols, F.when(~is_boundary, block))
