"""Approximate aggregates from mergeable KLL and HyperLogLog sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.analytics.snapshots import filter_snapshot_rows
from gridsnap.functions.choices import has_store, upper_feed
from gridsnap.functions.times import day_of

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Gives a rank error of about 0.07% and uses at most 100 KB per group.
QUANTILE_SKETCH_SIZE = 4096
# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
DISTINCT_SKETCH_BITS = 14


def estimate_lag_percentiles(history: DataFrame) -> DataFrame:
    """Estimate median and tail lag per warehouse and feed. Each estimate is an observed value."""
    sketches = (
        history.where(F.col("lag_minutes").isNotNull())
        .groupBy("warehouse_code", upper_feed())
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("lag_minutes", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def build_daily_store_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct lagging stores per feed and day."""
    return (
        filter_snapshot_rows(history)
        .where(has_store())
        .groupBy("feed", day_of("cut_off").alias("day"))
        .agg(F.hll_sketch_agg("store_code", DISTINCT_SKETCH_BITS).alias("sketch"))
    )


def estimate_weekly_failing_stores(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores per day and trailing week using only the daily sketches."""
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("feed", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("day_stores"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_stores"),
        )
        .dropna(subset="day_stores")
    )
