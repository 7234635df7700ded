"""Snapshot analytics on the history: failure episodes, changes, spikes and point-in-time queries.

A snapshot is the set of rows with the same portal, feed (case-insensitive) and cut-off.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_store, is_feed
from gridsnap.functions.times import day_of, days, local_time_literal
from gridsnap.operators.joins import lookup
from gridsnap.operators.series import (
    count_of_rows,
    max_of,
    min_of,
    with_running_aggregates,
    aggregate_islands,
    sum_of,
    with_lead,
)
from gridsnap.session import checkpoint, repartition_by_source_size
from gridsnap.specs import FEEDS

SERIES_KEYS = ["portal_id", "feed"]
SNAPSHOT_KEYS = [*SERIES_KEYS, "cut_off"]


def filter_snapshot_rows(history: DataFrame) -> DataFrame:
    """Keep the rows that belong to a snapshot and normalize the feed to upper case."""
    return history.where(F.col("cut_off").isNotNull()).withColumn(
        "feed", F.upper("feed")
    )


def get_latest_snapshots(snapshot_rows: DataFrame) -> DataFrame:
    """Filter the output of `filter_snapshot_rows` to the latest snapshot per portal and feed.

    The latest snapshots fall on very few days, so all other days are pruned before the join.
    """
    latest = checkpoint(
        snapshot_rows.groupBy(SERIES_KEYS).agg(F.max("cut_off").alias("cut_off"))
    )
    latest_days = [
        day for (day,) in latest.select(day_of("cut_off")).distinct().collect()
    ]
    return lookup(
        snapshot_rows.where(day_of("cut_off").isin(latest_days)),
        latest,
        SNAPSHOT_KEYS,
        "left_semi",
    )


def get_snapshot_stores(history: DataFrame) -> DataFrame:
    """Return one row per snapshot and store, with the store's `max_lag`."""
    store_rows = filter_snapshot_rows(history).where(has_store())
    return store_rows.groupBy(*SNAPSHOT_KEYS, "store_code").agg(
        F.max("lag_minutes").alias("max_lag")
    )


def get_snapshot_intervals(history: DataFrame) -> DataFrame:
    """Return each snapshot with the `next_cut_off` of its portal and feed."""
    snapshots = filter_snapshot_rows(history).select(SNAPSHOT_KEYS).distinct()
    return with_lead(
        snapshots,
        SERIES_KEYS,
        ["cut_off"],
        day_of("cut_off"),
        "cut_off",
        "next_cut_off",
    )


def number_snapshots(history: DataFrame) -> DataFrame:
    """Return each snapshot with its `position` and `next_cut_off` within its portal and feed."""
    return with_running_aggregates(
        filter_snapshot_rows(history).select(SNAPSHOT_KEYS).distinct(),
        SERIES_KEYS,
        ["cut_off"],
        day_of("cut_off"),
        before={"position": count_of_rows()},
        after={"next_cut_off": min_of("cut_off")},
    )


def failure_episodes(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots that list a store, with its recovery time."""
    aggregates = {
        "first_cut_off": min_of("cut_off"),
        "last_cut_off": max_of("cut_off"),
        "snapshots": count_of_rows(),
        "max_lag": max_of("max_lag"),
        "following": max_of("next_cut_off"),
    }
    snapshot_stores = lookup(
        get_snapshot_stores(history), number_snapshots(history), SNAPSHOT_KEYS
    )
    episodes = aggregate_islands(
        snapshot_stores, [*SERIES_KEYS, "store_code"], "position", aggregates
    )
    recovered_at = F.when(
        F.col("following") > F.col("last_cut_off"), F.col("following")
    )
    return episodes.withColumn("recovered_at", recovered_at).drop("following")


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Count the stores that are newly behind, still behind or recovered since the prior snapshot.

    Each row is emitted for both its own snapshot and the next, so an aggregation can diff the two.
    """
    stacked = lookup(
        filter_snapshot_rows(history), get_snapshot_intervals(history), SNAPSHOT_KEYS
    ).selectExpr(
        *SERIES_KEYS,
        "store_code",
        "stack(2, cut_off, true, NULL, next_cut_off, false, cut_off) AS (cut_off, now, previous)",
    )
    stores = (
        repartition_by_source_size(
            stacked.dropna(subset="cut_off"), [*SNAPSHOT_KEYS, "store_code"], history
        )
        .groupBy(*SNAPSHOT_KEYS, "store_code")
        .agg(F.max("now").alias("now"), F.max("previous").alias("previous"))
    )
    is_behind = F.col("now") & has_store()
    was_behind = F.col("previous").isNotNull() & has_store()
    return stores.groupBy(SNAPSHOT_KEYS).agg(
        F.max("previous").alias("previous_cut_off"),
        F.count_if(is_behind & ~was_behind).alias("newly_behind"),
        F.count_if(is_behind & was_behind).alias("still_behind"),
        F.count_if(was_behind & ~is_behind).alias("recovered"),
    )


def get_store_lag_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the stores that were behind at `as_of`, with lag pivoted to one column per feed."""
    rows_as_of = filter_snapshot_rows(history).where(
        is_feed(*FEEDS) & (F.col("cut_off") <= local_time_literal(as_of))
    )
    feed_conditions = {feed: F.col("feed") == feed for feed in FEEDS}
    lag_cols = [
        F.max(F.when(condition, F.col("lag_minutes"))).alias(f"{feed.lower()}_lag")
        for feed, condition in feed_conditions.items()
    ]
    feeds_behind = sum(
        F.max(condition.cast("int")) for condition in feed_conditions.values()
    )
    store_rows = get_latest_snapshots(rows_as_of).where(has_store())
    return store_rows.groupBy("portal_id", "store_code").agg(
        *lag_cols, feeds_behind.alias("feeds_behind")
    )


def failure_spikes(
    history: DataFrame, window_days: int = 7, factor: int = 3, min_baseline: int = 10
) -> DataFrame:
    """Return snapshots whose store count exceeds `factor` times the trailing mean.

    Each snapshot is added to the baseline at its cut-off and expires `window_days` later, which
    turns the sliding window into a running sum.
    """
    store_counts = (
        filter_snapshot_rows(history)
        .groupBy(SNAPSHOT_KEYS)
        .agg(F.count_distinct(F.when(has_store(), F.col("store_code"))).alias("stores"))
    )
    is_expiry = F.col("leaving")
    sign = F.when(is_expiry, -1).otherwise(1)
    events = store_counts.withColumn(
        "leaving", F.explode(F.lit([False, True]))
    ).withColumn(
        "moment",
        F.when(is_expiry, F.col("cut_off") + days(window_days)).otherwise(
            F.col("cut_off")
        ),
    )
    aggregates = {
        "baseline_snapshots": sum_of(sign),
        "baseline_stores": sum_of(sign * F.col("stores")),
    }
    count = F.col("baseline_snapshots")
    total = F.col("baseline_stores")
    return (
        with_running_aggregates(
            events,
            SERIES_KEYS,
            ["moment", "leaving"],
            day_of("moment"),
            before=aggregates,
        )
        .where(
            ~is_expiry
            & (count >= min_baseline)
            & (F.col("stores") * count > factor * total)
        )
        .select(
            *SNAPSHOT_KEYS,
            "stores",
            count,
            F.try_divide(total, count).alias("baseline_mean"),
        )
    )
