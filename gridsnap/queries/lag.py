"""Reports on lagging stores, their locations and the duration of their lag."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridsnap.analytics import polling, sketches, snapshots, stalls, stores, warehouses
from gridsnap.operators.pages import parse_reports
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.catalog import WorkingCopy, by_day
from gridsnap.sources.inputs import read_table, read_versions
from gridsnap.specs import LAG_REPORTS


def lag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lagging stores by day and feed, with subtotals per warehouse and region."""
    return warehouses.lag_rollup(
        _read_history(spark, data_dir), read_table(spark, data_dir, "stores")
    )


def worst_stores_per_warehouse(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the stores most often reported as lagging in each warehouse."""
    return warehouses.worst_stores(_read_history(spark, data_dir), top)


def warehouse_incidents(
    spark: SparkSession, data_dir: str, *, min_stores: int = 5
) -> DataFrame:
    """Find periods when at least `min_stores` stores of one warehouse lagged at the same time."""
    return warehouses.warehouse_incidents(_read_history(spark, data_dir), min_stores)


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time that stores were OK, per warehouse and feed."""
    return warehouses.time_weighted_availability(
        read_table(spark, data_dir, "feed_status")
    )


def polling_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each outage in the portal readings and when a capture first reported it, if ever."""
    pages = parse_reports(read_data_dir_captures(spark, data_dir), LAG_REPORTS)
    return polling.find_polled_outages(
        read_table(spark, data_dir, "feed_status"), pages
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each store started lagging on a feed and when it recovered."""
    return snapshots.failure_episodes(_read_history(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the newly lagging, still lagging and recovered stores in each snapshot."""
    return snapshots.snapshot_changes(_read_history(spark, data_dir))


def lag_board_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2024, 2, 20, 14, 30),
) -> DataFrame:
    """Return the stores that were lagging at `as_of`, with the three feeds pivoted into columns."""
    history = read_table(spark, data_dir, "sync_history", days=(date.min, as_of.date()))
    return snapshots.get_store_lag_as_of(history, as_of)


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect snapshots whose store count exceeds three times the previous week's baseline."""
    return snapshots.failure_spikes(_read_history(spark, data_dir))


def lag_by_link_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lag by the network link type that each store had at the time."""
    kiosk_versions = read_table(spark, data_dir, "kiosk_versions")
    return stores.lag_by_link_type(_read_history(spark, data_dir), kiosk_versions)


def store_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one daily health record per store from all reports, partitioned by day."""
    scorecard = stores.build_daily_scorecard(
        _read_history(spark, data_dir),
        read_versions(spark, data_dir),
        read_table(spark, data_dir, "stores"),
    )
    return WorkingCopy(spark, data_dir).publish("scorecard", scorecard, by_day("day"))


def stall_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of stores linked, directly or transitively, by repeated simultaneous stalls."""
    return stalls.find_stall_clusters(_read_history(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag per warehouse and feed."""
    return sketches.estimate_lag_percentiles(_read_history(spark, data_dir))


def approx_weekly_failing_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct failing stores per day and trailing week from stored daily sketches."""
    daily_sketches = sketches.build_daily_store_sketches(_read_history(spark, data_dir))
    stored_sketches = WorkingCopy(spark, data_dir).publish(
        "store_sketches", daily_sketches, by_day("day")
    )
    return sketches.estimate_weekly_failing_stores(stored_sketches)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_history")
