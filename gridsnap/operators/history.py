"""Build, roll back, expire and compact the snapshot history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions import times
from gridsnap.functions.choices import is_feed, is_report, upper_feed
from gridsnap.operators.joins import lookup
from gridsnap.operators.records import extract_lag_records, split_rejects
from gridsnap.operators.replacement import drop_superseded
from gridsnap.specs import INVENTORY, SYNC, SYNC_FEEDS

RETENTION_DAYS = 30
RUN_KEY = ("portal_id", "cut_off")


def build_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Build history rows from valid lag rows matching their page's feed, with the run's cut-off."""
    accepted, _ = split_rejects(pages)
    return accepted.withColumnRenamed("report", "origin").drop("status")


def build_load_time_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Build one snapshot per lag page from all its valid rows, with the load time as cut-off."""
    records = extract_lag_records(pages).withColumn(
        "cut_off", times.truncate_to_second("captured_at")
    )
    return records.withColumnRenamed("report", "origin").drop("status")


def build_staging_snapshot(staging: DataFrame, run_time: datetime) -> DataFrame:
    """Convert all staged rows to history rows, with `run_time` as the cut-off."""
    cut_off = times.truncate_to_second(times.local_time_literal(run_time))
    return staging.withColumns({"cut_off": cut_off, "origin": F.lit("staging")}).drop(
        "status"
    )


def is_staging_snapshot(run_time: datetime) -> Column:
    """Whether a history row came from `build_staging_snapshot` at `run_time`."""
    cut_off = times.truncate_to_second(times.local_time_literal(run_time))
    return (F.col("origin") == "staging") & (F.col("cut_off") == cut_off)


def is_sync_failure() -> Column:
    """Whether a capture is a failed sync fetch with a `cut_off` that identifies its run."""
    return (
        is_report([SYNC])
        & (F.col("outcome") == "failed")
        & F.col("cut_off").isNotNull()
    )


def filter_sync_failures(pages: DataFrame) -> DataFrame:
    """Return the failed sync captures with a `cut_off` that identifies their run."""
    return pages.where(is_sync_failure())


def rollback_failures(history: DataFrame, failures: DataFrame) -> DataFrame:
    """Roll back the rows a sync run had written when it failed, keeping those written later.

    Inventory is a separate run, so its loads are kept even if they happen to share the cut-off.
    """
    is_inventory = F.col("origin").eqNullSafe(INVENTORY.report)
    return drop_superseded(
        history, failures, {name: F.col(name) for name in RUN_KEY}, is_inventory
    )


def drop_failed_runs(history: DataFrame, failures: DataFrame) -> DataFrame:
    """Drop both sync feeds of every failed run, including rows written after the failure."""
    return lookup(
        history,
        _get_distinct_runs(failures),
        RUN_KEY,
        "left_anti",
        where=is_feed(*SYNC_FEEDS),
    )


def rollback_snapshot(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop rows matching the (`portal_id`, `cut_off`) pairs in `runs`, across all feeds."""
    return lookup(history, _get_distinct_runs(runs), RUN_KEY, "left_anti")


def get_latest_sync_runs(history: DataFrame) -> DataFrame:
    """Return each portal's latest cut-off across the sync feeds."""
    sync_rows = history.where(is_feed(*SYNC_FEEDS) & F.col("cut_off").isNotNull())
    return sync_rows.groupBy("portal_id").agg(F.max("cut_off").alias("cut_off"))


def retention_horizon(as_of: datetime, days: int) -> datetime:
    """Return the oldest cut-off within the retention period."""
    if days < 0:
        raise ValueError(f"the retention must not be negative, got {days} days")
    return as_of - timedelta(days=days)


def expire_snapshots(
    history: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop rows strictly older than the retention horizon. Null cut-offs never expire."""
    horizon = times.local_time_literal(retention_horizon(as_of, days))
    return history.where(F.col("cut_off").isNull() | (F.col("cut_off") >= horizon))


def expire_behind_loads(
    history: DataFrame, loads: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire each portal's rows as of its latest load. Portals without a load keep all rows."""
    horizon = times.truncate_to_second(F.max("captured_at")) - times.days(days)
    horizons = loads.groupBy("portal_id").agg(horizon.alias("horizon"))
    is_expired = F.col("cut_off") < F.col("horizon")
    return lookup(history, horizons, ["portal_id"], "left_anti", where=is_expired)


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Keep the latest row per store and snapshot, with the original row count in `copies`."""
    latest = F.max(F.struct("server_ts", "lag_minutes", "trx_ts", "warehouse_code"))
    return (
        history.dropna(subset="cut_off")
        .groupBy("portal_id", upper_feed(), "cut_off", "store_code")
        .agg(latest.alias("best"), F.count("*").alias("copies"))
        .select("portal_id", "feed", "cut_off", "store_code", "best.*", "copies")
    )


def summarise_snapshots(history: DataFrame) -> DataFrame:
    """Return each snapshot's row count and maximum lag. Null cut-offs form one group per feed."""
    return history.groupBy("portal_id", upper_feed(), "cut_off").agg(
        F.count("*").alias("row_count"), F.max("lag_minutes").alias("max_lag")
    )


def _get_distinct_runs(df: DataFrame) -> DataFrame:
    return df.select(*RUN_KEY).dropna().distinct()
