"""Pair the two feeds of each sync run as their captures arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import capture_sort_key, is_feed, is_report, upper_feed
from gridsnap.operators.history import RUN_KEY
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import has_failed
from gridsnap.schemas import BOOL, CAPTURES, LONG, TEXT, TIME, schema
from gridsnap.session import materialised
from gridsnap.sources.catalog import TableRoot, by_day
from gridsnap.sources.table import Layout, Table
from gridsnap.specs import SYNC, SYNC_FEEDS
from gridsnap.streaming.landing import StreamJob

_ATTEMPTS = Layout(
    schema(
        capture_id=LONG,
        portal_id=LONG,
        cut_off=TIME,
        captured_at=TIME,
        feed=TEXT,
        failed=BOOL,
    ),
    (by_day("cut_off"),),
    ("capture_id",),
    by_portal=True,
)
_RUNS = Layout(
    schema(
        portal_id=LONG,
        cut_off=TIME,
        attempts=LONG,
        mtran_capture_id=LONG,
        mstran_capture_id=LONG,
        state=TEXT,
    ),
    (by_day("cut_off"),),
    (*RUN_KEY, "attempts"),
    by_portal=True,
)


def sync_runs(tables: TableRoot) -> Table:
    """Return the stream's output table: one row per sync run."""
    return tables.table("sync_runs", _RUNS)


def sync_attempts(captures: DataFrame) -> DataFrame:
    """Return the captures that belong to a sync run, without their page content."""
    is_sync_attempt = (
        is_report([SYNC]) & is_feed(*SYNC_FEEDS) & F.col("cut_off").isNotNull()
    )
    metadata_cols = ["capture_id", "portal_id", "cut_off", "captured_at"]
    return captures.where(is_sync_attempt).select(
        *metadata_cols, upper_feed(), has_failed().alias("failed")
    )


def pair_feeds(attempts_df: DataFrame) -> DataFrame:
    """Return each run's latest successful capture per feed and its state (failed, complete or partial)."""

    def get_latest_capture_id(feed: str) -> Column:
        is_successful = (F.col("feed") == feed) & ~F.col("failed")
        return F.max(F.when(is_successful, capture_sort_key()))["capture_id"]

    mtran_capture_id, mstran_capture_id = map(get_latest_capture_id, SYNC_FEEDS)
    state = (
        F.when(F.bool_or("failed"), "failed")
        .when(mtran_capture_id.isNotNull() & mstran_capture_id.isNotNull(), "complete")
        .otherwise("partial")
    )
    return attempts_df.groupBy("portal_id", "cut_off").agg(
        F.count("*").alias("attempts"),
        *[
            get_latest_capture_id(feed).alias(f"{feed.lower()}_capture_id")
            for feed in SYNC_FEEDS
        ],
        state.alias("state"),
    )


def _attempts_table(tables: TableRoot) -> Table:
    return tables.table("sync_attempts", _ATTEMPTS)


def _process_batch(tables: TableRoot, batch: DataFrame) -> None:
    """Merge deduplicated attempts, then recompute the feed pairs of the affected runs."""
    attempts_table = _attempts_table(tables)
    with materialised(batch.distinct()) as batch:
        partition_filter = attempts_table.around(batch)
        run_keys_df = batch.select(*RUN_KEY).distinct()
        attempts_table.merge(batch, within=partition_filter)
        paired_df = pair_feeds(
            lookup(
                attempts_table.read(partition_filter), run_keys_df, RUN_KEY, "left_semi"
            )
        )
        sync_runs(tables).refresh(paired_df, run_keys_df, partition_filter)


RUN_PAIRS = StreamJob(
    CAPTURES, _process_batch, sync_attempts, keeps=(_attempts_table, sync_runs)
)
