"""Queries that run the load jobs on a working copy of the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsnap.operators.history import summarise_snapshots
from gridsnap.operators.joins import union_all
from gridsnap.plans import carrying, loads, repair
from gridsnap.plans.custom import load_report
from gridsnap.schemas import SYNC_HISTORY, SYNC_STAGING
from gridsnap.session import checkpoint
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.catalog import WorkingCopy
from gridsnap.specs import KIOSK, LAG_REPORTS, ReportSpec

# Example user-defined spec for the kiosk report that rejects invalid rows, not whole pages.
LENIENT_KIOSK_SPEC = {
    "report": "kiosk",
    "grid_id": "GridView13",
    "columns": [asdict(column) for column in KIOSK.columns],
    "error_policy": "row",
    "replace_key": ["portal", "day"],
}
# Example user-defined rules for portals that add a column and use day-first timestamps.
LENIENT_RULES = {"ignore_extra_cells": True, "time_formats": ["dd/MM/yyyy HH:mm"]}


def load_sync_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sync pages, roll back failed runs and return the history."""
    tables = WorkingCopy(spark, data_dir, "sync_history", "sync_staging")
    loads.load_sync(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_history"].read()


def load_inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inventory pages under their own cut-offs and return the history."""
    tables = WorkingCopy(
        spark, data_dir, "sync_history", "sync_staging", "alert_routes"
    )
    loads.load_inventory(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_history"].read()


def load_carried_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lag pages, carrying staged rows forward for empty grids, and return the history."""
    tables = WorkingCopy(spark, data_dir, "sync_history", "sync_staging")
    loads.load_lag(tables, read_data_dir_captures(spark, data_dir), carry_forward=True)
    is_carried = F.col("carried").eqNullSafe(True).alias("carried")
    return tables["sync_history"].scan().select(*SYNC_HISTORY.names, is_carried)


def load_pos_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each day with its latest page and return the daily POS table."""
    tables = WorkingCopy(spark, data_dir, "pos_versions", "all_clear", "alert_routes")
    loads.load_pos_versions(tables, read_data_dir_captures(spark, data_dir))
    return tables["pos_versions"].read()


def load_kiosk_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each day with its latest page and return the daily kiosk table."""
    tables = WorkingCopy(spark, data_dir, "kiosk_versions", "all_clear", "alert_routes")
    loads.load_kiosk_versions(tables, read_data_dir_captures(spark, data_dir))
    return tables["kiosk_versions"].read()


def run_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four reports and return row counts for all seven tables by portal and day."""
    tables = WorkingCopy(spark, data_dir, *loads.STORED_TABLES, "alert_routes")
    loads.run_cycle(tables, read_data_dir_captures(spark, data_dir))
    return loads.count_rows(tables)


def run_carried_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three cycles on out-of-order captures and return the row counts after each.

    Each run adds the captures that landed in the next 20 seconds of every minute. Carry-forward is
    disabled in the first run; the other two enable it and also backfill earlier pages.
    """
    tables = WorkingCopy(spark, data_dir, *loads.STORED_TABLES, "alert_routes")
    counts_by_run = []
    for run_no in (1, 2, 3):
        captures = read_data_dir_captures(spark, data_dir).where(
            F.second("landed_at") < 20 * run_no
        )
        loads.run_cycle(tables, captures, carry_forward=run_no > 1)
        row_counts = checkpoint(loads.count_rows(tables, carried_rows=F.col("carried")))
        counts_by_run.append(row_counts.select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(counts_by_run)


def staging_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row ever staged, with the loads that inserted and deleted it and their times."""
    tables = WorkingCopy(spark, data_dir, "sync_staging")
    loads.load_lag(tables, read_data_dir_captures(spark, data_dir), carry_forward=True)
    return tables["staging_versions"].read().drop("entry")


def staging_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2024, 2, 28, 12)
) -> DataFrame:
    """Return the staged rows as of `moment`, each with the ID of its source capture."""
    tables = WorkingCopy(spark, data_dir, "sync_staging")
    loads.refresh_staging(tables, read_data_dir_captures(spark, data_dir))
    return carrying.read_staging_as_of(tables, moment).select(
        *SYNC_STAGING.names, "capture_id"
    )


def reprocess_rejected_rows(
    spark: SparkSession, data_dir: str, *, rules: Mapping = LENIENT_RULES
) -> DataFrame:
    """Reprocess rejected rows with more lenient rules and return the outcome for each row."""
    tables = WorkingCopy(
        spark,
        data_dir,
        "sync_history",
        "sync_staging",
        "pos_versions",
        "kiosk_versions",
    )
    loads.load_records(tables, read_data_dir_captures(spark, data_dir))
    repair.reprocess_rejects(tables, rules)
    return repair.repair_report(tables)


def load_sync_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sync pages captured in active hours, apply 30-day retention and return the history."""
    tables = WorkingCopy(spark, data_dir, "sync_history", "sync_staging")
    loads.load_sync_with_retention(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_history"].read()


def load_by_timetable(
    spark: SparkSession, data_dir: str, *, reports: Sequence[ReportSpec] = LAG_REPORTS
) -> DataFrame:
    """Load captures on each portal's timetable and return the new history rows with their slots."""
    tables = WorkingCopy(
        spark, data_dir, "sync_history", "sync_staging", "portals", "timetable_slots"
    )
    loads.load_by_timetable(tables, read_data_dir_captures(spark, data_dir), reports)
    new_rows = tables["sync_history"].scan().where("slot_ts IS NOT NULL")
    return new_rows.select(*SYNC_HISTORY.names, "slot_ts")


def replay_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop failed sync runs, load their retries and summarise the resulting snapshots."""
    tables = WorkingCopy(spark, data_dir, "sync_history")
    loads.replay_failed_runs(tables, read_data_dir_captures(spark, data_dir))
    return summarise_snapshots(tables["sync_history"].read())


def merge_recaptured_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each snapshot from its latest captured page and return the history."""
    tables = WorkingCopy(spark, data_dir, "sync_history")
    loads.merge_recaptured(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_history"].read()


def refresh_feed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each loaded feed with its latest page and return the staging table."""
    tables = WorkingCopy(spark, data_dir, "sync_staging")
    loads.refresh_staging(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_staging"].read()


def replace_whole_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all feeds of each portal with its latest sync page and return the staging table."""
    tables = WorkingCopy(spark, data_dir, "sync_staging")
    loads.replace_staging(tables, read_data_dir_captures(spark, data_dir))
    return tables["sync_staging"].read()


def load_report_from_spec(
    spark: SparkSession, data_dir: str, *, spec: Mapping = LENIENT_KIOSK_SPEC
) -> DataFrame:
    """Load the report defined by `spec` into an empty table and return its records."""
    return load_report(
        WorkingCopy(spark, data_dir), read_data_dir_captures(spark, data_dir), spec
    ).read()
