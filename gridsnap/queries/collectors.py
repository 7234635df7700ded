"""Reports on collector health and the quality of the collected data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridsnap.analytics import collectors, quality
from gridsnap.operators.pages import parse_pages, parse_reports
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.inputs import read_table, read_timetables
from gridsnap.specs import LAG_REPORTS


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempt outcomes and maximum duration per collector and day."""
    return collectors.collector_health(
        parse_pages(read_data_dir_captures(spark, data_dir))
    )


def missed_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 2, 28),
    last: date = date(2024, 3, 1),
) -> DataFrame:
    """Find timetable slots for which a collector delivered no captures or only failed ones."""
    captures = read_table(spark, data_dir, "captures")
    return collectors.missed_slots(
        captures, read_timetables(spark, data_dir), first, last
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sequence of failed fetches and the attempt that ended it."""
    return collectors.retry_chains(read_table(spark, data_dir, "captures"))


def overtaken_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order captures that would overwrite newer ones if loaded in arrival order."""
    return collectors.overtaken_captures(read_table(spark, data_dir, "captures"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fetch failures by error signature, counting occurrences and affected portals."""
    return collectors.error_signatures(read_table(spark, data_dir, "captures"))


def frozen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale pages, where a portal served the same lag grid in consecutive runs."""
    return collectors.frozen_pages(
        parse_reports(read_data_dir_captures(spark, data_dir), LAG_REPORTS)
    )


def grid_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pages with header drift, which positional column mapping may load incorrectly."""
    return collectors.detect_header_drift(
        parse_pages(read_data_dir_captures(spark, data_dir))
    )


def reconcile_staging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed's staged rows match its latest snapshot in the history."""
    return quality.reconcile_staging(
        read_table(spark, data_dir, "sync_staging"),
        read_table(spark, data_dir, "sync_history"),
    )


def audit_history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the history per portal and day."""
    return quality.audit_history(
        read_table(spark, data_dir, "sync_history"),
        read_table(spark, data_dir, "stores"),
    )


def store_directory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores missing from the store directory or listed under another portal or warehouse."""
    return quality.detect_store_directory_drift(
        read_table(spark, data_dir, "sync_history"),
        read_table(spark, data_dir, "stores"),
    )
