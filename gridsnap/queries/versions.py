"""Reports on the program versions running on POS terminals and kiosks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridsnap.analytics import versions
from gridsnap.operators.pages import parse_reports
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.catalog import WorkingCopy, by_text
from gridsnap.sources.inputs import read_table, read_timetables, read_versions
from gridsnap.specs import VERSION_REPORTS


def version_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores per program version and day, with how far each version is behind the latest."""
    return versions.version_spread(read_versions(spark, data_dir))


def outdated_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive audit days on which each store ran an outdated program."""
    return versions.outdated_streaks(read_versions(spark, data_dir))


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily version tables into validity periods, then write and return the result."""
    periods = versions.version_timeline(read_versions(spark, data_dir))
    return WorkingCopy(spark, data_dir).publish(
        "version_periods", periods, by_text("report")
    )


def intraday_version_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outdated programs that were fixed during the day and are absent from daily tables."""
    return versions.find_intraday_fixes(
        parse_reports(read_data_dir_captures(spark, data_dir), VERSION_REPORTS)
    )


def contradicted_all_clears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each all-clear dialog is contradicted by the pages before and after it."""
    return versions.check_dialogs(
        parse_reports(read_data_dir_captures(spark, data_dir), VERSION_REPORTS)
    )


def daily_audit_verdict(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 1, 23),
    last: date = date(2024, 2, 27),
) -> DataFrame:
    """Compute a verdict per portal, version report and day, separating all-clear from unchecked."""
    return versions.compute_daily_verdicts(
        read_versions(spark, data_dir, days=(first, last)),
        read_table(spark, data_dir, "all_clear", days=(first, last)),
        read_timetables(spark, data_dir),
        first,
        last,
    )
