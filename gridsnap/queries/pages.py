"""Queries that parse and validate captured pages and report their errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridsnap.functions.time_formats import DEFAULT_FORMATS
from gridsnap.functions.times import format_cut_off, in_active_hours
from gridsnap.operators import records, timetable
from gridsnap.operators.copies import deduplicate_captures, deduplicate_and_read
from gridsnap.operators.errors import digest_alerts
from gridsnap.operators.pages import extract_grid, parse_pages, parse_reports
from gridsnap.operators.time_inference import summarise_formats, extract_time_rows
from gridsnap.plans import triage
from gridsnap.session import stored, work_folder
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.catalog import WorkingCopy
from gridsnap.sources.inputs import read_table, read_timetables
from gridsnap.sources.log_files import read_log_files, write_log_files
from gridsnap.specs import KIOSK, LAG_REPORTS, POS, SYNC, VERSION_REPORTS, ReportSpec


def extract_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned cell text of every grid row, including pages with an error or dialog."""
    grids = deduplicate_and_read(read_data_dir_captures(spark, data_dir), extract_grid)
    return records.explode_grid_rows(grids).select(
        "capture_id", "row_no", "report", "cells"
    )


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return each capture's outcome, which determines how it is applied to the tables."""
    tables = WorkingCopy(spark, data_dir)
    triage.log_captures(tables, read_data_dir_captures(spark, data_dir))
    capture_log = tables["capture_log"].read()
    return capture_log.select(
        "capture_id", "portal_id", "report", "outcome", "cell_rows"
    )


def parse_lag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all sync and inventory pages into typed records with capture ID and row number."""
    pages = parse_reports(read_data_dir_captures(spark, data_dir), LAG_REPORTS)
    return records.extract_lag_records(pages).select(
        "capture_id", "row_no", *SYNC.names
    )


def parse_pos_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from every accepted POS page, not just the latest per day."""
    return _version_records(spark, data_dir, POS)


def parse_kiosk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from every accepted kiosk page, not just the latest per day."""
    return _version_records(spark, data_dir, KIOSK)


def portal_time_formats(
    spark: SparkSession, data_dir: str, *, candidates: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """List matching time formats per portal, report and day, and the cells that rule out others."""
    time_rows = extract_time_rows(parse_pages(read_data_dir_captures(spark, data_dir)))
    return summarise_formats(stored(time_rows, "time-cells"), candidates)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lag rows and return them with their cells and rejection reason."""
    tables = WorkingCopy(spark, data_dir)
    triage.quarantine_rows(tables, read_data_dir_captures(spark, data_dir))
    return tables["quarantine"].read()


def validate_version_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each POS and kiosk page as a whole and report the row that caused any rejection."""
    return records.validate_pages(
        parse_reports(read_data_dir_captures(spark, data_dir), VERSION_REPORTS)
    )


def build_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of every failed fetch, dialog, missing grid, rejected row and rejected page."""
    tables = WorkingCopy(spark, data_dir)
    triage.log_errors(tables, read_data_dir_captures(spark, data_dir))
    return tables["error_log"].read()


def build_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an alert with a title for every error that matches a route and return the outbox."""
    tables = WorkingCopy(spark, data_dir, "alert_routes")
    triage.queue_alerts(tables, read_data_dir_captures(spark, data_dir))
    return tables["alerts"].read()


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outbox into one alert per portal, error type and hour."""
    return digest_alerts(build_alert_outbox(spark, data_dir))


def export_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the error log as a text log per portal and return the written lines."""
    log_dir = work_folder(spark, "logs")
    write_log_files(build_error_log(spark, data_dir), log_dir)
    return read_log_files(spark, log_dir)


def assign_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each capture a timetable slot and cut-off, and flag whether it is in active hours."""
    timetables = read_timetables(spark, data_dir)
    captures = deduplicate_captures(read_table(spark, data_dir, "captures"))
    return timetable.assign_slots(captures, timetables).select(
        "capture_id",
        "slot_ts",
        "cut_off",
        format_cut_off("cut_off").alias("cut_off_label"),
        in_active_hours("captured_at").alias("in_active_hours"),
    )


def _version_records(spark: SparkSession, data_dir: str, spec: ReportSpec) -> DataFrame:
    typed_records = records.extract_report_records(
        parse_reports(read_data_dir_captures(spark, data_dir), [spec]), spec
    )
    return typed_records.select(
        "capture_id", "row_no", "portal_id", *spec.names, "loaded_at"
    )
