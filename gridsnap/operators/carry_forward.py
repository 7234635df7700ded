"""Carry staged rows forward as snapshots for lag grids that have no rows, not even a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.operators.pages import is_load
from gridsnap.operators.records import extract_lag_records
from gridsnap.operators.staging_versions import (
    close_versions,
    build_load_timelines,
    open_versions,
    read_as_of,
)
from gridsnap.schemas import SYNC_HISTORY
from gridsnap.session import checkpoint
from gridsnap.specs import LAG_REPORTS

# The columns needed to place a capture on its feed's timeline and carry rows forward for it.
CAPTURE_COLUMNS = (
    "capture_id",
    "portal_id",
    "report",
    "feed",
    "cut_off",
    "captured_at",
    "outcome",
)


def is_blank() -> Column:
    """Whether a page's grid has no rows at all."""
    return F.col("outcome") == "no_rows"


def meets_staging() -> Column:
    """Whether a capture writes to staging (a lag load) or reads from it (a blank lag page)."""
    return is_report(LAG_REPORTS) & (is_load() | is_blank())


def build_carry_forward_rows(
    versions: DataFrame, captures: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Build history rows from staging as of each blank capture, using that capture's cut-off.

    Each row inherits its blank page's lineage, so a failed run rolls it back like any other row.
    `source_capture_id` and `source_entry` identify the version it was copied from.
    """
    staged = read_as_of(
        versions, captures.where(is_blank()).select(*CAPTURE_COLUMNS), timelines
    )
    return staged.select(
        "reader.capture_id",
        F.col("capture_id").alias("source_capture_id"),
        *(
            f"reader.{name}" if name == "cut_off" else name
            for name in SYNC_HISTORY.names
        ),
        F.col("entry").alias("source_entry"),
        "reader.captured_at",
        F.col("reader.report").alias("origin"),
        F.lit(True).alias("carried"),
    )


def carry_forward(pages: DataFrame, staging: DataFrame) -> DataFrame:
    """For each `no_rows` page, return its feed's staged rows as of the capture time.

    `staging` is the table's state before the first page. `source_capture_id` identifies the load
    that staged a row, and is null for rows that come from `staging`.
    """
    pages = checkpoint(
        pages.where(meets_staging()).select(*CAPTURE_COLUMNS, "rows", "defects")
    )
    versions = checkpoint(
        open_versions(staging).union(open_versions(extract_lag_records(pages)))
    )
    timelines = checkpoint(build_load_timelines(pages, versions))
    carried_rows = build_carry_forward_rows(
        close_versions(versions, timelines), pages, timelines
    )
    return carried_rows.select("capture_id", "source_capture_id", *SYNC_HISTORY.names)
