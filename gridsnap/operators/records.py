"""Convert pages to records: map cells to typed columns and split valid rows from rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.cells import coerce_cells
from gridsnap.functions.choices import is_report
from gridsnap.operators.pages import is_load
from gridsnap.specs import LAG_REPORTS, SYNC, ReportSpec

# Page-level columns propagated to each row, when present.
_PAGE_METADATA_COLUMNS = (
    "capture_id portal_id report page_feed cut_off captured_at slot_ts".split()
)


def explode_grid_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-empty grid row, with `row_no`, `cells` and page metadata.

    The page's requested feed is renamed to `page_feed`, since rows have their own `feed`. Rows of
    validated pages also get `reason`, which is null unless the row is malformed.
    """
    pages = pages.withColumnRenamed("feed", "page_feed")
    columns = [name for name in _PAGE_METADATA_COLUMNS if name in pages.columns] + [
        "row_no",
        "cells",
    ]
    if "defects" in pages.columns:
        columns.append(F.get("defects", "row_no").alias("reason"))
    exploded = pages.select("*", F.posexplode_outer("rows").alias("row_no", "cells"))
    return exploded.where(F.size("cells") > 0).select(columns)


def to_typed_records(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Keep rows with no rejection `reason` and cast their cells to the report's typed columns."""
    records = rows.where(F.col("reason").isNull()).select(
        "*", *coerce_cells(F.col("cells"), spec)
    )
    return records.drop("cells", "reason")


def extract_lag_records(pages: DataFrame) -> DataFrame:
    """Extract every well-formed row from the sync and inventory pages, regardless of its feed."""
    return to_typed_records(
        explode_grid_rows(pages.where(is_report(LAG_REPORTS))), SYNC
    )


def matches_page_feed() -> Column:
    """Whether a lag row's feed matches its page's requested feed, ignoring case."""
    return F.upper(F.get("cells", SYNC.names.index("feed"))) == F.upper("page_feed")


def split_rejects(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows of lag pages into typed records for the history and rejected rows.

    A row is rejected for its `width`, for a cell's `type`, or as a `feed_mismatch` when its feed
    differs from the page's requested feed. Each row is validated independently.
    """
    mismatch_reason = F.when(matches_page_feed(), None).otherwise("feed_mismatch")
    rows = explode_grid_rows(pages.where(is_report(LAG_REPORTS)))
    rows = rows.withColumn("reason", F.coalesce("reason", mismatch_reason))
    return to_typed_records(rows, SYNC), rows.where(F.col("reason").isNotNull())


def is_accepted() -> Column:
    """Whether a load passes page-level validation, where one malformed row rejects the page."""
    return is_load() & (F.col("malformed_rows") == 0)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each load's page-level validation result and the index of its first malformed row."""
    return pages.where(is_load()).select(
        "capture_id",
        "portal_id",
        "report",
        F.col("cell_rows").alias("row_count"),
        "malformed_rows",
        "first_bad_row_no",
        is_accepted().alias("accepted"),
    )


def extract_report_records(pages: DataFrame, spec: ReportSpec) -> DataFrame:
    """Extract the records accepted by the report's error policy and add a `loaded_at` timestamp."""
    pages = pages.where(is_report([spec]))
    if spec.error_policy == "page":
        pages = pages.where(is_accepted())
    return to_typed_records(explode_grid_rows(pages), spec).withColumn(
        "loaded_at", F.col("captured_at")
    )
