"""Parse captures into pages: extract each grid, validate its rows and classify the outcome."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.batched_grid import batched_grid
from gridsnap.functions.cells import detect_row_defect
from gridsnap.functions.choices import case_when, is_report
from gridsnap.functions.regular_grid import (
    extract_grid_header,
    extract_grid_markup,
    extract_grid_rows,
)
from gridsnap.operators.copies import deduplicate_and_read
from gridsnap.specs import ALL_REPORTS, VERSION_REPORTS, ReportSpec

OUTCOMES = ("failed", "alert", "no_grid", "no_rows", "header_only", "data")

# A page's tag arrays take many times its size in memory, so larger pages are parsed with regexes.
SHORT_PAGE_BYTES = 1 << 20


def has_failed() -> Column:
    """Whether a capture's fetch failed. An empty error string also counts as a failure."""
    return F.col("fetch_error").isNotNull()


def is_dialog() -> Column:
    """Whether a version report returned an alert dialog instead of a list."""
    return is_report(VERSION_REPORTS) & ~has_failed() & F.col("alert_text").isNotNull()


def is_load() -> Column:
    """Whether a page replaces stored rows. A header-only grid counts as an empty load."""
    return F.col("outcome").isin("header_only", "data")


def extract_grid(
    captures: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> DataFrame:
    """Replace `html` with the grid's `header` and `rows` of cell text, or null if there is no grid.

    Small pages are parsed in Arrow batches. Large pages are parsed in the JVM if their markup is
    regular.
    """
    html = F.col("html")
    markup = F.col("_markup")
    parsed = F.col("_parsed")
    use_regex = markup != ""
    grid_id = _dispatch_by_report(specs, lambda spec: F.lit(spec.grid_id))
    grid_ids = sorted({spec.grid_id for spec in specs})
    grid_columns = {
        "header": F.when(use_regex, extract_grid_header(markup)).otherwise(
            parsed["header"]
        ),
        "rows": F.when(use_regex, extract_grid_rows(markup)).otherwise(parsed["rows"]),
    }
    extracted_markup = case_when(
        grid_id, {name: extract_grid_markup(html, name) for name in grid_ids}
    )
    is_small_page = F.octet_length(html) <= SHORT_PAGE_BYTES
    return (
        captures.withColumn(
            "_markup", F.when(is_small_page, "").otherwise(extracted_markup)
        )
        .withColumn("_parsed", batched_grid(F.when(~use_regex, html), grid_id))
        .withColumns(grid_columns)
        .drop("html", "_markup", "_parsed")
        # The generator blocks predicate pushdown, so downstream filters do not re-parse the page.
        .withColumn("rows", F.explode_outer(F.array("rows")))
    )


def parse_pages(
    captures: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> DataFrame:
    """Deduplicate captures and apply `check_pages`."""
    return deduplicate_and_read(captures, partial(check_pages, specs=specs))


def check_pages(
    captures: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> DataFrame:
    """Parse and validate each capture's page.

    Replaces `html` with:

    - `outcome`: the first of `OUTCOMES` that applies;
    - `header` and `rows`: the grid, null after a failure or a dialog;
    - `defects`: the validation error for each row, or null;
    - `cell_rows` and `malformed_rows`: the counts of non-empty and malformed rows;
    - `first_bad_row_no`: the index of the first malformed row;
    - `fingerprint`: a hash of the cell text, equal for pages with the same content.
    """
    rows = F.col("rows")
    non_empty_rows = _non_empty_rows()
    responses = captures.withColumn(
        "html", F.when(~has_failed() & ~is_dialog(), F.col("html"))
    )
    validated = extract_grid(responses, specs).withColumns(
        {
            "cell_rows": _count(non_empty_rows),
            "fingerprint": F.sha2(F.to_json(non_empty_rows), 256),
            "defects": _dispatch_by_report(
                specs,
                lambda spec: F.transform(
                    rows, lambda cells: detect_row_defect(cells, spec)
                ),
            ),
        }
    )
    outcome = (
        F.when(has_failed(), "failed")
        .when(is_dialog(), "alert")
        .when(rows.isNull(), "no_grid")
        .when(F.size(rows) == 0, "no_rows")
        .when(F.col("cell_rows") == 0, "header_only")
        .otherwise("data")
    )
    return count_defects(validated.withColumn("outcome", outcome))


def count_defects(pages: DataFrame) -> DataFrame:
    """Derive each page's `malformed_rows` and `first_bad_row_no` from its `defects`."""
    bad_row_numbers = F.transform(
        "defects", lambda defect, idx: F.when(defect.isNotNull(), idx)
    )
    return pages.withColumns(
        {
            "malformed_rows": _count(F.array_compact("defects")),
            "first_bad_row_no": F.array_min(bad_row_numbers),
        }
    )


def parse_reports(captures: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """Apply `parse_pages` only to captures of the reports in `specs`."""
    return parse_pages(captures.where(is_report(specs)), specs)


def describe_pages(captures: DataFrame) -> DataFrame:
    """Return each page's size in bytes and its non-empty row count (null if it has no grid)."""
    with_size = captures.withColumn("page_bytes", F.octet_length("html").cast("bigint"))
    cell_rows = F.array_size(_non_empty_rows()).cast("bigint").alias("cell_rows")
    return extract_grid(with_size).select(
        "capture_id", "portal_id", "report", "page_bytes", cell_rows
    )


def _non_empty_rows() -> Column:
    return F.filter("rows", lambda cells: F.size(cells) > 0)


def _dispatch_by_report(
    specs: Sequence[ReportSpec], build_expr: Callable[[ReportSpec], Column]
) -> Column:
    return case_when(F.col("report"), {spec.report: build_expr(spec) for spec in specs})


def _count(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")
