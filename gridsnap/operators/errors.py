"""Build the error log and the alerts derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.functions.messages import alert_text, format_log_line, format_log_message
from gridsnap.functions.times import truncate_to_hour
from gridsnap.operators.joins import lookup
from gridsnap.specs import ALL_REPORTS, SYNC, ReportSpec

WRITE_FAULT = "write_failed"

_ERROR_OUTCOMES = ("failed", "alert", "no_grid")


def has_errors() -> Column:
    """Whether a page has an error outcome or any malformed rows."""
    return F.col("outcome").isin(*_ERROR_OUTCOMES) | (F.col("malformed_rows") > 0)


def find_errors(
    pages: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> DataFrame:
    """Return one row per failed fetch, dialog, missing grid, rejected row and rejected page.

    `kind` is the error type, `detail` describes the error, and `row_no` is set for rejected rows only.
    """
    outcome = F.col("outcome")
    row_no = F.col("row_no")
    has_error_outcome = outcome.isin(*_ERROR_OUTCOMES)
    has_row_policy = is_report([spec for spec in specs if spec.error_policy == "row"])
    bad_row_numbers = F.array_compact(
        F.transform("defects", lambda defect, idx: F.when(defect.isNotNull(), idx))
    )
    kind = (
        F.when(has_error_outcome, outcome)
        .when(has_row_policy, "row_rejected")
        .otherwise("batch_rejected")
    )
    page_summary = F.format_string(
        "%d of %d rows are malformed; ", "malformed_rows", "cell_rows"
    )
    detail = (
        F.when(outcome == "failed", F.col("fetch_error"))
        .when(outcome == "alert", F.col("alert_text"))
        .when(
            outcome == "no_grid", F.format_string("the page has no %s grid", "report")
        )
        .when(has_row_policy, _describe_row(row_no))
        .otherwise(F.concat(page_summary, _describe_row(F.col("first_bad_row_no"))))
    )
    return (
        pages.where(has_errors())
        .withColumn("row_no", F.explode_outer(F.when(has_row_policy, bad_row_numbers)))
        .select(
            "capture_id",
            "row_no",
            "portal_id",
            "report",
            kind.alias("kind"),
            F.col("captured_at").alias("logged_at"),
            detail.alias("detail"),
        )
    )


def build_write_errors(pages: DataFrame, cause: Column) -> DataFrame:
    """Build a write error in the `find_errors` schema for each page with a non-null `cause`."""
    return pages.where(cause.isNotNull()).select(
        "capture_id",
        F.lit(None).cast("int").alias("row_no"),
        "portal_id",
        "report",
        F.lit(WRITE_FAULT).alias("kind"),
        F.col("captured_at").alias("logged_at"),
        cause.alias("detail"),
    )


def build_error_log(errors: DataFrame) -> DataFrame:
    """Format each error as a `message` and a timestamped `log_line`."""
    formatted = errors.withColumn(
        "message", format_log_message(F.col("kind"), F.col("detail"))
    )
    log_line = format_log_line(F.col("logged_at"), F.col("message"))
    return formatted.withColumn("log_line", log_line).drop("detail")


def build_alerts(errors: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a titled alert for each error whose report and kind match a route.

    `alert_id` is derived only from the error, so senders can use it as an idempotency key for
    exactly-once delivery.
    """
    return _format_alerts(lookup(errors, routes, ["report", "kind"]))


def build_write_error_alerts(write_errors: DataFrame) -> DataFrame:
    """Build an alert for each write error, except for the sync report. No route is required."""
    title = F.format_string("Could not store the %s report", "report")
    return _format_alerts(
        write_errors.where(~is_report([SYNC])).withColumn("title", title)
    )


def _format_alerts(titled_errors: DataFrame) -> DataFrame:
    return (
        titled_errors.withColumn(
            "alert_id", F.concat_ws(":", "kind", "capture_id", "row_no")
        )
        .withColumn("text", alert_text(F.col("title"), F.col("kind"), F.col("detail")))
        .drop("detail")
    )


def digest_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by portal, route and hour, so a page of bad rows does not flood a chat."""
    first_alert = F.min(F.struct("logged_at", "capture_id", "row_no", "text"))
    hour = truncate_to_hour("logged_at").alias("hour_start")
    return alerts.groupBy("portal_id", "report", "kind", hour, "title").agg(
        F.count("*").alias("alerts"),
        F.max("logged_at").alias("last_at"),
        first_alert["text"].alias("first_text"),
    )


def _describe_row(row_no: Column) -> Column:
    cells_json = F.to_json(F.get("rows", row_no))
    return F.format_string(
        "row %d has a wrong %s: %s", row_no, F.get("defects", row_no), cells_json
    )
