"""Collector health metrics: missed slots, retries, late-arriving captures and stale pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import capture_sort_key, upper_feed
from gridsnap.functions.times import day_of, truncate_to_hour, seconds_between
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import OUTCOMES, has_failed, is_load
from gridsnap.operators.series import (
    count_of_rows,
    max_of,
    min_of,
    with_running_aggregates,
    aggregate_islands,
)
from gridsnap.operators.timetable import assign_slots, generate_expected_slots
from gridsnap.session import checkpoint

_SERIES_KEYS = ["portal_id", "report", "feed"]
_ORDER_COLUMNS = ["captured_at", "capture_id"]


def collector_health(pages: DataFrame) -> DataFrame:
    """Aggregate attempt outcomes and maximum latencies per portal, report and day.

    This distinguishes days with no lagging stores from days on which nothing was fetched; the
    history table has no rows in either case.
    """
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]

    def max_seconds_between(start_col: str, end_col: str) -> Column:
        return F.max(seconds_between(start_col, end_col)).cast("double")

    return pages.groupBy("portal_id", "report", day_of("captured_at").alias("day")).agg(
        F.count("*").alias("attempts"),
        *outcome_counts,
        F.sum("malformed_rows").alias("malformed_rows"),
        max_seconds_between("cut_off", "captured_at").alias("longest_run_seconds"),
        max_seconds_between("captured_at", "landed_at").alias(
            "longest_transit_seconds"
        ),
    )


def missed_slots(
    captures: DataFrame, timetables: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return slots in the date range with no successful capture, with a `failed_attempts` count."""
    captures_in_range = captures.where(
        day_of("captured_at").between(start_date, end_date)
    )
    attempts = _deduplicate_captures(
        captures_in_range, "cut_off", has_failed().alias("failed")
    )
    expected_slots = generate_expected_slots(timetables, start_date, end_date)
    slot_attempts = assign_slots(attempts, timetables).dropna(subset="slot_ts")
    return (
        expected_slots.unionByName(
            slot_attempts.select(*expected_slots.columns, "failed"),
            allowMissingColumns=True,
        )
        .groupBy(expected_slots.columns)
        .agg(
            F.count_if("failed").alias("failed_attempts"),
            F.count_if(~F.col("failed")).alias("delivered"),
        )
        .where(F.col("delivered") == 0)
        .drop("delivered")
    )


def retry_chains(captures: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches and the successful attempt after it, if any.

    Failures belong to the same chain if and only if they share the next successful attempt.
    """
    attempts = with_running_aggregates(
        _deduplicate_captures(captures, upper_feed(), has_failed().alias("failed")),
        _SERIES_KEYS,
        _ORDER_COLUMNS,
        truncate_to_hour("captured_at"),
        after={"recovery": min_of(F.when(~F.col("failed"), capture_sort_key()))},
    )
    return (
        attempts.where("failed")
        .groupBy(*_SERIES_KEYS, "recovery")
        .agg(F.min(capture_sort_key()).alias("first"), F.count("*").alias("failures"))
        .select(
            F.col("first.capture_id").alias("first_capture_id"),
            *_SERIES_KEYS,
            F.col("first.captured_at").alias("started_at"),
            "failures",
            F.col("recovery.capture_id").alias("recovery_capture_id"),
            F.col("recovery.captured_at").alias("recovered_at"),
        )
    )


def overtaken_captures(captures: DataFrame) -> DataFrame:
    """Return captures that landed after a newer capture in the same series."""
    # Break `landed_at` ties oldest first so that simultaneous arrivals are not flagged.
    arrivals = with_running_aggregates(
        _deduplicate_captures(captures, upper_feed(), "landed_at"),
        _SERIES_KEYS,
        ["landed_at", "captured_at"],
        truncate_to_hour("landed_at"),
        before={"newest_before": max_of("captured_at")},
    )
    out_of_order = arrivals.where(F.col("newest_before") > F.col("captured_at"))
    return out_of_order.select(
        "capture_id", *_SERIES_KEYS, "captured_at", "landed_at", "newest_before"
    )


def error_signatures(captures: DataFrame) -> DataFrame:
    """Group fetch failures by the first line of the error, with numbers masked as `#`."""
    signature = F.regexp_replace(
        F.substring_index("fetch_error", "\n", 1), "[0-9]+", "#"
    )
    return (
        _deduplicate_captures(
            captures.where(has_failed()), signature.alias("signature")
        )
        .groupBy("report", "signature")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("portal_id").alias("portals"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
            F.min("capture_id").alias("example_capture_id"),
        )
    )


def frozen_pages(pages: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive lag loads of a feed with identical rows."""
    feed_keys = ["portal_id", "feed"]
    loads = pages.where(is_load() & F.col("feed").isNotNull())
    loads = checkpoint(
        loads.select(
            "portal_id", upper_feed(), *_ORDER_COLUMNS, "cell_rows", "fingerprint"
        )
    )
    numbered_loads = with_running_aggregates(
        loads,
        feed_keys,
        _ORDER_COLUMNS,
        truncate_to_hour("captured_at"),
        before={"position": count_of_rows()},
    )
    aggregates = {
        "first": min_of(capture_sort_key()),
        "last_at": max_of("captured_at"),
        "pages": count_of_rows(),
    }
    content_keys = [*feed_keys, "fingerprint", "cell_rows"]
    return (
        aggregate_islands(
            numbered_loads.where(F.col("cell_rows") > 0),
            content_keys,
            "position",
            aggregates,
        )
        .where(F.col("pages") > 1)
        .select(
            F.col("first.capture_id").alias("first_capture_id"),
            *feed_keys,
            F.col("first.captured_at").alias("first_at"),
            "last_at",
            "pages",
            "cell_rows",
        )
    )


def get_loads_with_header(pages: DataFrame) -> DataFrame:
    """Return the loads whose grid has a header row."""
    return pages.where(is_load() & (F.size("header") > 0))


def get_most_common_headers(loads: DataFrame) -> DataFrame:
    """Return the most common header per report, breaking ties by lowest capture id.

    Only reports with a spec have loads, so the result is small enough to broadcast.
    """
    ranked_headers = loads.groupBy("report", "header").agg(
        F.struct(-F.count("*"), F.min("capture_id")).alias("rank")
    )
    most_common = ranked_headers.groupBy("report").agg(
        F.min_by("header", "rank").alias("usual_header")
    )
    return F.broadcast(checkpoint(most_common))


def detect_header_drift(pages: DataFrame) -> DataFrame:
    """Find loads that differ from the report's usual header in `width`, `order` or `labels`."""
    loads = checkpoint(
        get_loads_with_header(pages).select(
            "capture_id", "portal_id", "report", "header"
        )
    )
    header = F.col("header")
    usual_header = F.col("usual_header")
    drift_type = (
        F.when(F.size(header) != F.size(usual_header), "width")
        .when(F.sort_array(header) == F.sort_array(usual_header), "order")
        .otherwise("labels")
    )
    drifted_loads = lookup(
        loads, get_most_common_headers(loads), ["report"], where=header != usual_header
    )
    return drifted_loads.withColumn("drift", drift_type)


def _deduplicate_captures(captures: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per capture, pruning columns so that page content is never read."""
    return captures.select(
        "capture_id", "portal_id", "report", "captured_at", *extra_cols
    ).distinct()
