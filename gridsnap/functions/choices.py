"""Predicates and conditional expressions shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.specs import ReportSpec


def case_when(key: Column, cases: Mapping[object, object]) -> Column:
    """Map `key` to its value in `cases`, or null. Only the matching branch is evaluated."""
    (first_case, value), *remaining_cases = cases.items()
    result = F.when(key == first_case, value)
    for case, value in remaining_cases:
        result = result.when(key == case, value)
    return result


def is_report(specs: Iterable[ReportSpec]) -> Column:
    """Check whether a row belongs to one of the given reports."""
    return F.col("report").isin([spec.report for spec in specs])


def is_feed(*feeds: str) -> Column:
    """Check whether a row's feed is one of `feeds`, ignoring case."""
    return F.upper("feed").isin([feed.upper() for feed in feeds])


def has_status(*statuses: str) -> Column:
    """Check whether a row's status is one of `statuses`, ignoring case."""
    return F.upper("status").isin([status.upper() for status in statuses])


def has_store() -> Column:
    """Check whether a row has a store code; source pages may leave it blank."""
    return F.col("store_code") != ""


def upper_feed() -> Column:
    """Normalize the feed name to uppercase for grouping and comparison."""
    return F.upper("feed").alias("feed")


def capture_sort_key() -> Column:
    """Return a sort key that orders captures by time, with `capture_id` as the tiebreaker."""
    return F.struct("captured_at", "capture_id")
