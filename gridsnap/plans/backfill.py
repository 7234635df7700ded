"""Backfill pending lag pages one landing day at a time."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.functions.times import day_of
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import check_pages
from gridsnap.plans import steps
from gridsnap.plans.batch import apply_pages, unfinished_pages
from gridsnap.plans.ledger import finished_in_partitions, loaded_captures
from gridsnap.sources.catalog import TableRoot
from gridsnap.specs import LAG_REPORTS


def backfill_history(tables: TableRoot, captures: DataFrame) -> list[date]:
    """Append pending landing days to the history table, oldest first, and return those days.

    A day is complete once all its captures are in the ledger. An interrupted job is safe to
    rerun: it skips completed days and adds only the missing rows of the partially loaded day.
    Pending pages are read once and partitioned by day as they are parsed.
    """
    lag_captures = captures.where(is_report(LAG_REPORTS))
    load_steps = [steps.append_snapshots]
    parse = partial(check_pages, specs=LAG_REPORTS)
    with unfinished_pages(
        tables, lag_captures, load_steps, parse, part=day_of("landed_at")
    ) as pages:
        days = sorted({partition.part for partition in pages.places})
        for day in days:
            apply_pages(tables, pages.of_part(day), load_steps)
    return list(map(date.fromisoformat, days))


def find_pending_days(tables: TableRoot, captures: DataFrame) -> list[date]:
    """Return the landing days with lag captures missing from the ledger, without reading pages."""
    lag_captures = captures.where(is_report(LAG_REPORTS))
    processed = finished_in_partitions(tables, "load_ledger", lag_captures)
    processed = processed.where(F.array_contains("loaded_into", "sync_history"))
    pending = lookup(lag_captures, processed, ["capture_id"], "left_anti")
    return sorted(
        day for (day,) in pending.select(day_of("landed_at")).distinct().collect()
    )


def backfill_ledger(tables: TableRoot) -> DataFrame:
    """Return each processed capture with its landing day and its row count in the history table."""
    row_counts = tables["sync_history"].scan().groupBy("capture_id").count()
    return (
        loaded_captures(tables, "sync_history")
        .distinct()
        .join(row_counts, "capture_id", "left")
        .select(
            "capture_id",
            "portal_id",
            day_of("landed_at").alias("batch_day"),
            "outcome",
            F.zeroifnull("count").alias("rows_loaded"),
        )
    )
