"""Sessionize each portal's fetch failures into bursts, so a retry storm produces one alert."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.functions.times import day_of, floor_minutes, minutes_interval
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import has_failed
from gridsnap.schemas import CAPTURES, LONG, TEXT, TEXTS, TIME, schema
from gridsnap.session import cached, materialised
from gridsnap.sources.catalog import TableRoot, by_day
from gridsnap.sources.partitions import PartitionFilter, between_days
from gridsnap.sources.table import Layout, Table
from gridsnap.streaming.landing import StreamJob

GAP_MINUTES = 15

_FAILURES = Layout(
    schema(capture_id=LONG, portal_id=LONG, report=TEXT, captured_at=TIME),
    (by_day("captured_at"),),
    ("capture_id",),
    by_portal=True,
)
_BURSTS = Layout(
    schema(
        portal_id=LONG, started_at=TIME, ended_at=TIME, failures=LONG, reports=TEXTS
    ),
    (by_day("ended_at"),),
    ("portal_id", "started_at", "failures"),
    by_portal=True,
)


def failure_bursts(tables: TableRoot) -> Table:
    """Return the stream's output table: one row per burst, partitioned by end date."""
    return tables.table("failure_bursts", _BURSTS)


def fetch_failures(captures: DataFrame) -> DataFrame:
    """Return the failed captures without their text payloads."""
    return captures.where(has_failed()).select(_FAILURES.schema.names)


def group_failures_into_bursts(failures: DataFrame) -> DataFrame:
    """Group deduplicated failures into bursts, splitting on gaps longer than `GAP_MINUTES`.

    Failures in the same `GAP_MINUTES` time bucket always belong to one burst. They are
    pre-aggregated, so the window sees at most 96 rows per portal and day at any failure rate.
    """
    portal_window = Window.partitionBy("portal_id").orderBy("started_at")
    exceeds_gap = F.col("started_at") > F.lag("ended_at").over(
        portal_window
    ) + minutes_interval(GAP_MINUTES)
    return (
        failures.groupBy("portal_id", floor_minutes("captured_at", GAP_MINUTES))
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.collect_set("report").alias("reports"),
        )
        .withColumn("pause", exceeds_gap)
        .withColumn("burst", F.count_if("pause").over(portal_window))
        .groupBy("portal_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("reports")))).alias(
                "reports"
            ),
        )
        .drop("burst")
    )


def _failures_table(tables: TableRoot) -> Table:
    return tables.table("fetch_failures", _FAILURES)


def _process_batch(tables: TableRoot, batch: DataFrame) -> None:
    gap = minutes_interval(GAP_MINUTES)
    date_bounds = [
        day_of(F.min("captured_at") - gap),
        day_of(F.max("captured_at") + gap),
    ]
    with materialised(batch.distinct()) as batch:
        first_day, last_day = batch.agg(*date_bounds).first()
        if first_day is not None:
            bucket_filter = tables.around_portals(batch)
            _failures_table(tables).merge(
                batch, within=bucket_filter & between_days(first_day, last_day)
            )
            _rebuild_bursts(
                tables,
                batch.select("portal_id").distinct(),
                bucket_filter,
                first_day,
                last_day,
            )


def _rebuild_bursts(
    tables: TableRoot,
    portals_df: DataFrame,
    bucket_filter: PartitionFilter,
    first_day: date,
    last_day: date,
) -> None:
    """Recompute the given portals' bursts that overlap the date range.

    The scanned range widens exponentially until it fully contains those bursts.
    """
    gap = minutes_interval(GAP_MINUTES)
    overlaps_range = (day_of("ended_at") >= first_day) & (
        day_of("started_at") <= last_day
    )
    for exponent in count():
        scan_start = first_day - timedelta(days=2**exponent)
        scan_end = last_day + timedelta(days=2**exponent)
        partition_filter = bucket_filter & between_days(scan_start, scan_end)
        failures_df = lookup(
            _failures_table(tables).read(partition_filter),
            portals_df,
            ["portal_id"],
            "left_semi",
        )
        may_start_earlier = day_of(F.col("started_at") - gap) < scan_start
        may_end_later = day_of(F.col("ended_at") + gap) > scan_end
        with cached(
            group_failures_into_bursts(failures_df).where(overlaps_range)
        ) as affected_df:
            if affected_df.where(may_start_earlier | may_end_later).isEmpty():
                bursts_table = failure_bursts(tables)
                bursts_table.recover()
                existing_df = lookup(
                    bursts_table.read(partition_filter),
                    portals_df,
                    ["portal_id"],
                    "left_semi",
                )
                with materialised(
                    existing_df.where(overlaps_range).select(*_BURSTS.key)
                ) as scope_df:
                    bursts_table.refresh(affected_df, scope_df, partition_filter)
                return


FAILURE_BURSTS = StreamJob(
    CAPTURES, _process_batch, fetch_failures, keeps=(_failures_table, failure_bursts)
)
