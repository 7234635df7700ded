"""Versioned staging history: every row ever staged, with its validity interval.

A row is valid from the load that staged it (`captured_at`, `capture_id`) until the next load that
requested its feed (`cleared_at`, `cleared_by`). Imported rows have a null start, and current rows
have a null end. A late-arriving load can only shorten an interval, so the result does not depend
on arrival order.

All rows of a feed that are valid at a given time are closed by the same load: the next one. An
as-of read for any number of captures is therefore an equi-join on that load, not a range join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import capture_sort_key
from gridsnap.functions.times import truncate_to_hour, local_time_literal
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import is_load
from gridsnap.operators.series import min_of, with_running_aggregates
from gridsnap.schemas import STAGING_VERSIONS

SERIES_COLUMNS = ("portal_id", "feed_key")

_ORDER_COLUMNS = ("captured_at", "capture_id")
_END_COLUMNS = ("cleared_at", "cleared_by")


def series_key() -> dict[str, Column]:
    """Return the timeline key of a row or capture: its portal and uppercased feed."""
    return dict(zip(SERIES_COLUMNS, (F.col("portal_id"), F.upper("feed"))))


def open_versions(rows: DataFrame) -> DataFrame:
    """Convert staged rows, with or without lineage, to open-ended versions.

    A version is keyed by `capture_id` and `entry`. Imported rows may be exact duplicates, so each
    gets a generated ID. These IDs are nondeterministic, so materialise the result before using it.
    """
    entry_id = F.coalesce("entry", F.monotonically_increasing_id())
    return (
        rows.withColumnRenamed("row_no", "entry")
        .to(STAGING_VERSIONS)
        .withColumn("entry", entry_id)
    )


def build_load_timelines(captures: DataFrame, versions: DataFrame) -> DataFrame:
    """Map each lag capture and each version start to the next load of its feed.

    A page may contain rows from feeds other than the requested one. Those rows belong to the
    timelines of their own feeds, which that page does not overwrite.
    """
    event_cols = [
        *(expr.alias(name) for name, expr in series_key().items()),
        *_ORDER_COLUMNS,
    ]
    capture_events = captures.dropna(subset="feed").select(
        *event_cols, is_load().alias("clears")
    )
    events = capture_events.union(versions.select(*event_cols, F.lit(False)))
    events = events.groupBy(*SERIES_COLUMNS, *_ORDER_COLUMNS).agg(
        F.bool_or("clears").alias("clears")
    )
    next_load = min_of(F.when(F.col("clears"), capture_sort_key()))
    timelines = with_running_aggregates(
        events,
        SERIES_COLUMNS,
        _ORDER_COLUMNS,
        truncate_to_hour("captured_at"),
        after={"end": next_load},
    )
    return timelines.select(*SERIES_COLUMNS, *_ORDER_COLUMNS, "end.*").toDF(
        *SERIES_COLUMNS, *_ORDER_COLUMNS, *_END_COLUMNS
    )


def close_versions(versions: DataFrame, timelines: DataFrame) -> DataFrame:
    """Deduplicate versions, giving each the earliest end found in `versions` or `timelines`."""
    valid_to = F.when(F.col("cleared_by").isNotNull(), F.struct(*_END_COLUMNS))
    joined_versions = _join_timelines(
        versions.withColumn("given", valid_to).drop(*_END_COLUMNS), timelines
    )
    group_cols = [name for name in STAGING_VERSIONS.names if name not in _END_COLUMNS]
    earliest_end = F.min(F.least("given", valid_to)).alias("end")
    return (
        joined_versions.groupBy(group_cols)
        .agg(earliest_end)
        .select(*group_cols, "end.*")
    )


def read_as_of(
    versions: DataFrame, captures: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Join each capture, as a `reader` struct, to its feed's versions valid at capture time."""
    joined_captures = _join_timelines(captures.dropna(subset="feed"), timelines)
    readers = joined_captures.withColumns(series_key()).select(
        *SERIES_COLUMNS, "cleared_by", F.struct(captures.columns).alias("reader")
    )
    reader_sort_key = F.struct(
        [F.col("reader")[name].alias(name) for name in _ORDER_COLUMNS]
    )
    has_started = F.col("capture_id").isNull() | (capture_sort_key() < reader_sort_key)
    join_key = {**series_key(), "cleared_by": F.col("cleared_by")}
    return lookup(versions, readers, join_key, where=has_started)


def filter_valid_at(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid after applying all captures up to and including `as_of`."""
    as_of_ts = local_time_literal(as_of)
    has_started = F.col("captured_at").isNull() | (F.col("captured_at") <= as_of_ts)
    return versions.where(
        has_started & (F.col("cleared_at").isNull() | (F.col("cleared_at") > as_of_ts))
    )


def _join_timelines(rows: DataFrame, timelines: DataFrame) -> DataFrame:
    join_key = {**series_key(), "capture_id": F.col("capture_id")}
    return lookup(rows, timelines.drop("captured_at"), join_key)
