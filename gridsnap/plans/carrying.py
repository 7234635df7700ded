"""Track staging history and carry rows forward from it, regardless of arrival order.

To keep loads cheap, a load only appends its lag captures and their rows to `staging_backlog`.
Processing the backlog assigns validity intervals to those rows in `staging_versions`, shortens the
intervals that a late-arriving load overlaps, and corrects the history for every blank page whose
point-in-time view of staging has changed. Rows can thus be carried forward later without the pages.

Versions are partitioned by end date. Only those that had not ended by the backlog's earliest
capture are read. When captures arrive in order, these are just the currently staged rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.files import create_marker_file, path_exists
from gridsnap.operators.carry_forward import (
    CAPTURE_COLUMNS,
    build_carry_forward_rows,
    is_blank,
    meets_staging,
)
from gridsnap.operators.history import rollback_failures, filter_sync_failures
from gridsnap.operators.joins import lookup
from gridsnap.operators.staging_versions import (
    SERIES_COLUMNS,
    close_versions,
    build_load_timelines,
    open_versions,
    series_key,
    filter_valid_at,
)
from gridsnap.plans.ledger import loaded_captures
from gridsnap.session import compact, materialised
from gridsnap.sources.catalog import TableRoot, same_buckets
from gridsnap.sources.partitions import PartitionFilter, between_days, on_days

_VERSION_KEY = ("capture_id", "entry")
_CARRIED_ROW_KEY = ("capture_id", "source_capture_id", "source_entry")


def initialise_versions(tables: TableRoot) -> None:
    """Seed `staging_versions` from staging, once per root, before the first load replaces any rows."""
    versions = tables["staging_versions"]
    staging = tables["sync_staging"]
    marker_path = f"{versions.path}/_STARTED"
    if not path_exists(tables.spark, marker_path):
        staging.recover()
        if staging.exists():
            with materialised(open_versions(staging.scan())) as initial_versions:
                versions.replace_partitions(initial_versions)
        create_marker_file(tables.spark, marker_path)


def build_backlog_rows(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Return the staged records plus one row per capture with a null `row_no`."""
    return records.unionByName(
        captures.select(*CAPTURE_COLUMNS), allowMissingColumns=True
    )


def carry_forward(tables: TableRoot) -> None:
    """Reconcile the history's carried-forward rows with all captures loaded so far by any job.

    A row is inserted only if its blank page or staged row is new since the last run, so rows deleted
    by maintenance are not reinserted. The backlog is cleared last and every earlier step is
    idempotent, so the next run recovers from an interruption at any point.
    """
    _process_backlog(tables, within=None, carry=True)


def read_staging_as_of(tables: TableRoot, as_of: datetime) -> DataFrame:
    """Return the staging versions valid at `as_of`, based on all captures loaded so far.

    This is read-only. Versions deleted by `expire_versions` are not included.
    """
    versions_table = tables["staging_versions"]
    if not path_exists(tables.spark, f"{versions_table.path}/_STARTED"):
        return filter_valid_at(open_versions(tables["sync_staging"].scan()), as_of)
    versions = versions_table.read(_partitions_not_ended_before(as_of.date()))
    if backlog := _Backlog.read(tables):
        versions = versions.union(backlog.versions)
        versions = close_versions(
            versions, build_load_timelines(backlog.captures, versions)
        )
    return filter_valid_at(versions, as_of)


def expire_versions(tables: TableRoot, horizon: date) -> None:
    """Delete versions that ended before `horizon`, making earlier blank pages unreliable.

    The backlog for those days is processed without carry-forward, since the rows would expire
    immediately. This bounds the backlog size in a root that never carries rows forward.
    """
    expired_days = between_days(last=horizon - timedelta(days=1))
    _process_backlog(tables, expired_days, carry=False)
    tables["staging_versions"].clear(expired_days)


@dataclass(frozen=True)
class _Backlog:
    """The pending `rows`, their earliest capture date (`first_day`) and their portal `buckets`."""

    tables: TableRoot
    rows: DataFrame
    first_day: date
    buckets: PartitionFilter

    @classmethod
    def read(
        cls, tables: TableRoot, within: PartitionFilter | None = None
    ) -> _Backlog | None:
        table = tables["staging_backlog"]
        if not (partitions := table.filled(within)):
            return None
        first_day = min(partition["day"] for partition in partitions)
        return cls(
            tables, compact(table.read(within)), first_day, same_buckets(partitions)
        )

    @property
    def versions(self) -> DataFrame:
        return open_versions(self.rows.dropna(subset="row_no"))

    @property
    def captures(self) -> DataFrame:
        """The pending captures, plus already loaded captures that may be more recent."""
        loaded = self.loaded_since("staging_backlog").where(meets_staging())
        pending = self.rows.where(F.isnull("row_no"))
        return compact(
            pending.select(*CAPTURE_COLUMNS).union(loaded.select(*CAPTURE_COLUMNS))
        ).distinct()

    def loaded_since(self, target: str) -> DataFrame:
        return loaded_captures(
            self.tables, target, between_days(self.first_day) & self.buckets
        )

    def affected(self, df: DataFrame, until: Column) -> DataFrame:
        """Filter to rows whose feed has a pending capture at or before `until` (null means now)."""
        by_series = self.rows.withColumns(series_key()).groupBy(*SERIES_COLUMNS)
        earliest_pending = by_series.agg(F.min("captured_at").alias("_first"))
        is_affected = until.isNull() | (until >= F.col("_first"))
        return lookup(
            df, earliest_pending, series_key(), "left_semi", where=is_affected
        )


def _process_backlog(
    tables: TableRoot, within: PartitionFilter | None, carry: bool
) -> None:
    """Apply the backlog to the versions (and to the history if `carry` is set), then clear it."""
    backlog_table = tables["staging_backlog"]
    versions_table = tables["staging_versions"]
    backlog_table.recover()
    versions_table.recover()
    if not (backlog := _Backlog.read(tables, within)):
        return
    partitions = _partitions_not_ended_before(backlog.first_day) & backlog.buckets
    affected = backlog.affected(
        versions_table.read(partitions), F.col("cleared_at")
    ).union(backlog.versions)
    with (
        materialised(
            backlog.affected(backlog.captures, F.col("captured_at"))
        ) as captures,
        materialised(build_load_timelines(captures, affected)) as timelines,
        materialised(close_versions(affected, timelines)) as versions,
    ):
        version_ends = versions.select(*_VERSION_KEY, F.col("cleared_by").alias("_end"))
        end_changed = ~F.col("cleared_by").eqNullSafe(F.col("_end"))
        drop_stale = partial(
            lookup,
            other=version_ends,
            on=_VERSION_KEY,
            how="left_anti",
            where=end_changed,
        )
        # A version that changes partition is written to the new one before deletion from the old one.
        versions_table.merge(versions, within=partitions)
        versions_table.merge(keep=drop_stale, within=partitions)
        if carry:
            _revise_history(tables, backlog, captures, versions, timelines)
    backlog_table.clear(within)


def _revise_history(
    tables: TableRoot,
    backlog: _Backlog,
    captures: DataFrame,
    versions: DataFrame,
    timelines: DataFrame,
) -> None:
    history = tables["sync_history"]
    blank_pages = captures.where(is_blank())
    if not (partitions := history.around(blank_pages)).listed:
        return
    failures = filter_sync_failures(compact(backlog.loaded_since("sync_history")))
    new_pages = backlog.rows.where(is_blank()).select(
        "capture_id", F.lit(True).alias("_new")
    )
    new_source_keys = backlog.versions.select(*_VERSION_KEY).toDF(*_CARRIED_ROW_KEY[1:])

    with materialised(
        build_carry_forward_rows(versions, blank_pages, timelines)
    ) as carried:
        flagged = lookup(carried, new_pages, ["capture_id"], "left")
        late_rows = lookup(
            flagged.where(F.isnull("_new")),
            new_source_keys,
            new_source_keys.columns,
            "left_semi",
        )
        valid_keys = carried.select(*_CARRIED_ROW_KEY, F.lit(True).alias("_valid"))

        def drop_invalid_rows(df: DataFrame) -> DataFrame:
            joined = lookup(df, valid_keys, _CARRIED_ROW_KEY, "left")
            blank_ids = blank_pages.select("capture_id")
            retained = lookup(
                joined,
                blank_ids,
                blank_ids.columns,
                "left_anti",
                where=F.isnull("_valid"),
            )
            return rollback_failures(retained.drop("_valid"), failures)

        history.merge(
            flagged.where("_new").union(late_rows), drop_invalid_rows, partitions
        )


def _partitions_not_ended_before(day: date) -> PartitionFilter:
    return between_days(day) | on_days([None])
