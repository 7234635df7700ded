"""Table maintenance jobs: snapshots, rollback, retention, compaction and repair."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.operators import history
from gridsnap.operators.exceptions import union_version_reports
from gridsnap.operators.joins import lookup
from gridsnap.operators.markers import dialog_markers, drop_provisional
from gridsnap.operators.pages import is_load, parse_reports
from gridsnap.operators.records import extract_report_records
from gridsnap.operators.replacement import find_fallback_loads, replace_day
from gridsnap.plans.carrying import expire_versions
from gridsnap.plans.ledger import compact_ledgers
from gridsnap.plans.repair import exclude_from_history
from gridsnap.schemas import SYNC_HISTORY
from gridsnap.session import cached, checkpoint, materialised, run_together
from gridsnap.sources.catalog import BY_FEED, LAYOUTS, TableRoot, by_day
from gridsnap.sources.partitions import PartitionFilter, among, between_days
from gridsnap.sources.table import Table
from gridsnap.specs import VERSION_REPORTS, ReportSpec


def snapshot_staging(tables: TableRoot, run_time: datetime) -> None:
    """Copy all staged rows into the history under one cut-off, unless that snapshot already exists.

    The write is atomic: all of the snapshot's partitions are replaced in a single commit.
    """
    table = tables["sync_history"]
    hour_filter = among([{"day": run_time.date(), "hour": run_time.hour}])
    table.recover()
    existing_rows = table.scan(hour_filter)
    snapshot = history.build_staging_snapshot(tables["sync_staging"].read(), run_time)
    if existing_rows.where(history.is_staging_snapshot(run_time)).isEmpty():
        table.replace(
            existing_rows.unionByName(snapshot, allowMissingColumns=True), hour_filter
        )


def rollback_runs(tables: TableRoot, runs: DataFrame) -> None:
    """Delete runs from the history by `portal_id` and `cut_off`, scanning only their partitions."""
    table = tables["sync_history"]
    # Materialise first: `runs` may be derived from the files that are about to be replaced.
    with materialised(runs.select(*history.RUN_KEY)) as runs:
        filter_fn = partial(history.rollback_snapshot, runs=runs)
        exclude_from_history(tables, filter_fn)
        table.merge(keep=filter_fn, within=table.around(runs))


def expire_history(
    tables: TableRoot, as_of: datetime, days: int = history.RETENTION_DAYS
) -> None:
    """Delete rows from more than `days` days before `as_of` without scanning later partitions.

    Also expires staging versions and compacts the ledgers for days before the retention horizon.
    """
    horizon = history.retention_horizon(as_of, days).date()
    filter_fn = partial(history.expire_snapshots, as_of=as_of, days=days)
    exclude_from_history(tables, filter_fn)
    tables["sync_history"].merge(keep=filter_fn, within=between_days(last=horizon))
    expire_versions(tables, horizon)
    compact_ledgers(tables, horizon)


def maintain_history(
    tables: TableRoot,
    runs: DataFrame,
    as_of: datetime,
    days: int = history.RETENTION_DAYS,
) -> None:
    """Limit the growth of a live history: roll back `runs`, expire old rows and merge small files.

    The ledger retains every capture ID, so redelivered captures cannot restore deleted rows.
    """
    rollback_runs(tables, runs)
    expire_history(tables, as_of, days)
    tables["sync_history"].merge_small_files()


def merge_small_files(
    tables: TableRoot,
    within: PartitionFilter | None = None,
    extra_tables: Sequence[Table] = (),
) -> None:
    """Compact the small files that batches appended to the catalog tables and `extra_tables`."""
    all_tables = [*map(tables.table, LAYOUTS), *extra_tables]
    run_together(
        tables.spark, [partial(table.merge_small_files, within) for table in all_tables]
    )


def compact_history(tables: TableRoot, history_rows: DataFrame) -> DataFrame:
    """Deduplicate history rows into `history_compact`, partitioned by day and feed, and return it.

    Rows with a null cut-off belong to no snapshot and are written to `history_undated`.
    """
    deduplicated = history.deduplicate_snapshots(history_rows).select(
        *SYNC_HISTORY.names, "copies"
    )
    undated = history_rows.where(F.col("cut_off").isNull())
    write_tasks = [
        partial(
            tables.publish, "history_compact", deduplicated, by_day("cut_off"), BY_FEED
        ),
        partial(tables.publish, "history_undated", undated, BY_FEED),
    ]
    return run_together(tables.spark, write_tasks)[0]


def mark_all_clear(tables: TableRoot, captures: DataFrame) -> None:
    """Write an all-clear marker for each dialog without parsing pages or updating daily tables."""
    table = tables["all_clear"]
    with cached(dialog_markers(captures)) as markers:
        table.merge(
            markers, partial(drop_provisional, confirmed=markers), table.around(markers)
        )


def restore_version_days(tables: TableRoot, captures: DataFrame) -> DataFrame:
    """Fall back to the latest valid page for each day whose latest page was rejected.

    Existing rows are kept if the day has no valid page or they are newer than it. Returns the
    resulting rows for all days with a rejected latest page, from both daily tables, with lineage.
    """
    loads = parse_reports(captures, VERSION_REPORTS).where(is_load())
    with materialised(loads.drop("header", "fingerprint")) as pages:
        repair_tasks = [
            partial(_restore_days, tables, pages, spec) for spec in VERSION_REPORTS
        ]
        return union_version_reports(*run_together(tables.spark, repair_tasks))


def _restore_days(tables: TableRoot, pages: DataFrame, spec: ReportSpec) -> DataFrame:
    table = tables[f"{spec.report}_versions"]
    table.recover()
    pages = pages.where(F.col("report") == spec.report)
    partition_filter = table.around(
        pages.select("portal_id", F.col("captured_at").alias("loaded_at"))
    )
    # Checkpoint because the result is read again after its source files have been replaced.
    fallbacks = checkpoint(find_fallback_loads(pages, table.scan(partition_filter)))
    valid_loads = fallbacks.dropna(subset="capture_id").drop("day")
    records = extract_report_records(
        pages.join(valid_loads, "capture_id", "left_semi"), spec
    )
    table.merge(records, partial(replace_day, loads=valid_loads), partition_filter)
    affected_days = fallbacks.select("portal_id", "day")
    return lookup(
        table.scan(partition_filter), affected_days, affected_days.columns, "left_semi"
    )
