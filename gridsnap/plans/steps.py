"""Load steps that apply a batch of pages to each table. A job is a list of these steps."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.operators import history, replacement
from gridsnap.operators.carry_forward import meets_staging
from gridsnap.operators.errors import (
    build_alerts,
    build_error_log,
    find_errors,
    has_errors,
)
from gridsnap.operators.markers import dialog_markers, drop_provisional
from gridsnap.operators.pages import is_dialog
from gridsnap.operators.records import (
    extract_lag_records,
    extract_report_records,
    split_rejects,
)
from gridsnap.operators.rejects import has_rejects, rejected_rows
from gridsnap.plans.batch import Batch, LoadStep, is_load_of
from gridsnap.plans.carrying import build_backlog_rows, initialise_versions
from gridsnap.plans.dead_letters import deliver
from gridsnap.session import compact, materialised, with_known_size
from gridsnap.sources.partitions import between_days
from gridsnap.sources.table import Table
from gridsnap.specs import LAG_REPORTS, SYNC, ReportSpec

_is_lag_load = partial(is_load_of, *LAG_REPORTS)
_is_sync_load = partial(is_load_of, SYNC)


def _is_lag_load_or_failure() -> Column:
    return _is_lag_load() | history.is_sync_failure()


def _table_step(
    target: str, needs: Callable[[], Column], **options
) -> Callable[[Callable[[Table, Batch], None]], LoadStep]:
    return partial(LoadStep, target, needs=needs, **options)


@_table_step("staging_backlog", meets_staging)
def remember_staging(table: Table, batch: Batch) -> None:
    """Record the backlog needed to reconstruct staging at any point in time (see `carrying`)."""
    initialise_versions(batch.tables)
    table.merge(
        build_backlog_rows(batch.pages, extract_lag_records(batch.pages)),
        within=batch.by_capture,
    )


@_table_step("sync_staging", _is_lag_load, after=("sync_history", "staging_backlog"))
def stage_by_feed(table: Table, batch: Batch) -> None:
    """Overwrite the staged rows of each loaded feed, leaving other feeds unchanged."""
    with with_known_size(
        replacement.get_latest_feed_loads(batch.loads(*LAG_REPORTS))
    ) as latest_loads:
        filter_fn = partial(replacement.replace_feed, loads=latest_loads)
        table.merge(
            extract_lag_records(batch.pages),
            filter_fn,
            batch.by_portal,
            cleared=batch.by_capture,
        )


# Always record the backlog when staging by feed: later jobs need it to carry rows forward.
STAGING_STEPS = (remember_staging, stage_by_feed)


@_table_step("sync_staging", _is_sync_load, after=("sync_history",))
def stage_last_page(table: Table, batch: Batch) -> None:
    """Overwrite all of a portal's staged rows with its latest sync page."""
    filter_fn = partial(replacement.replace_all, loads=batch.loads(SYNC))
    table.merge(extract_lag_records(filter_fn(batch.pages)), filter_fn, batch.by_portal)


@_table_step("sync_history", _is_lag_load)
def append_snapshots(table: Table, batch: Batch) -> None:
    """Append every lag load to the history without deleting any rows."""
    table.merge(history.build_snapshot_rows(batch.pages), within=batch.by_run)


@_table_step("sync_history", _is_lag_load_or_failure, clears=history.is_sync_failure)
def append_snapshots_with_rollback(table: Table, batch: Batch) -> None:
    """Append every lag load to the history and roll back rows a sync run wrote before failing."""
    with with_known_size(history.filter_sync_failures(batch.seen())) as failures:
        filter_fn = partial(history.rollback_failures, failures=failures)
        table.merge(
            history.build_snapshot_rows(batch.pages),
            filter_fn,
            batch.by_run,
            batch.by_cleared_run,
        )


@_table_step("sync_history", _is_lag_load_or_failure)
def append_successful_runs(table: Table, batch: Batch) -> None:
    """Append sync loads to the history and drop all rows of any run that has ever failed."""
    failures = history.filter_sync_failures(batch.seen(whole_past=True))
    filter_fn = partial(history.drop_failed_runs, failures=failures)
    table.merge(history.build_snapshot_rows(batch.pages), filter_fn, batch.by_run)


@_table_step("sync_history", _is_lag_load)
def upsert_snapshots(table: Table, batch: Batch) -> None:
    """Upsert the latest load of each snapshot into the history, replacing its existing rows."""
    filter_fn = partial(replacement.replace_snapshot, loads=batch.loads(*LAG_REPORTS))
    table.merge(
        history.build_snapshot_rows(batch.pages.dropna(subset="cut_off")),
        filter_fn,
        batch.by_run,
    )


def append_and_expire(days: int) -> LoadStep:
    """Build a step that appends each sync page under its load time and expires old rows.

    The retention window covers the `days` days before each portal's latest load.
    """

    def update_table(table: Table, batch: Batch) -> None:
        filter_fn = partial(
            history.expire_behind_loads, loads=batch.loads(SYNC), days=days
        )
        old_partitions = between_days(
            last=max(batch.capture_days) - timedelta(days=days)
        )
        snapshot_rows = history.build_load_time_snapshot_rows(batch.pages)
        table.merge(
            snapshot_rows,
            filter_fn,
            batch.by_capture | (old_partitions & batch.by_portal),
        )

    return LoadStep("sync_history", update_table, _is_sync_load)


def replace_version_days(spec: ReportSpec) -> LoadStep:
    """Build a step that overwrites the rows for each portal and day with its latest page.

    Only those pages are converted to typed records.
    """

    def update_table(table: Table, batch: Batch) -> None:
        existing_rows = compact(table.scan(batch.by_capture))
        latest_loads = replacement.get_latest_daily_loads(
            batch.loads(spec), existing_rows
        )
        # Skip loads that were already applied; reapplying them would undo any repair.
        with materialised(
            latest_loads.join(batch.earlier(), "capture_id", "left_anti")
        ) as new_loads:
            records = extract_report_records(
                batch.pages.join(new_loads, "capture_id", "left_semi"), spec
            )
            filter_fn = partial(replacement.replace_day, loads=compact(new_loads))
            table.merge(records, filter_fn, batch.by_capture, cleared=batch.by_capture)

    return LoadStep(f"{spec.report}_versions", update_table, partial(is_load_of, spec))


@_table_step("all_clear", is_dialog)
def mark_dialogs(table: Table, batch: Batch) -> None:
    """Write an all-clear marker for each dialog."""
    markers = dialog_markers(batch.pages)
    table.merge(markers, partial(drop_provisional, confirmed=markers), batch.by_capture)


@_table_step("rejected_rows", has_rejects)
def hold_rejects(table: Table, batch: Batch) -> None:
    """Store rejected rows so they can be reprocessed with more lenient rules (see `repair`)."""
    table.merge(rejected_rows(batch.pages), within=batch.by_capture)


@_table_step("error_log", has_errors)
def log_errors(_: Table, batch: Batch) -> None:
    """Write all errors in the batch to the error log."""
    deliver(
        batch.tables,
        batch.target,
        build_error_log(find_errors(batch.pages)),
        batch.by_capture,
    )


@_table_step("alerts", has_errors)
def queue_alerts(_: Table, batch: Batch) -> None:
    """Queue alerts in the outbox for errors that match the table root's `alert_routes`."""
    alerts = build_alerts(
        find_errors(batch.pages), batch.tables.required("alert_routes")
    )
    deliver(batch.tables, batch.target, alerts, batch.by_capture)


@_table_step("capture_log", lambda: F.lit(True))
def log_outcomes(table: Table, batch: Batch) -> None:
    """Log every capture with its outcome."""
    table.merge(batch.pages, within=batch.by_capture)


@_table_step("accepted_rows", _is_lag_load)
def keep_accepted_rows(table: Table, batch: Batch) -> None:
    """Store the valid rows of lag pages."""
    accepted, _ = split_rejects(batch.pages)
    table.merge(accepted, within=batch.by_capture)


@_table_step("quarantine", _is_lag_load)
def quarantine_rejects(table: Table, batch: Batch) -> None:
    """Quarantine the invalid rows of lag pages with their cells and rejection reason."""
    _, rejected = split_rejects(batch.pages)
    table.merge(rejected, within=batch.by_capture)
