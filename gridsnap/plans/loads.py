"""Load jobs that apply captures to the tables under a table root.

Loads are idempotent: a capture is applied to a table once, and redelivering it has no effect, even
after its rows were rolled back or expired. The resulting tables are the same regardless of how
captures are batched into runs or the order of those runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.models.column_looks import ColumnProfiles
from gridsnap.models.realignment import restore_column_order
from gridsnap.operators import replacement
from gridsnap.operators.history import RETENTION_DAYS, drop_failed_runs, is_sync_failure
from gridsnap.operators.joins import lookup, union_all
from gridsnap.operators.pages import check_pages, is_load, parse_pages
from gridsnap.operators.timetable import (
    assign_slots,
    filter_active_hours,
    build_portal_timetables,
)
from gridsnap.plans import carrying, steps
from gridsnap.plans.batch import apply_captures, apply_reports, is_load_of
from gridsnap.plans.ledger import loaded_captures
from gridsnap.schemas import BOOL, DATE, LONG, TEXT, schema
from gridsnap.session import scratch_scope
from gridsnap.sources.catalog import TableRoot
from gridsnap.specs import (
    INVENTORY,
    KIOSK,
    LAG_REPORTS,
    POS,
    SYNC,
    VERSION_REPORTS,
    ReportSpec,
)

# The tables that hold a full cycle's initial state, and the tables it writes.
STORED_TABLES = (
    "sync_history",
    "sync_staging",
    "pos_versions",
    "kiosk_versions",
    "all_clear",
)
CYCLE_TABLES = (*STORED_TABLES, "error_log", "alerts")

_LAG_STEPS = [
    steps.append_snapshots_with_rollback,
    *steps.STAGING_STEPS,
    steps.hold_rejects,
]
_VERSION_DAY_STEPS = [steps.replace_version_days(spec) for spec in VERSION_REPORTS]
_CYCLE_STEPS = [
    *_LAG_STEPS,
    *_VERSION_DAY_STEPS,
    steps.mark_dialogs,
    steps.log_errors,
    steps.queue_alerts,
]


def run_cycle(
    tables: TableRoot, captures: DataFrame, carry_forward: bool = False
) -> None:
    """Load all four reports from a single parse. Errors in one report's pages never block another.

    With `carry_forward`, an empty lag grid still produces a snapshot: the rows staged at that time
    are added to the history under its cutoff, flagged as `carried`. This also applies to pages from
    earlier runs, and previously carried rows are corrected for late-arriving captures.
    """
    apply_captures(tables, captures, _CYCLE_STEPS)
    if carry_forward:
        carrying.carry_forward(tables)


def run_realigned_cycle(
    tables: TableRoot, captures: DataFrame, looks: ColumnProfiles | None = None
) -> None:
    """Run a cycle that maps cells to columns by content, so reordered columns load correctly.

    `looks` holds column profiles learned from normal pages, by default those in the new captures.
    """
    # Every load deduplicates on its own; only profile learning needs deduplicated input.
    parse = check_pages if looks else parse_pages
    with scratch_scope(tables.spark):
        apply_captures(
            tables,
            captures,
            _CYCLE_STEPS,
            lambda df: restore_column_order(parse(df), looks),
        )


def load_sync(tables: TableRoot, captures: DataFrame) -> None:
    """Load sync pages into staging and history, rolling back failed runs. No alerts are queued."""
    apply_reports(tables, captures, [SYNC], [*_LAG_STEPS, steps.log_errors])


def load_inventory(tables: TableRoot, captures: DataFrame) -> None:
    """Load inventory pages into staging and history, with alerts but no rollback."""
    audit_steps = [steps.hold_rejects, steps.log_errors, steps.queue_alerts]
    apply_reports(
        tables,
        captures,
        [INVENTORY],
        [steps.append_snapshots, *steps.STAGING_STEPS, *audit_steps],
    )


def load_lag(
    tables: TableRoot, captures: DataFrame, carry_forward: bool = False
) -> None:
    """Run only the history and staging steps of a cycle."""
    apply_reports(tables, captures, LAG_REPORTS, _LAG_STEPS)
    if carry_forward:
        carrying.carry_forward(tables)


def load_pos_versions(tables: TableRoot, captures: DataFrame) -> None:
    """Load each day's latest POS page into its daily table, writing all-clear markers for dialogs."""
    _load_versions(tables, captures, POS)


def load_kiosk_versions(tables: TableRoot, captures: DataFrame) -> None:
    """Load each day's latest kiosk page into its daily table, writing all-clear markers for dialogs."""
    _load_versions(tables, captures, KIOSK)


def load_sync_with_retention(
    tables: TableRoot, captures: DataFrame, days: int = RETENTION_DAYS
) -> None:
    """Load sync pages from working hours, each under its own load time, retaining `days` of history."""
    load_steps = [
        steps.append_and_expire(days),
        steps.stage_last_page,
        steps.log_errors,
    ]
    apply_reports(tables, filter_active_hours(captures), [SYNC], load_steps)


def load_by_timetable(
    tables: TableRoot, captures: DataFrame, reports: Sequence[ReportSpec] = LAG_REPORTS
) -> None:
    """Load lag pages on each portal's timetable, without rollback, skipping unscheduled loads.

    Timetables are built from the root's `portals` and `timetable_slots` tables.
    """
    timetables = build_portal_timetables(
        tables.required("portals"), tables.required("timetable_slots")
    )

    def parse_scheduled_pages(pending_df: DataFrame) -> DataFrame:
        pages_df = assign_slots(check_pages(pending_df, reports), timetables)
        return pages_df.where(~is_load() | F.col("slot_ts").isNotNull())

    load_steps = [steps.append_snapshots, *steps.STAGING_STEPS, steps.log_errors]
    apply_captures(
        tables, captures.where(is_report(reports)), load_steps, parse_scheduled_pages
    )


def replay_failed_runs(tables: TableRoot, captures: DataFrame) -> None:
    """Repair the history by deleting all rows of failed sync runs and loading the retries."""
    _apply_stricter_deletes(
        tables, "sync_history", captures, is_sync_failure(), drop_failed_runs
    )
    apply_reports(tables, captures, [SYNC], [steps.append_successful_runs])


def merge_recaptured(tables: TableRoot, captures: DataFrame) -> None:
    """Upsert lag pages into the history, so that reloading a snapshot replaces it."""
    is_lag_load = is_load_of(*LAG_REPORTS)
    _apply_stricter_deletes(
        tables, "sync_history", captures, is_lag_load, replacement.replace_snapshot
    )
    apply_reports(tables, captures, LAG_REPORTS, [steps.upsert_snapshots])


def load_records(tables: TableRoot, captures: DataFrame) -> None:
    """Load only a cycle's history, staging and two daily tables, and record their rejected rows."""
    apply_captures(tables, captures, [*_LAG_STEPS, *_VERSION_DAY_STEPS])


def load_history(tables: TableRoot, captures: DataFrame) -> None:
    """Run only the history step of a cycle."""
    apply_reports(tables, captures, LAG_REPORTS, [steps.append_snapshots_with_rollback])


def load_version_days(tables: TableRoot, captures: DataFrame) -> None:
    """Load only the two daily tables of a cycle."""
    apply_reports(tables, captures, VERSION_REPORTS, _VERSION_DAY_STEPS)


def refresh_staging(tables: TableRoot, captures: DataFrame) -> None:
    """Run only the staging steps of a cycle."""
    apply_reports(tables, captures, LAG_REPORTS, [*steps.STAGING_STEPS])


def load_current_tables(tables: TableRoot, captures: DataFrame) -> None:
    """Load only staging and the two daily tables of a cycle."""
    apply_captures(tables, captures, [*steps.STAGING_STEPS, *_VERSION_DAY_STEPS])


def replace_staging(tables: TableRoot, captures: DataFrame) -> None:
    """Replace all of a portal's staging rows with its latest sync page."""
    _apply_stricter_deletes(
        tables, "sync_staging", captures, is_load_of(SYNC), replacement.replace_all
    )
    apply_reports(tables, captures, [SYNC], [steps.stage_last_page])


def count_rows(tables: TableRoot, **conditions: Column) -> DataFrame:
    """Count stored rows by cycle table, portal and day. `day` is null for rows without one.

    Each keyword argument adds a count of the rows matching a condition on `kind` or `carried`.
    """

    def scan_with_table_name(name: str) -> DataFrame:
        df = (
            tables[name]
            .scan()
            .to(schema(portal_id=LONG, day=DATE, kind=TEXT, carried=BOOL))
        )
        return df.withColumn("table_name", F.lit(name))

    grouped = union_all(map(scan_with_table_name, CYCLE_TABLES)).groupBy(
        "table_name", "portal_id", "day"
    )
    conditional_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return grouped.agg(F.count("*").alias("row_count"), *conditional_counts)


def get_finished_captures(
    tables: TableRoot, target: str, captures: DataFrame
) -> DataFrame:
    """Return ledger entries for the `captures` already applied to `target`, without reading pages."""
    keys_df = captures.select("capture_id", "portal_id", "captured_at")
    ledger_df = loaded_captures(tables, target, tables["load_ledger"].around(keys_df))
    return lookup(ledger_df, keys_df.select("capture_id"), ["capture_id"], "left_semi")


def _apply_stricter_deletes(
    tables: TableRoot,
    target: str,
    captures: DataFrame,
    clearing: Column,
    delete_rule: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Apply a stricter delete rule for captures a more lenient job already loaded. Inserts no rows."""
    if tables["load_ledger"].exists():
        table = tables[target]
        finished_df = get_finished_captures(tables, target, captures).where(clearing)
        get_merge_scope = (
            table.around if target == "sync_history" else tables.around_portals
        )
        table.merge(
            keep=lambda df: delete_rule(df, finished_df),
            within=get_merge_scope(finished_df),
        )


def _load_versions(tables: TableRoot, captures: DataFrame, spec: ReportSpec) -> None:
    audit_steps = [
        steps.hold_rejects,
        steps.mark_dialogs,
        steps.log_errors,
        steps.queue_alerts,
    ]
    apply_reports(
        tables, captures, [spec], [steps.replace_version_days(spec), *audit_steps]
    )
