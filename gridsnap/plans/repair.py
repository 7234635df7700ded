"""Reprocess rejected rows into their target tables after the validation rules have been relaxed.

Loads quarantine rejected rows in `rejected_rows`, and the ledger records subsequent captures. This
is enough to determine where a row would be had it been accepted, so the source pages are not needed
and only the partitions of the released rows are touched.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.operators import history, replacement
from gridsnap.operators.joins import lookup, union_all
from gridsnap.operators.records import to_typed_records, matches_page_feed
from gridsnap.operators.rejects import WiderRules, describe_released, released_rows
from gridsnap.plans.batch import is_load_of
from gridsnap.plans.ledger import finished_in_partitions, loaded_captures
from gridsnap.session import materialised, run_together
from gridsnap.sources.catalog import ROW_KEY, TableRoot, from_first_day
from gridsnap.sources.partitions import PartitionFilter
from gridsnap.sources.table import RowRule
from gridsnap.specs import LAG_REPORTS, SYNC, VERSION_REPORTS, ReportSpec


def reprocess_rejects(tables: TableRoot, rules: WiderRules | Mapping) -> None:
    """Backfill history, staging and the daily tables as if `rules` had applied to every load.

    Released rows keep their cut-off and load time, so rows that a failed run, maintenance or a later
    page would have deleted are excluded. Each is recorded in `repair_log` with the tables it was
    written to, then deleted from `rejected_rows`. If interrupted before that, rerun the repair.
    Rows from an incomplete load stay quarantined until a later repair.
    """
    if not isinstance(rules, WiderRules):
        rules = WiderRules.from_dict(rules)
    quarantine = tables["rejected_rows"]
    quarantine.recover()
    if not (quarantine_partitions := quarantine.filled()):
        return
    repair = _Repair(tables, from_first_day(quarantine_partitions))
    with materialised(
        repair.finished(released_rows(quarantine.read(), rules))
    ) as released:
        if not (partitions := quarantine.around(released)).listed:
            return
        lag_rows = released.where(is_report(LAG_REPORTS))
        writes = [partial(repair.history, lag_rows), partial(repair.staging, lag_rows)]
        writes += [
            partial(repair.version_days, released, spec) for spec in VERSION_REPORTS
        ]
        targets_by_row = union_all(run_together(tables.spark, writes)).groupBy(*ROW_KEY)
        targets_by_row = targets_by_row.agg(
            F.sort_array(F.collect_set("table")).alias("written_to")
        )
        log_entries = describe_released(
            lookup(released, targets_by_row, ROW_KEY, "left")
        )
        log_entries = log_entries.withColumn(
            "written_to", F.coalesce("written_to", F.array())
        )
        tables["repair_log"].merge(log_entries, within=partitions)
        drop_released = partial(
            lookup, other=released.select(*ROW_KEY), on=ROW_KEY, how="left_anti"
        )
        quarantine.merge(keep=drop_released, within=partitions, cleared=partitions)


def repair_report(tables: TableRoot) -> DataFrame:
    """Return every row ever rejected, with its `released` flag, repaired values and target tables."""
    repair_log = tables["repair_log"].read()
    id_columns = ("capture_id", "row_no", "portal_id", "report")
    quarantined = (
        tables["rejected_rows"]
        .read()
        .withColumn("written_to", F.array().cast("array<string>"))
    )
    return union_all(
        df.select(
            *id_columns,
            F.lit(is_released).alias("released"),
            *repair_log.drop(*id_columns).columns,
        )
        for df, is_released in (
            (repair_log, True),
            (quarantined.to(repair_log.schema), False),
        )
    )


def exclude_from_history(tables: TableRoot, keep: RowRule) -> None:
    """Flag rejected lag rows that a maintenance rule would delete, so repairs omit them from history."""
    quarantine = tables["rejected_rows"]
    quarantine.recover()
    if quarantine.filled():
        lag_rows = quarantine.read().where(is_report(LAG_REPORTS) & F.isnull("undone"))
        with materialised(
            lookup(lag_rows, keep(lag_rows).select(*ROW_KEY), ROW_KEY, "left_anti")
        ) as excluded:
            if (partitions := quarantine.around(excluded)).listed:
                flagged = excluded.withColumn("undone", F.lit(True))
                quarantine.refresh(flagged, excluded.select(*ROW_KEY), partitions)


@dataclass(frozen=True)
class _Repair:
    """The write steps of a repair. Each returns the keys of the rows now in its target `table`."""

    tables: TableRoot
    since: PartitionFilter

    def loaded(self, target: str) -> DataFrame:
        return loaded_captures(self.tables, target, self.since)

    def finished(self, df: DataFrame) -> DataFrame:
        """Filter to rows of completed loads. Staging is written after history, so it implies both."""
        daily_target = F.concat("report", F.lit("_versions"))
        final_target = F.when(is_report(LAG_REPORTS), "sync_staging").otherwise(
            daily_target
        )
        ledger_entries = finished_in_partitions(
            self.tables, "load_ledger", self.tables["rejected_rows"].read()
        )
        is_loaded = F.array_contains("loaded_into", final_target)
        return lookup(df, ledger_entries, ["capture_id"], "left_semi", where=is_loaded)

    def history(self, lag_rows: DataFrame) -> DataFrame:
        records = to_typed_records(
            lag_rows.where(matches_page_feed() & F.isnull("undone")), SYNC
        )
        failures = history.filter_sync_failures(self.loaded("sync_history"))
        records = history.rollback_failures(
            records.withColumnRenamed("report", "origin"), failures
        )
        return self._add("sync_history", records)

    def staging(self, lag_rows: DataFrame) -> DataFrame:
        records = to_typed_records(lag_rows, SYNC)
        loads = self.loaded("sync_staging")
        # Superseded rows also count as having been staged, so blank pages may carry them forward.
        self.tables["staging_backlog"].insert(records)
        current_records = replacement.replace_feed(
            records, loads.where(is_load_of(*LAG_REPORTS))
        )
        return self._add("sync_staging", current_records)

    def version_days(self, released: DataFrame, spec: ReportSpec) -> DataFrame:
        table_name = f"{spec.report}_versions"
        table = self.tables[table_name]
        loads = self.loaded(table_name).where(is_load_of(spec))
        records = to_typed_records(released.where(is_report([spec])), spec)
        records = records.withColumn("loaded_at", F.col("captured_at"))
        table.recover()
        latest_loads = replacement.get_latest_daily_loads(
            loads, table.scan(table.around(records))
        )
        with materialised(
            latest_loads.join(records, "capture_id", "left_semi")
        ) as repaired_loads:
            # The day is empty unless it was restored from an earlier page, which is now superseded.
            drop_superseded = partial(replacement.replace_day, loads=repaired_loads)
            return self._add(
                table_name,
                records.join(repaired_loads, "capture_id", "left_semi"),
                drop_superseded,
            )

    def _add(
        self, table_name: str, df: DataFrame, keep: RowRule | None = None
    ) -> DataFrame:
        table = self.tables[table_name]
        partitions = table.around(df)
        if partitions.listed:
            table.merge(df, keep, partitions)
        stored_rows = table.scan(partitions).dropna(subset="row_no")
        return stored_rows.select(*ROW_KEY, F.lit(table_name).alias("table"))
