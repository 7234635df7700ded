"""Batch loading: skip processed captures, parse the rest once, then update tables and ledger."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.functions.times import day_of
from gridsnap.operators.errors import (
    build_error_log,
    build_write_error_alerts,
    build_write_errors,
)
from gridsnap.operators.pages import check_pages, is_load
from gridsnap.plans.dead_letters import DELIVERY_ERRORS, deliver, replay
from gridsnap.plans.ledger import Parse, loaded_captures, parse_unfinished
from gridsnap.session import (
    Metrics,
    compact,
    repartition_by_source_size,
    materialised,
    start_action,
)
from gridsnap.sources.catalog import (
    BY_FEED,
    PORTAL_BUCKET,
    SPOOLS,
    TableRoot,
    same_buckets,
)
from gridsnap.sources.partitions import (
    PartitionFilter,
    PartitionValues,
    among,
    between_days,
)
from gridsnap.sources.table import Layout, Table
from gridsnap.specs import ReportSpec

_NEIGHBOUR_BITS = 6
# Row group size for parsed pages: readers decode or skip this many at a time.
_GROUP_PAGES = 1024


class TableWriteError(RuntimeError):
    """Some table writes failed. The rest of the load completed, and a rerun retries the failures."""


@dataclass(frozen=True)
class PagePartition:
    """The `capture` and `run` partition values for a group of pages in one `part`.

    `due` lists the tables that need the pages, and `clears` those they can delete rows from.
    """

    capture: PartitionValues
    run: PartitionValues
    due: Sequence[str]
    clears: Sequence[str]
    part: str | None


@dataclass(frozen=True)
class ParsedPages:
    """Parsed captures and their distinct partitions, bounded in number by dates and buckets."""

    rows: DataFrame
    places: Sequence[PagePartition]

    def of_part(self, part: str) -> ParsedPages:
        """Return the pages for one value of the `part` expression passed to `unfinished_pages`."""
        partitions = [partition for partition in self.places if partition.part == part]
        return ParsedPages(self.rows.where(F.col("part") == part), partitions)


@dataclass(frozen=True)
class Batch:
    """The pages not yet loaded into the `target` table, and their partitions."""

    tables: TableRoot
    target: str
    pages: DataFrame
    places: Sequence[PagePartition]

    @property
    def capture_days(self) -> set[date]:
        return {partition.capture["day"] for partition in self.places}

    @property
    def by_capture(self) -> PartitionFilter:
        """Partition filter for the pages' portal buckets and capture times or feeds."""
        return among(partition.capture for partition in self.places)

    @property
    def by_run(self) -> PartitionFilter:
        """Partition filter for the pages' portal buckets and run cut-offs."""
        return among(partition.run for partition in self.places)

    @property
    def by_cleared_run(self) -> PartitionFilter:
        """`by_run` restricted to pages that can delete rows."""
        return among(
            partition.run
            for partition in self.places
            if self.target in partition.clears
        )

    @property
    def by_portal(self) -> PartitionFilter:
        """Partition filter for all data in the pages' portal buckets."""
        return same_buckets(partition.capture for partition in self.places)

    def earlier(self, whole_past: bool = False, all_portals: bool = False) -> DataFrame:
        """Return metadata for the captures that previous runs loaded into the target.

        Captures from earlier days or other portal buckets usually cannot supersede the batch, so
        they are read only if `whole_past` or `all_portals` is set, respectively.
        """
        date_filter = between_days(date.min if whole_past else min(self.capture_days))
        partition_filter = date_filter if all_portals else date_filter & self.by_portal
        return loaded_captures(self.tables, self.target, partition_filter)

    def seen(self, whole_past: bool = False, all_portals: bool = False) -> DataFrame:
        """Union the batch with `earlier` captures, so a late page never overwrites a newer one."""
        previous_captures = self.earlier(whole_past, all_portals)
        return compact(
            self.pages.select(previous_captures.columns).unionByName(previous_captures)
        )

    def loads(self, *specs: ReportSpec) -> DataFrame:
        """Return the `seen` captures that are loads of the given reports."""
        return self.seen().where(is_load_of(*specs))


@dataclass(frozen=True, eq=False)
class LoadStep:
    """The update that a batch applies to one target table.

    The step receives only the pages matching `needs` and is skipped if there are none. The
    optional `clears` predicate identifies pages that delete rows. If the job also updates tables
    listed in `after`, the step runs only once those updates have succeeded. `layout` is required
    only for tables outside the catalog.
    """

    target: str
    update: Callable[[Table, Batch], None]
    needs: Callable[[], Column]
    clears: Callable[[], Column] | None = None
    after: tuple[str, ...] = ()
    layout: Layout | None = None

    def is_due(self) -> Column:
        """Return a predicate for pages that this step needs and has not yet applied."""
        return self.needs() & ~F.array_contains("finished", self.target)

    def run(self, batch: Batch, dependencies: Sequence[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        table = batch.tables.table(self.target, self.layout)
        table.recover()
        self.update(table, batch)


def is_load_of(*specs: ReportSpec) -> Column:
    """Return a predicate for pages that are loads of any of the given reports."""
    return is_report(specs) & is_load()


def apply_captures(
    tables: TableRoot,
    captures: DataFrame,
    steps: Sequence[LoadStep],
    parse: Parse = check_pages,
    ledger_name: str = "load_ledger",
) -> None:
    """Run each step on the captures that the ledger has not yet recorded for its target table."""
    with unfinished_pages(
        tables, captures, steps, parse, ledger_name=ledger_name
    ) as pages:
        apply_pages(tables, pages, steps, ledger_name)


def apply_reports(
    tables: TableRoot,
    captures: DataFrame,
    specs: Sequence[ReportSpec],
    steps: Sequence[LoadStep],
) -> None:
    """Run `apply_captures` on the captures of the given reports only."""
    report_captures = captures.where(is_report(specs))
    apply_captures(tables, report_captures, steps, partial(check_pages, specs=specs))


@contextmanager
def unfinished_pages(
    tables: TableRoot,
    captures: DataFrame,
    steps: Sequence[LoadStep],
    parse: Parse,
    part: Column | None = None,
    ledger_name: str = "load_ledger",
) -> Iterator[ParsedPages]:
    """Parse, materialise and yield the captures still pending for at least one target table.

    The `finished` column lists the tables each capture is already loaded into. This comes from the
    ledger, not the stored rows, so a redelivered capture is not parsed again and cannot restore
    rows that have since been rolled back or expired. Partitions are collected as observed metrics
    while the pages are written, which avoids a separate Spark job. `part` splits the pages into a
    few subsets that can be read independently.
    """
    targets = [step.target for step in steps]
    if len(set(targets)) < len(steps):
        raise ValueError("steps run side by side, so each needs a table of its own")
    with parse_unfinished(tables, ledger_name, captures, targets, parse) as pages:
        pages = pages.drop("header", "fingerprint").withColumn(
            "part", F.lit(part).cast("string")
        )
        # A parsed input split is too large to sort in one task. Repartition it, keeping adjacent
        # capture IDs together.
        pages = repartition_by_source_size(
            pages, [F.shiftright("capture_id", _NEIGHBOUR_BITS)], captures
        )
        # Sort to enable data skipping when reading a single report or only the invalid pages.
        pages = pages.sortWithinPartitions(
            "part", "report", "outcome", F.col("malformed_rows") > 0
        )
        metrics = Metrics(
            places=F.to_json(F.collect_set(_build_partition_struct(tables, steps)))
        )
        partition_cols = [] if part is None else ["part"]
        with materialised(
            metrics.watch(pages), *partition_cols, group_rows=_GROUP_PAGES
        ) as rows:
            yield ParsedPages(
                rows,
                list(map(_parse_partition, json.loads(metrics.of(rows)["places"]))),
            )


def apply_pages(
    tables: TableRoot,
    pages: ParsedPages,
    steps: Sequence[LoadStep],
    ledger_name: str = "load_ledger",
) -> None:
    """Run the steps concurrently on pages from `unfinished_pages`, then update the ledger.

    The ledger is written last, so a recorded capture is fully loaded into the tables it lists.
    Steps are idempotent, so a run interrupted before that point can be recovered by rerunning it.
    If Spark fails to update a table, the other updates continue, each affected page is logged and
    left pending for that table, and `TableWriteError` is raised at the end. Records that cannot be
    written to the error log or the outbox are spooled. Every run starts by replaying them, even if
    it has no pages.
    """
    targets = [step.target for step in steps]
    # Jobs with separate ledgers run concurrently, so each replays only its own table's spool.
    replay_targets = [
        name for name in SPOOLS if ledger_name == "load_ledger" or name in targets
    ]
    write_errors = _try_writes(
        {name: partial(replay, tables, name) for name in replay_targets}
    )
    if pages.places:
        step_errors = _run_steps(tables, pages, steps)
        partition_filter = among(partition.capture for partition in pages.places)
        failure_conditions = {
            step.target: step.is_due() for step in steps if step.target in step_errors
        }
        failure_records = _build_failure_records(
            pages.rows, failure_conditions, step_errors
        )
        writes = {
            name: partial(
                deliver, tables, name, failure_records[name], partition_filter
            )
            for name in failure_records
        }
        successful_targets = [
            F.when(~failure_conditions.get(target, F.lit(False)), target)
            for target in targets
        ]
        newly_loaded_targets = F.array_except(
            F.array_compact(F.array(successful_targets)), "finished"
        )
        ledger_entries = pages.rows.withColumn(
            "loaded_into", newly_loaded_targets
        ).where(F.size("loaded_into") > 0)
        writes[ledger_name] = partial(
            tables[ledger_name].merge, ledger_entries, within=partition_filter
        )
        write_errors |= _try_writes(writes) | step_errors
    if write_errors:
        raise TableWriteError(
            "; ".join(f"{name}: {cause}" for name, cause in write_errors.items())
        )


def _build_partition_struct(tables: TableRoot, steps: Sequence[LoadStep]) -> Column:
    def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
        return F.concat_ws(
            " ", *(F.when(condition, name) for name, condition in conditions.items())
        )

    fields = {
        "capture_day": day_of("captured_at"),
        "capture_hour": F.hour("captured_at"),
        "run_day": day_of("cut_off"),
        "run_hour": F.hour("cut_off"),
        "bucket": tables.granularity.bucket(),
        "feed": BY_FEED.value(),
        "due": concat_matching_names({step.target: step.is_due() for step in steps}),
        "clears": concat_matching_names(
            {step.target: step.clears() for step in steps if step.clears}
        ),
        "part": F.col("part"),
    }
    return F.struct([expr.alias(name) for name, expr in fields.items()])


def _parse_partition(fields: Mapping) -> PagePartition:
    def get_partition_values(prefix: str) -> dict:
        day, hour, bucket = map(
            fields.get, (f"{prefix}_day", f"{prefix}_hour", "bucket")
        )
        return {
            "day": day and date.fromisoformat(day),
            "hour": hour,
            PORTAL_BUCKET: bucket,
        }

    capture_values = {
        **get_partition_values("capture"),
        BY_FEED.name: fields.get("feed"),
    }
    target_lists = (fields[name].split() for name in ("due", "clears"))
    return PagePartition(
        capture_values, get_partition_values("run"), *target_lists, fields.get("part")
    )


def _run_steps(
    tables: TableRoot, pages: ParsedPages, steps: Sequence[LoadStep]
) -> dict[str, str]:
    """Run all steps to completion and return the error message for each failed table update."""
    futures = {}
    for step in sorted(steps, key=lambda step: bool(step.after)):
        if step_partitions := [
            partition for partition in pages.places if step.target in partition.due
        ]:
            batch = Batch(
                tables, step.target, pages.rows.where(step.is_due()), step_partitions
            )
            dependencies = [futures[name] for name in step.after if name in futures]
            futures[step.target] = start_action(
                tables.spark, partial(step.run, batch, dependencies)
            )
    wait(futures.values())
    return _try_writes({name: future.result for name, future in futures.items()})


def _build_failure_records(
    pages: DataFrame,
    failure_conditions: Mapping[str, Column],
    errors: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Build error log and alert records for pages that failed to load, using each one's first error."""
    if not failure_conditions:
        return {}
    first_error = F.coalesce(
        *(
            F.when(has_failed, errors[name])
            for name, has_failed in failure_conditions.items()
        )
    )
    write_errors = build_write_errors(pages, first_error)
    return {
        "error_log": build_error_log(write_errors),
        "alerts": build_write_error_alerts(write_errors),
    }


def _try_writes(writes: Mapping[str, Callable[[], object]]) -> dict[str, str]:
    """Attempt each table write in order and return the error message for each that fails in Spark."""
    errors = {}
    for name, write in writes.items():
        try:
            write()
        except DELIVERY_ERRORS as error:
            errors[name] = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
            )
    return errors
