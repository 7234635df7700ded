"""Catalog of the tables that jobs maintain under a root directory, and their layouts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from gridsnap import schemas
from gridsnap.files import create_marker_file, find_paths, path_exists
from gridsnap.functions.choices import is_feed
from gridsnap.functions.times import day_of
from gridsnap.schemas import BOOL, DATE, INT, LONG, TEXT, TEXTS, TIME, schema
from gridsnap.session import run_together, start_action, work_folder
from gridsnap.sources.inputs import read_table, table_path
from gridsnap.sources.partitions import (
    PartitionColumn,
    PartitionFilter,
    PartitionValues,
    among,
    between_days,
)
from gridsnap.sources.table import Layout, Table
from gridsnap.specs import FEEDS

SPARE_FEED_FOLDERS = 8
PORTAL_BUCKET = "portal_bucket"


def feed_folder(feed: Column) -> Column:
    """Return a feed's partition value.

    Feed cells are free text, so unknown feeds are hashed into a few fallback partitions.
    """
    name = F.upper(feed)
    fallback = F.concat(
        F.lit("other-"), F.pmod(F.crc32(name), SPARE_FEED_FOLDERS).cast("string")
    )
    return F.when(name.isin(*FEEDS), name).otherwise(fallback)


def by_day(time_col: str) -> PartitionColumn:
    """Partition by the date of a column."""
    return PartitionColumn("day", DATE, lambda: day_of(time_col))


def by_text(column: str) -> PartitionColumn:
    """Partition by a low-cardinality string column."""
    return PartitionColumn(column, TEXT, lambda: F.col(column))


def by_hour(time_col: str) -> PartitionColumn:
    """Subpartition each day by the hour of a column."""
    return PartitionColumn("hour", INT, lambda: F.hour(time_col))


def same_buckets(partitions: Iterable[PartitionValues]) -> PartitionFilter:
    """Return a filter, usable on any table, matching the portal buckets of `partitions`."""
    return among(
        {PORTAL_BUCKET: partition.get(PORTAL_BUCKET)} for partition in partitions
    )


def from_first_day(partitions: Sequence[PartitionValues]) -> PartitionFilter:
    """Return a filter matching the portal buckets of `partitions` from their earliest day on."""
    return between_days(
        min(partition["day"] for partition in partitions)
    ) & same_buckets(partitions)


@dataclass(frozen=True)
class Granularity:
    """Partition granularity of a table root. Deleting a row rewrites its entire partition.

    Portals are hashed into `buckets`, and `hourly` also partitions the history by hour. Choose
    enough buckets to make correcting one portal cheap, but few enough to avoid small files.
    """

    buckets: int = 1
    hourly: bool = False

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError("a root needs at least one bucket")

    def bucket(self) -> Column:
        """Return the hash bucket expression for `portal_id`."""
        return F.pmod(F.hash(F.col("portal_id").cast("long")), F.lit(self.buckets))

    def refine(self, layout: Layout) -> Layout:
        """Return `layout` with hour and bucket partitioning added where enabled and supported."""
        partition_cols = layout.folders
        if layout.hour_of and self.hourly:
            partition_cols += (by_hour(layout.hour_of),)
        if layout.by_portal and self.buckets > 1:
            partition_cols += (PartitionColumn(PORTAL_BUCKET, INT, self.bucket),)
        return replace(layout, folders=partition_cols)


# Small partitions benefit incremental updates, but not a one-off full load.
ONE_OFF_GRANULARITY = Granularity()
LIVE_GRANULARITY = Granularity(buckets=16, hourly=True)

BY_FEED = PartitionColumn("feed_folder", TEXT, lambda: feed_folder(F.col("feed")))

# Every loaded row records its source capture and row number. This makes loads idempotent and lets
# late-arriving captures be ordered against existing rows.
ROW_KEY = ("capture_id", "row_no")
ROW_LINEAGE = schema(capture_id=LONG, row_no=INT, captured_at=TIME)

_CAPTURE_FACTS = schema(
    capture_id=LONG,
    portal_id=LONG,
    report=TEXT,
    feed=TEXT,
    cut_off=TIME,
    captured_at=TIME,
    landed_at=TIME,
    outcome=TEXT,
    cell_rows=LONG,
    malformed_rows=LONG,
)
_LEDGER = StructType([*_CAPTURE_FACTS, *schema(loaded_into=TEXTS)])
_ERROR_LOG = schema(
    capture_id=LONG,
    row_no=INT,
    portal_id=LONG,
    report=TEXT,
    kind=TEXT,
    logged_at=TIME,
    message=TEXT,
    log_line=TEXT,
)
_ALERTS = schema(
    capture_id=LONG,
    row_no=INT,
    alert_id=TEXT,
    portal_id=LONG,
    report=TEXT,
    kind=TEXT,
    logged_at=TIME,
    title=TEXT,
    text=TEXT,
)
_QUARANTINE = schema(
    capture_id=LONG, row_no=INT, portal_id=LONG, reason=TEXT, cells=TEXTS
)
_ACCEPTED = StructType([*schema(capture_id=LONG, row_no=INT), *schemas.SYNC_STAGING])
_SOURCE = schema(source_capture_id=LONG, source_entry=LONG)
_HISTORY_KEY = (*ROW_KEY, *_SOURCE.names)
_HISTORY_LINEAGE = StructType(
    [*ROW_LINEAGE, *schema(origin=TEXT, slot_ts=TIME, carried=BOOL), *_SOURCE]
)
_BACKLOG = StructType(
    [
        *ROW_LINEAGE,
        *schema(report=TEXT, cut_off=TIME, outcome=TEXT),
        *schemas.SYNC_STAGING,
    ]
)
_PAGE_ROW = schema(capture_id=LONG, row_no=INT, portal_id=LONG, report=TEXT)
_REJECTED = StructType(
    [
        *_PAGE_ROW,
        *schema(page_feed=TEXT, cut_off=TIME, captured_at=TIME),
        *schema(cells=TEXTS, reason=TEXT, undone=BOOL),
    ]
)
_REPAIRED = StructType(
    [
        *_PAGE_ROW,
        *schema(store_code=TEXT, first_ts=TIME, second_ts=TIME, written_to=TEXTS),
    ]
)
_FILE_READ = schema(job=TEXT, run_no=INT, file=TEXT, size=LONG, modified_at=TIME)
_MANIFEST = StructType(
    [*_FILE_READ, *schema(state=TEXT, rows_read=LONG, new_captures=LONG)]
)
_LANDED = StructType(
    [*schema(capture_id=LONG, portal_id=LONG, captured_at=TIME), *_FILE_READ]
)
_RUNS = schema(
    job=TEXT, run_no=INT, new_files=LONG, changed_files=LONG, unchanged_files=LONG
)
_CAPTURED = schema(captured_at=TIME)
_ERROR_KEY = (*ROW_KEY, "kind")
_per_portal_layout = partial(Layout, by_portal=True)
_LOAD_DAY = (by_day("loaded_at"),)
_LEDGER_LAYOUT = _per_portal_layout(_LEDGER, (by_day("captured_at"),))
_LOG_LAYOUT = _per_portal_layout(_ERROR_LOG, (by_day("logged_at"),), _ERROR_KEY)
_OUTBOX_LAYOUT = _per_portal_layout(_ALERTS, (by_day("logged_at"),), _ERROR_KEY)
_COMPACTED_LEDGER = schema(
    ledger=TEXT,
    day=DATE,
    loaded_into=TEXTS,
    block=LONG,
    bitmap=BinaryType(),
    positions=ArrayType(INT),
)

LEDGERS = (
    "load_ledger",
    "outcome_ledger",
    "error_ledger",
    "alert_ledger",
    "quarantine_ledger",
)
# Spool tables for entries that could not be written to the error log or the alert outbox.
SPOOLS = {"error_log": "error_log_spool", "alerts": "alerts_spool"}

LAYOUTS = {
    "sync_history": _per_portal_layout(
        schemas.SYNC_HISTORY,
        (by_day("cut_off"),),
        _HISTORY_KEY,
        _HISTORY_LINEAGE,
        hour_of="cut_off",
    ),
    "sync_staging": _per_portal_layout(
        schemas.SYNC_STAGING, (BY_FEED,), ROW_KEY, ROW_LINEAGE
    ),
    "staging_backlog": _per_portal_layout(_BACKLOG, (by_day("captured_at"),), ROW_KEY),
    "staging_versions": _per_portal_layout(
        schemas.STAGING_VERSIONS,
        (by_day("cleared_at"),),
        ("entry", "capture_id", "cleared_by"),
    ),
    "pos_versions": _per_portal_layout(
        schemas.POS_VERSIONS, _LOAD_DAY, ROW_KEY, ROW_LINEAGE
    ),
    "kiosk_versions": _per_portal_layout(
        schemas.KIOSK_VERSIONS, _LOAD_DAY, ROW_KEY, ROW_LINEAGE
    ),
    "all_clear": _per_portal_layout(
        schemas.ALL_CLEAR, _LOAD_DAY, ("capture_id",), schema(capture_id=LONG)
    ),
    "error_log": _LOG_LAYOUT,
    "error_log_spool": _LOG_LAYOUT,
    "alerts": _OUTBOX_LAYOUT,
    "alerts_spool": _OUTBOX_LAYOUT,
    "rejected_rows": _per_portal_layout(
        _REJECTED, (by_day("captured_at"),), (*ROW_KEY, "undone")
    ),
    "repair_log": _per_portal_layout(
        _REPAIRED, (by_day("captured_at"),), ROW_KEY, _CAPTURED
    ),
    "landing_manifest": Layout(
        _MANIFEST, (by_day("modified_at"),), tuple(_FILE_READ.names)
    ),
    "landing_runs": Layout(_RUNS, (by_text("job"),), ("job", "run_no")),
    "landed_captures": _per_portal_layout(
        _LANDED, (by_day("captured_at"),), ("job", "capture_id")
    ),
    "quarantine": Layout(_QUARANTINE, (by_day("captured_at"),), ROW_KEY, _CAPTURED),
    "accepted_rows": Layout(_ACCEPTED, (by_day("captured_at"),), ROW_KEY, _CAPTURED),
    "capture_log": Layout(_CAPTURE_FACTS, (by_day("captured_at"),), ("capture_id",)),
    **dict.fromkeys(LEDGERS, _LEDGER_LAYOUT),
    "folded_ledgers": Layout(_COMPACTED_LEDGER, (by_text("ledger"), by_day("day"))),
    "stores": Layout(schemas.STORES),
    "portals": Layout(schemas.PORTALS),
    "timetable_slots": Layout(schemas.TIMETABLE_SLOTS),
    "alert_routes": Layout(schemas.ALERT_ROUTES),
}


class TableRoot:
    """A directory of managed tables, accessed by name. Reports can read it as a data directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> Table:
        return self.table(name)

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return the named table, using its catalog layout unless `layout` is given."""
        layout = self.granularity.refine(layout or LAYOUTS[name])
        return Table(self.spark, table_path(self.path, name), layout)

    @property
    def granularity(self) -> Granularity:
        """The granularity recorded by `fix_granularity`, defaulting to the coarsest."""
        for marker_path in find_paths(self.spark, f"{self.path}/_GRANULARITY-*"):
            _, buckets, period = marker_path.rsplit("-", 2)
            return Granularity(int(buckets), period == "hourly")
        return ONE_OFF_GRANULARITY

    def is_new(self) -> bool:
        """Return whether the root has no granularity marker and no partitioned table data."""
        patterns = ("_GRANULARITY-*", "*.parquet/*=*")
        return not any(
            path_exists(self.spark, f"{self.path}/{pattern}") for pattern in patterns
        )

    def fix_granularity(self, granularity: Granularity) -> None:
        """Record a new root's partition granularity, which cannot be changed afterwards."""
        if not self.is_new() and granularity != self.granularity:
            raise ValueError(
                f"{self.path} has {self.granularity}; adopt it into a new root"
            )
        period = "hourly" if granularity.hourly else "daily"
        create_marker_file(
            self.spark, f"{self.path}/_GRANULARITY-{granularity.buckets}-{period}"
        )

    def around_portals(self, df: DataFrame) -> PartitionFilter:
        """Return a filter, usable on any table, matching the buckets of the portals in `df`."""
        buckets_df = df.select(
            self.granularity.bucket().alias(PORTAL_BUCKET)
        ).distinct()
        return among(row.asDict() for row in buckets_df.collect())

    def required(self, name: str) -> DataFrame:
        """Read a user-supplied table, raising `FileNotFoundError` if it is missing."""
        table = self[name]
        if not path_exists(self.spark, table.path):
            raise FileNotFoundError(table.path)
        return read_table(self.spark, self.path, name)

    def adopt(self, data_dir: str, table_names: Iterable[str]) -> None:
        """Copy existing tables into this root without modifying the originals."""
        copy_actions = [
            partial(self[name].create, read_table(self.spark, data_dir, name))
            for name in table_names
        ]
        run_together(self.spark, copy_actions)

    def publish(
        self, name: str, df: DataFrame, *partition_cols: PartitionColumn
    ) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.table(name, Layout(df.schema, partition_cols))
        table.replace(df)
        return table.read()


class WorkingCopy(TableRoot):
    """A new table root in the shared directory, seeded with copies of the named tables.

    Tables are copied in the background while the job parses its input. Accessing a table blocks
    until its copy completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *table_names: str,
        granularity: Granularity = ONE_OFF_GRANULARITY,
    ):
        super().__init__(spark, work_folder(spark, "tables"))
        self.fix_granularity(granularity)
        copy_tables = partial(TableRoot(spark, self.path).adopt, data_dir)
        self._copies = {
            name: start_action(spark, partial(copy_tables, [name]))
            for name in table_names
        }

    def table(self, name: str, layout: Layout | None = None) -> Table:
        if name in self._copies:
            self._copies[name].result()
        return super().table(name, layout)

    def wait(self) -> None:
        """Wait for all copies to complete. Call this before passing the root's path elsewhere."""
        for future in self._copies.values():
            future.result()


def scan_staging(tables: TableRoot, feed: str | None = None) -> DataFrame:
    """Read staging rows, optionally filtered to one feed.

    The feed is matched case-insensitively, and only its partition is scanned.
    """
    staging = tables["sync_staging"]
    if feed is None:
        return staging.read()
    partition_filter = F.col(BY_FEED.name) == feed_folder(F.lit(feed))
    return (
        staging.scan()
        .where(partition_filter & is_feed(feed))
        .select(staging.layout.schema.names)
    )
