"""Incrementally load a landing folder, reading only new or changed files.

The ledger already prevents a processed capture from being parsed again, but checking it requires
reading the ids from every file ever landed. Each run therefore first compares the folder listing
with a manifest of processed files by path, size and modification time. Unlike a streaming source,
this also detects a file that has grown under the same name.

Three tables hold the state: `landing_manifest` has one row per file read by a run, `landing_runs`
has one row per run, and `landed_captures` records the file in which each capture first arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridsnap.files import literal_path
from gridsnap.functions.times import local_time_literal
from gridsnap.operators.joins import lookup, union_all
from gridsnap.plans.loads import run_cycle
from gridsnap.plans.transfer import accepted_json_lines
from gridsnap.session import (
    TASK_BYTES,
    compact,
    listing_in_few_tasks,
    materialised,
    stored,
)
from gridsnap.sources.captures import list_files, read_parquet_captures
from gridsnap.sources.catalog import TableRoot

FILE_STATES = ("new", "changed", "unchanged")
# Maximum number of paths held in client memory and passed to a single reader.
FILES_PER_SCAN = 10_000

_FILE_VERSION_COLUMNS = ("file", "size", "modified_at")


@dataclass(frozen=True)
class LandingJob:
    """A job that runs `load` incrementally over a folder of Parquet or JSON files.

    Processed files are tracked per job `name`, so several jobs can consume the same folder.
    Files are opened once each, oldest first, and compacted into a few large files. Every load
    rewrites the partitions it touches, so all files go into one batch unless `max_files` is set.
    """

    name: str = "cycle"
    load: Callable[[TableRoot, DataFrame], object] = run_cycle
    file_format: str = "parquet"
    max_files: int | None = None

    def __post_init__(self) -> None:
        invalid_max_files = self.max_files is not None and self.max_files < 1
        if self.file_format not in ("parquet", "json") or invalid_max_files:
            raise ValueError(
                "a landing job reads Parquet or JSON files, at least one at a time"
            )

    def run(self, tables: TableRoot, folder: str) -> DataFrame:
        """Load files added or changed since the last run and return one row per file in the folder.

        The result has the columns `run_no`, `file`, `state`, `rows_read` and `new_captures`.
        A file is added to the manifest only after the load has written all its tables, using the
        metadata listed before the read. The next run therefore reads it again if this run fails or
        the file changes in the meantime.
        """
        last_run_no = (
            self._own(tables["landing_runs"].read()).agg(F.max("run_no")).first()[0]
        )
        run_columns = {"job": F.lit(self.name), "run_no": F.lit((last_run_no or 0) + 1)}
        manifest = tables["landing_manifest"]
        manifest.recover()
        files = _with_file_states(
            list_files(tables.spark, folder), self._own(manifest.read())
        )
        files = stored(files.withColumns(run_columns), "listing")
        pending = files.where(F.col("state") != "unchanged").orderBy(
            "modified_at", "file"
        )
        pending_iter = pending.toLocalIterator()
        for first_file in pending_iter:
            batch_files = islice(chain([first_file], pending_iter), self.max_files)
            chunk_dfs = []
            with ExitStack() as stack:
                while chunk := list(islice(batch_files, FILES_PER_SCAN)):
                    chunk_dfs.append(stack.enter_context(self._read(tables, chunk)))
                    last_file = chunk[-1]
                in_batch = F.struct("modified_at", "file").between(
                    _file_order_key(first_file), _file_order_key(last_file)
                )
                self._ingest(tables, pending.where(in_batch), union_all(chunk_dfs))

        state_counts = [
            F.count_if(F.col("state") == state).alias(f"{state}_files")
            for state in FILE_STATES
        ]
        tables["landing_runs"].insert(files.agg(*state_counts).withColumns(run_columns))
        join_key = ["job", "run_no", *_FILE_VERSION_COLUMNS]
        count_columns = ["rows_read", "new_captures"]
        report = lookup(
            files, manifest.read().select(*join_key, *count_columns), join_key, "left"
        )
        return report.select("run_no", "file", "state", *count_columns).fillna(
            0, count_columns
        )

    def history_rows(self, tables: TableRoot) -> DataFrame:
        """Count current `history_rows` per `file`, attributing each capture to its first file."""
        by_capture = (
            tables["sync_history"]
            .scan()
            .dropna(subset="capture_id")
            .groupBy("capture_id")
        )
        capture_counts = self._own(tables["landed_captures"].read()).join(
            by_capture.count(), "capture_id"
        )
        return capture_counts.groupBy("file").agg(F.sum("count").alias("history_rows"))

    def _ingest(self, tables: TableRoot, files: DataFrame, captures: DataFrame) -> None:
        landed_table = tables["landed_captures"]
        id_columns = ["capture_id", "portal_id", "captured_at"]
        with materialised(
            compact(captures.select(*id_columns, "file"))
        ) as capture_files:
            self.load(tables, captures.drop("file"))
            partitions = landed_table.around(capture_files)
            first_files = (
                compact(capture_files)
                .groupBy(id_columns)
                .agg(F.min("file").alias("file"))
            )
            landed_table.merge(first_files.join(files, "file"), within=partitions)
            join_key = ["job", "run_no", *_FILE_VERSION_COLUMNS]
            new_counts = (
                landed_table.read(partitions)
                .groupBy(join_key)
                .agg(F.count("*").alias("new_captures"))
            )
            read_counts = capture_files.groupBy("file").agg(
                F.count("*").alias("rows_read")
            )
            manifest_rows = files.join(read_counts, "file", "left").join(
                new_counts, join_key, "left"
            )
            tables["landing_manifest"].insert(
                manifest_rows.fillna(0, ["rows_read", "new_captures"])
            )

    @contextmanager
    def _read(self, tables: TableRoot, files: Sequence[Row]) -> Iterator[DataFrame]:
        """Materialise the captures in `files`, coalesced according to the total input size."""
        spark = tables.spark
        paths = [literal_path(file.path) for file in files]
        total_bytes = sum(file.size for file in files)
        file_path = F.col("_metadata.file_path")
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
        )
        with listing_in_few_tasks(spark):
            if self.file_format == "parquet":
                df = read_parquet_captures(spark, *paths).withColumn("file", file_path)
                captures_context = materialised(df.coalesce(num_partitions))
            else:
                lines = spark.read.text(paths).select("value", file_path.alias("file"))
                captures_context = accepted_json_lines(
                    tables, lines.coalesce(num_partitions)
                )
        with captures_context as captures:
            yield captures

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("job") == self.name)


def _with_file_states(listed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add a `state` column by comparing each listed file with its last processed version."""
    last_version = (
        F.max(F.struct("run_no", "modified_at", "size"))
        .dropFields("run_no")
        .alias("last")
    )
    joined = listed.join(manifest.groupBy("file").agg(last_version), "file", "left")
    is_unchanged = F.col("last") == F.struct("modified_at", "size")
    state = (
        F.when(F.isnull("last"), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return joined.withColumn("state", state).drop("last")


def _file_order_key(file: Row) -> Column:
    modified_at = local_time_literal(file.modified_at).alias("modified_at")
    return F.struct(modified_at, F.lit(file.file).alias("file"))
