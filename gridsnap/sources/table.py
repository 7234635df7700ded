"""Partitioned Parquet tables updated with Spark's native appends and partition overwrites.

Existing files are replaced only when a write job commits, so a failed write leaves the table
readable. This module never deletes a path itself. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from gridsnap.files import create_marker_file, find_paths, path_exists
from gridsnap.operators.joins import lookup
from gridsnap.session import cached, compact, is_small, materialised, run_together
from gridsnap.sources.partitions import (
    PartitionColumn,
    PartitionFilter,
    PartitionValues,
    among,
)

RowRule = Callable[[DataFrame], DataFrame]

# Up to this many small files, writing from a single task is faster than shuffling to several.
_SMALL_PARTITION_COUNT = 16


@dataclass(frozen=True)
class Layout:
    """The storage layout of a table.

    `schema` is the user-facing schema. `lineage` adds columns that trace a row to its source, and
    `key` is the merge key that `Table.merge` uses to detect existing rows. `folders` lists the
    partition columns. A table root may subpartition further: by the hour of the `hour_of` column,
    and by portal if `by_portal` is set.
    """

    schema: StructType
    folders: tuple[PartitionColumn, ...] = ()
    key: tuple[str, ...] = ()
    lineage: StructType = field(default_factory=StructType)
    by_portal: bool = False
    hour_of: str | None = None

    @property
    def row_schema(self) -> StructType:
        return StructType([*self.schema, *self.lineage])

    @property
    def folder_schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.folders]
        )

    @property
    def stored_schema(self) -> StructType:
        columns = {
            column.name: column for column in (*self.row_schema, *self.folder_schema)
        }
        return StructType(list(columns.values()))


class Table:
    """A Parquet table at `path` that reads as empty until its first write.

    Several methods accept `within`, a filter that limits which partitions are listed and read. It
    must cover every partition in which the call inserts or deletes rows.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder_names = layout.folder_schema.names

    def exists(self) -> bool:
        """Return whether any write has committed. A killed write leaves only temporary files."""
        return path_exists(self.spark, self.path + "/{[^._]*,_SUCCESS}")

    def scan(self, within: PartitionFilter | None = None) -> DataFrame:
        """Read the table, including its lineage and partition columns."""
        paths = [self.path] if self.exists() else []
        if paths and self._folder_names and within:
            paths = sorted({file.rpartition("/")[0] for file in self._files(within)})
        elif paths:
            self._require_folders()
        if not paths:
            return self.spark.sql("SELECT 1 LIMIT 0").to(
                self.layout.stored_schema.toNullable()
            )
        reader = self.spark.read.schema(self.layout.stored_schema)
        return reader.option("basePath", self.path).parquet(*paths)

    def read(self, within: PartitionFilter | None = None) -> DataFrame:
        """Read the table with its user-facing schema."""
        return self.scan(within).select(self.layout.schema.names)

    def filled(self, within: PartitionFilter | None = None) -> list[PartitionValues]:
        """Return the partition values of the non-empty partitions without opening any files."""
        return [
            partition.asDict() for partition in _as_rows(self._files(within).values())
        ]

    def around(self, rows: DataFrame) -> PartitionFilter:
        """Build a filter for the partitions that `rows` belong to."""
        return among(
            partition.asDict() for partition in self._partitions(self._conform(rows))
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`, raising FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(f"the table {self.path} already exists")
        self._append(self._conform(rows))

    def insert(self, rows: DataFrame) -> None:
        """Append rows whose key is not in the table yet, reading only their target partitions."""
        if not (self.layout.folders and self.exists()):
            self.merge(rows)
            return
        with cached(self._conform(rows)) as rows:
            self.merge(rows, within=self.around(rows))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions that `rows` belong to, leaving the others unchanged."""
        self.recover()
        self._overwrite(self._conform(rows))

    def replace(self, rows: DataFrame, within: PartitionFilter | None = None) -> None:
        """Overwrite the whole table, or all partitions matching `within`, with `rows`."""
        self.recover()
        self._rewrite(self._conform(rows), within)

    def clear(self, within: PartitionFilter | None = None) -> None:
        """Truncate the table, or the partitions matching `within`."""
        self._empty(_as_rows(self.filled(within)))

    def merge(
        self,
        source_df: DataFrame | None = None,
        keep: RowRule | None = None,
        within: PartitionFilter | None = None,
        cleared: PartitionFilter | None = None,
    ) -> None:
        """Update the table to `keep(existing rows + source_df)` without reinserting existing keys.

        `keep` must evaluate each row independently, and rows that share a key must be identical.
        Only partitions with deletes are rewritten; the others are appended to or left unchanged.
        Finding them costs an extra pass, unless the caller knows which keys `keep` deletes and
        passes their partitions as `cleared`, in which case all of those are rewritten. The merge
        is idempotent and safe to retry after a partial failure.
        """
        self.recover()
        existing_df = self.scan(within)
        incoming_df = (
            existing_df.limit(0) if source_df is None else self._conform(source_df)
        )
        if keep and is_small(keep(existing_df.unionByName(incoming_df))):
            keep = _on_single_partition(keep)
        if not (keep and self.exists()):
            if source_df is not None:
                self._append(
                    self._missing(
                        keep(incoming_df) if keep else incoming_df, existing_df
                    ),
                    within,
                )
        elif cleared:
            rewrite_partitions = _as_rows(self.filled(cleared))
            append_filter = (
                None if source_df is None else ~self._among(rewrite_partitions)
            )
            self._apply_rule(
                existing_df,
                incoming_df,
                keep,
                append_filter,
                rewrite_partitions,
                within,
            )
        else:
            append_partitions, rewrite_partitions = self._changes(
                existing_df, incoming_df, keep
            )
            append_filter = (
                self._among(append_partitions) if append_partitions else None
            )
            self._apply_rule(
                existing_df,
                incoming_df,
                keep,
                append_filter,
                rewrite_partitions,
                within,
            )

    def refresh(
        self, rows: DataFrame, scope: DataFrame, within: PartitionFilter | None = None
    ) -> None:
        """Replace the existing rows that match `scope` on all of its columns with `rows`.

        The layout's key must distinguish an updated row from its previous version. `rows` may be
        derived from the table itself. Unchanged partitions are not rewritten.
        """
        self.recover()
        with materialised(rows) as rows:
            current_keys_df = rows.select(
                *self.layout.key, F.lit(True).alias("_current")
            )

            def drop_stale_rows(df: DataFrame) -> DataFrame:
                flagged_df = lookup(df, current_keys_df, self.layout.key, "left")
                retained_df = lookup(
                    flagged_df, scope, scope.columns, "left_anti", F.isnull("_current")
                )
                return retained_df.drop("_current")

            self.merge(rows, drop_stale_rows, within)

    def merge_small_files(
        self, within: PartitionFilter | None = None, below: int = 8 << 20
    ) -> None:
        """Compact the partitions that have multiple files smaller than `below` bytes."""
        self.recover()
        existing_df = self.scan(within)
        if not self._folder_names or existing_df.isEmpty():
            return
        small_file_rows_df = existing_df.where(F.col("_metadata.file_size") < below)
        files_df = small_file_rows_df.select(
            *self._folder_names, "_metadata.file_name"
        ).distinct()
        fragmented_partitions = self._partitions(
            files_df.groupBy(self._folder_names).count().where("count > 1")
        )
        if fragmented_partitions:
            self._overwrite(existing_df.where(self._among(fragmented_partitions)))

    def recover(self) -> None:
        """Complete a partition overwrite that was killed during its commit.

        Spark deletes an old partition before moving the new one into place, so the rows briefly
        exist only in the staging directory. Every update starts with this check; a job that
        derives its update from the existing rows must call it before reading them.
        """
        for success_marker in find_paths(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            staging_dir = success_marker.removesuffix("/_SUCCESS")
            if path_exists(self.spark, f"{staging_dir}/_RECOVERED"):
                continue
            file_pattern = f"{staging_dir}{'/*' * len(self._folder_names)}/*.parquet"
            if path_exists(self.spark, file_pattern):
                reader = self.spark.read.schema(self.layout.stored_schema)
                self._overwrite(
                    reader.option("basePath", staging_dir).parquet(file_pattern)
                )
            create_marker_file(self.spark, f"{staging_dir}/_RECOVERED")

    def _apply_rule(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        keep: RowRule,
        append_filter: Column | None,
        rewrite_partitions: Collection[Row],
        within: PartitionFilter | None,
    ) -> None:
        def append() -> None:
            self._append(
                keep(
                    self._missing(
                        incoming_df.where(append_filter),
                        existing_df.where(append_filter),
                    )
                ),
                within,
            )

        def rewrite() -> None:
            rewrite_filter = self._among(rewrite_partitions)
            old_df = existing_df.where(rewrite_filter)
            new_df = self._missing(incoming_df.where(rewrite_filter), old_df)
            self._rewrite(
                keep(old_df.unionByName(new_df)),
                among(row.asDict() for row in rewrite_partitions),
            )

        writes = [(append, append_filter is not None), (rewrite, rewrite_partitions)]
        run_together(self.spark, [write for write, is_needed in writes if is_needed])

    def _missing(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        if not self.layout.key:
            return incoming_df
        existing_keys_df = existing_df.select(*self.layout.key).where(
            F.col(self.layout.key[0]).isNotNull()
        )
        if not is_small(existing_keys_df):
            # Rows from adopted tables have null keys, which Parquet statistics show without a shuffle.
            if not is_small(incoming_df) and existing_keys_df.isEmpty():
                return incoming_df
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
            existing_keys_df = existing_keys_df.hint("merge")
        elif is_small(incoming_df):
            incoming_df = _as_single_partition(incoming_df)
            existing_keys_df = existing_keys_df.coalesce(1)
        return lookup(incoming_df, existing_keys_df, self.layout.key, "left_anti")

    def _changes(
        self, existing_df: DataFrame, incoming_df: DataFrame, keep: RowRule
    ) -> tuple[set, ...]:
        """Return the partitions with only potential inserts, and the partitions with deletes."""

        def with_label(rows: DataFrame, label: str) -> DataFrame:
            return rows.withColumn("_part", F.lit(label))

        retained_df = keep(
            with_label(existing_df, "left").unionByName(
                with_label(incoming_df, "added")
            )
        )
        counts_df = (
            compact(retained_df.unionByName(with_label(existing_df, "before")))
            .groupBy(F.struct(*self._folder_names))
            .agg(
                *[
                    F.count_if(F.col("_part") == label)
                    for label in ("before", "left", "added")
                ]
            )
        )
        append_partitions = set()
        rewrite_partitions = set()
        for (
            partition,
            existing_count,
            retained_count,
            incoming_count,
        ) in counts_df.collect():
            if retained_count < existing_count:
                rewrite_partitions.add(partition)
            elif incoming_count:
                append_partitions.add(partition)
        return append_partitions, rewrite_partitions

    def _append(self, rows: DataFrame, within: PartitionFilter | None = None) -> None:
        with_isolated_append(self._writer(self._arranged(rows, within))).parquet(
            self.path
        )

    def _overwrite(
        self, rows: DataFrame, within: PartitionFilter | None = None
    ) -> None:
        """Overwrite the partitions that `rows` belong to."""
        if not self._folder_names:
            raise ValueError(f"{self.path} has no partitions and can only be created")
        _with_dynamic_overwrite(self._writer(self._arranged(rows, within))).parquet(
            self.path
        )

    def _rewrite(self, rows: DataFrame, within: PartitionFilter | None) -> None:
        """Overwrite all partitions matching `within`.

        A partition that still has its old files afterwards received no rows, so it is truncated.
        """
        old_files = self._files(within)
        self._overwrite(rows, within)
        self._empty(
            _as_rows(
                old_files[file] for file in self._files(within) if file in old_files
            )
        )

    def _empty(self, partitions: Collection[Row]) -> None:
        """Truncate partitions by overwriting each with a hidden marker file.

        Dynamic partition overwrite replaces only partitions that receive a file.
        """
        if partitions:
            markers_df = self.spark.range(1, numPartitions=1).select(
                F.inline(self._literals(partitions)),
                F.lit("This partition has no rows."),
            )
            markers_df = self._arranged(
                markers_df, among(row.asDict() for row in partitions)
            )
            writer = _with_dynamic_overwrite(
                markers_df.write.partitionBy(self._folder_names)
            )
            writer.option("mapreduce.output.basename", "_EMPTY").text(self.path)

    def _arranged(self, rows: DataFrame, within: PartitionFilter | None) -> DataFrame:
        """Repartition `rows` for writing.

        Rebalancing writes a small partition as one file and splits a large one across tasks. For
        small inputs, file creation dominates, so the partitions are spread across all cores unless
        there are only a few.
        """
        if not self._folder_names:
            return rows
        if not is_small(rows):
            return rows.hint("rebalance", *self._folder_names)
        partition_count = within and within.count(self._folder_names)
        if partition_count is not None and partition_count <= _SMALL_PARTITION_COUNT:
            return rows.coalesce(1)
        return rows.repartition(
            self.spark.sparkContext.defaultParallelism, *self._folder_names
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(self._folder_names)

    def _files(self, within: PartitionFilter | None) -> dict[str, PartitionValues]:
        self._require_folders()
        return (within or PartitionFilter()).find(
            self.spark, self.path, self.layout.folders
        )

    def _require_folders(self) -> None:
        if self._folder_names and path_exists(self.spark, f"{self.path}/*.parquet"):
            raise ValueError(
                f"{self.path} is not partitioned; adopt it into a table root"
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the stored schema, filling missing columns with nulls."""
        partition_exprs = {
            column.name: column.value().cast(column.type)
            for column in self.layout.folders
        }
        return rows.to(self.layout.row_schema).withColumns(partition_exprs)

    def _partitions(self, rows: DataFrame) -> set[Row]:
        return set(compact(rows).select(self._folder_names).distinct().collect())

    def _among(self, partitions: Collection[Row]) -> Column:
        """Build a predicate for rows in `partitions`, using one set lookup regardless of count."""
        string_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in self._folder_names
        ]
        paths = [
            "/".join("" if value is None else str(value) for value in row)
            for row in partitions
        ]
        return F.concat_ws("/", *string_cols).isin(paths)

    def _literals(self, partitions: Collection[Row]) -> Column:
        partitions_json = json.dumps(
            [partition.asDict() for partition in partitions], default=str
        )
        return F.from_json(F.lit(partitions_json), ArrayType(self.layout.folder_schema))


def _as_rows(partitions: Iterable[PartitionValues]) -> set[Row]:
    return {Row(**values) for values in partitions}


def _as_single_partition(rows: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so it joins without a shuffle or broadcast.

    The always-true filter prevents Spark from pushing a join below the coalesce.
    """
    return rows.coalesce(1).where(F.spark_partition_id() >= 0).hint("merge")


def _on_single_partition(keep: RowRule) -> RowRule:
    return lambda rows: keep(_as_single_partition(rows))


def _with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` to append through its own temporary directory.

    By default all appends to a path share one, so a retry would also commit the files left by a
    killed run, duplicating their rows.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
