"""Test partitioned table updates: selective partition rewrites and failure recovery."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gridsnap.files import path_exists
from gridsnap.schemas import LONG, TIME, schema
from gridsnap.session import (
    CHECKPOINT_SETTING,
    materialised,
    run_together,
    shared_folder,
)
from gridsnap.sources import table as table_module
from gridsnap.sources.catalog import by_day
from gridsnap.sources.partitions import between_days, on_days
from gridsnap.sources.table import Layout
from tests.builders import arrow_table, at, data_files, make_frame, values

LAYOUT = Layout(schema(id=LONG, seen_at=TIME), (by_day("seen_at"),), ("id",))


def rows(spark, days_by_id):
    timestamps_by_id = {
        key: day and at(f"2024-03-0{day} 10:00") for key, day in days_by_id.items()
    }
    return make_frame(
        spark,
        [{"id": key, "seen_at": time} for key, time in timestamps_by_id.items()],
        LAYOUT.schema,
    )


def make_exclusion_filter(*ids):
    return lambda df: df.where(~F.col("id").isin(*ids))


@pytest.fixture
def table(spark, tables):
    table = tables.table("things", LAYOUT)
    table.create(rows(spark, {1: 1, 2: 1, 3: 2, 4: 3, 5: None}))
    return table


def test_unwritten_table_reads_as_empty(tables):
    df = tables.table("things", LAYOUT).read()
    assert df.isEmpty() and df.schema == LAYOUT.schema


def test_create_does_not_overwrite_existing_table(spark, table):
    with pytest.raises(FileExistsError):
        table.create(rows(spark, {9: 1}))
    assert table.read().count() == 5


def test_merge_rejects_mismatched_partition_layout(spark, tables):
    unpartitioned_table = tables.table("things", LAYOUT)
    rows(spark, {1: 1}).write.parquet(unpartitioned_table.path)
    with pytest.raises(ValueError, match="not partitioned"):
        unpartitioned_table.merge(rows(spark, {2: 1}))


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, table):
    files_before = data_files(table.path)
    table.merge(
        rows(spark, {3: 2, 6: 1, 7: 2, 8: 4, 9: 4}), make_exclusion_filter(1, 9)
    )
    assert values(table.read(), "id") == [2, 3, 4, 5, 6, 7, 8]
    assert [
        os.path.dirname(file) for file in files_before - data_files(table.path)
    ] == ["day=2024-03-01"]


def test_specified_partitions_are_rewritten_and_not_read_by_append(
    spark, table, monkeypatch
):
    monkeypatch.setattr(
        table_module,
        "run_together",
        lambda _, writes: [write() for write in writes[::-1]],
    )
    files_before = data_files(table.path)
    partition_filter = on_days([date(2024, 3, 1), None])
    table.merge(
        rows(spark, {3: 2, 6: 1, 7: 2}),
        make_exclusion_filter(1, 5),
        cleared=partition_filter,
    )
    assert values(table.read(), "id") == [2, 3, 4, 6, 7]
    assert len(files_before - data_files(table.path)) == 2 and len(table.filled()) == 3


def test_repeated_merge_leaves_files_unchanged(spark, table):
    table.merge(rows(spark, {6: 1, 7: None}), make_exclusion_filter(1))
    files_before = data_files(table.path)
    table.merge(rows(spark, {6: 1, 7: None}), make_exclusion_filter(1))
    table.insert(rows(spark, {6: 1, 7: None}))
    assert data_files(table.path) == files_before


def test_emptied_partitions_return_no_rows_in_spark_or_pyarrow(spark, table):
    table.merge(keep=make_exclusion_filter(3, 5))
    assert values(spark.read.parquet(table.path), "id") == [1, 2, 4]
    assert sorted(pq.read_table(table.path)["id"].to_pylist()) == [1, 2, 4]

    table.merge(keep=make_exclusion_filter(1, 2, 4))
    assert table.read().isEmpty() and not data_files(table.path)
    table.merge(rows(spark, {3: 2}), make_exclusion_filter(1))
    assert values(table.read(), "id") == [3]


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.replace(
        rows(spark, {6: 1}), on_days([date(2024, 3, 1), date(2024, 3, 2), None])
    )
    assert values(table.read(), "id") == [4, 6]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_expr = F.when(F.col("id") == 7, F.raise_error("disk trouble")).otherwise(
        F.col("id")
    )
    with pytest.raises(SparkRuntimeException, match="disk trouble"):
        table.replace(
            rows(spark, {6: 1, 7: 2}).repartition(2).withColumn("id", failing_expr)
        )
    assert values(table.read(), "id") == [1, 2, 3, 4, 5]


def simulate_uncommitted_write(table):
    """Write completed task output under _temporary, as left by a job killed before its commit."""
    task_output_dir = Path(
        table.path, "_temporary/0/task_202403010000_0001_m_000000/day=2024-03-01"
    )
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([{"id": 6}], LAYOUT.schema),
        task_output_dir / "part-00000-killed.parquet",
    )


def test_append_does_not_commit_output_of_interrupted_append(spark, table):
    simulate_uncommitted_write(table)
    table.merge(rows(spark, {6: 1}))
    assert values(table.read(), "id") == [1, 2, 3, 4, 5, 6]


def test_interrupted_initial_write_does_not_create_table(spark, tables):
    table = tables.table("things", LAYOUT)
    simulate_uncommitted_write(table)
    assert not table.exists()
    table.create(rows(spark, {6: 1}))
    assert values(table.read(), "id") == [6]


def test_interrupted_partition_swap_is_recovered_once(spark, table):
    # The old partition is deleted but its replacement (here with the same rows) is still staged.
    staging_dir = Path(table.path, ".spark-staging-killed")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    Path(table.path, "day=2024-03-01").rename(staging_dir / "day=2024-03-01")

    table.merge(rows(spark, {6: 1}), make_exclusion_filter(1))
    assert values(table.read(), "id") == [2, 3, 4, 5, 6]
    table.merge(rows(spark, {7: 2}))
    assert values(table.read(), "id") == [2, 3, 4, 5, 6, 7]


def test_materialised_uses_shared_directory_and_removes_only_its_own_files(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    with materialised(spark.range(2)) as outer_df:
        with materialised(spark.range(3)) as inner_df:
            files = inner_df.inputFiles()
            assert inner_df.count() == 3 and all(shared_dir in file for file in files)
        assert not any(path_exists(spark, file) for file in files)
        assert outer_df.count() == 2


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_scan_lists_only_requested_partitions(table):
    files = table.scan(between_days(date(2024, 3, 3)) | on_days([None])).inputFiles()
    partition_dirs = {os.path.basename(os.path.dirname(file)) for file in files}
    assert partition_dirs == {"day=2024-03-03", "day=__HIVE_DEFAULT_PARTITION__"}
    assert table.read(on_days([])).isEmpty()


def test_small_files_are_compacted_in_place(spark, table):
    for row_id in (6, 7):
        table.merge(rows(spark, {row_id: 2}))
    files_before = data_files(table.path)
    table.merge_small_files(below=1)
    assert data_files(table.path) == files_before

    table.merge_small_files()
    files_after = data_files(table.path)
    assert values(table.read(), "id") == [1, 2, 3, 4, 5, 6, 7] and len(files_after) == 4
    assert set(map(os.path.dirname, files_before ^ files_after)) == {"day=2024-03-02"}
    table.merge_small_files()
    assert data_files(table.path) == files_after
