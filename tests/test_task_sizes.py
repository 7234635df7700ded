"""Test that task count, not task size, scales with input size and that results are unchanged."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from gridsnap import session
from gridsnap.analytics import quality, snapshots, stores, warehouses
from gridsnap.models.persistence import build_labelled_examples
from gridsnap.operators.pages import check_pages
from gridsnap.plans.batch import unfinished_pages
from gridsnap.plans.steps import append_snapshots
from gridsnap.sources.inputs import read_table, read_versions
from gridsnap.sources.log_files import read_log_files
from tests.builders import (
    at,
    row_multiset,
    capture,
    captures_frame,
    history_frame,
    history_row,
    lag_cells,
    physical_plan,
    values,
)


@pytest.fixture
def assert_dealt(spark, world_dir, monkeypatch):
    """Check a report's partition count and rows when TASK_BYTES forces more tasks than cores."""

    def assert_repartitioned(build_report, has_extra_inputs=False):
        history_df = read_table(spark, world_dir, "sync_history")
        expected = row_multiset(build_report(history_df))
        num_tasks = spark.sparkContext.defaultParallelism + 3
        input_bytes = sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in history_df.inputFiles()
        )
        monkeypatch.setattr(session, "TASK_BYTES", -(-input_bytes // num_tasks))
        result_df = build_report(history_df)
        (num_partitions,) = re.findall(
            r", (\d+)\), REPARTITION_BY_NUM", physical_plan(result_df)
        )
        assert (
            int(num_partitions) > num_tasks
            if has_extra_inputs
            else int(num_partitions) == num_tasks
        )
        assert expected and row_multiset(result_df) == expected

    return assert_repartitioned


def test_snapshot_changes(assert_dealt):
    assert_dealt(snapshots.snapshot_changes)


def test_lag_rollup(spark, world_dir, assert_dealt):
    assert_dealt(
        lambda df: warehouses.lag_rollup(df, read_table(spark, world_dir, "stores"))
    )


def test_worst_stores(assert_dealt):
    assert_dealt(warehouses.worst_stores)


def test_audit_history(spark, world_dir, assert_dealt):
    assert_dealt(
        lambda df: quality.audit_history(df, read_table(spark, world_dir, "stores"))
    )


def test_log_listing_does_not_launch_one_task_per_directory(spark, tmp_path):
    for portal_id in range(150):
        (tmp_path / f"portal_id={portal_id}").mkdir()
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        read_log_files(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism


def test_pages_from_one_large_split_are_sorted_by_multiple_tasks(
    spark, tables, monkeypatch
):
    capture_ids = range(1000, 9000, 200)
    input_df = captures_frame(
        spark,
        *(capture(capture_id, "07:01", [lag_cells()]) for capture_id in capture_ids),
    )
    captures_df = session.stored(input_df.coalesce(1), "captures")
    input_bytes = Path(captures_df.inputFiles()[0].removeprefix("file:")).stat().st_size
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        input_bytes // (spark.sparkContext.defaultParallelism + 3),
    )
    with unfinished_pages(
        tables, captures_df, [append_snapshots], check_pages
    ) as pages:
        assert len(pages.rows.inputFiles()) > 2 and values(
            pages.rows, "capture_id"
        ) == list(capture_ids)
        assert len(pages.places) == 1
    empty_df = captures_df.where("portal_id = 2")
    with unfinished_pages(tables, empty_df, [append_snapshots], check_pages) as pages:
        assert pages.places == []


def test_daily_scorecard(spark, world_dir, assert_dealt):
    extra_inputs = read_versions(spark, world_dir), read_table(
        spark, world_dir, "stores"
    )
    assert_dealt(
        lambda df: stores.build_daily_scorecard(df, *extra_inputs),
        has_extra_inputs=True,
    )


def test_examples_are_labelled_without_self_join(spark):
    stores_by_cut_off = {"07:00": ["T1", "T1", "T2"], "08:00": ["T1"], "09:00": ["T2"]}
    rows = [
        history_row(store, cut_off)
        for cut_off in stores_by_cut_off
        for store in stores_by_cut_off[cut_off]
    ]
    examples_df = build_labelled_examples(history_frame(spark, *rows))
    assert physical_plan(examples_df).count("Join ") == 1
    expected = [
        ("T1", at("07:00"), True),
        ("T1", at("08:00"), False),
        ("T2", at("07:00"), False),
    ]
    assert values(examples_df, "store_code", "cut_off", "still_behind") == expected
