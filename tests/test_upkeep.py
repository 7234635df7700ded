"""Maintenance jobs are idempotent and modify only the affected day partitions."""

from __future__ import annotations

import os
from functools import partial

import pytest

from gridsnap.plans import upkeep
from gridsnap.plans.loads import load_version_days
from gridsnap.schemas import SYNC_STAGING
from gridsnap.sources.catalog import scan_staging
from tests.builders import (
    at,
    capture,
    captures_frame,
    data_files,
    make_frame,
    history_frame,
    history_row,
    physical_plan,
    values,
    version_cells,
)


@pytest.fixture
def history(spark, tables):
    rows = [
        history_row("a", "2024-03-01 07:00"),
        history_row("b", "2024-03-02 06:59:59"),
        history_row("c", "2024-03-02 07:00"),
        history_row("d", "2024-03-02 07:00", "STOCKOL"),
        history_row("e", "2024-03-02 07:00", portal_id=2),
        history_row("f", "2024-03-03 07:00"),
        history_row("g", None),
    ]
    tables["sync_history"].create(history_frame(spark, *rows))
    return tables["sync_history"]


def run_and_assert_idempotent(table, job):
    """Run the job twice and assert that the second run leaves the data files unchanged.

    Return the remaining store codes, concatenated, and the partition directories that changed.
    """
    files_before = data_files(table.path)
    job()
    files_after = data_files(table.path)
    job()
    assert data_files(table.path) == files_after
    return "".join(values(table.read(), "store_code")), set(
        map(os.path.dirname, files_before ^ files_after)
    )


def test_rollback_modifies_only_affected_partitions(spark, tables, history):
    cut_offs = ["2024-03-02 07:00", "2024-03-03 09:00", None]
    runs_df = history_frame(
        spark, *[history_row(cut_off=cut_off) for cut_off in cut_offs]
    )
    job = partial(upkeep.rollback_runs, tables, runs_df.select("portal_id", "cut_off"))
    assert run_and_assert_idempotent(history, job) == ("abefg", {"day=2024-03-02"})


def test_expire_history_deletes_rows_past_retention(tables, history):
    job = partial(upkeep.expire_history, tables, at("2024-03-04 07:00"), 2)
    assert run_and_assert_idempotent(history, job) == (
        "cdefg",
        {"day=2024-03-01", "day=2024-03-02"},
    )
    with pytest.raises(ValueError, match="negative"):
        upkeep.expire_history(tables, at("07:00"), -1)


def test_snapshot_preserves_existing_rows_with_same_cut_off(spark, tables, history):
    tables["sync_staging"].create(
        make_frame(spark, [history_row("c")] * 2, SYNC_STAGING)
    )
    job = partial(upkeep.snapshot_staging, tables, at("2024-03-02 07:00:00.750"))
    assert run_and_assert_idempotent(history, job) == ("abcccdefg", {"day=2024-03-02"})


def test_scan_staging_prunes_partitions_by_feed(spark, tables):
    feeds = ["MTRAN", "mtran", "MTRAN ", "", "price/log", "x" * 400]
    rows = [history_row(feed=feed) for feed in feeds]
    tables["sync_staging"].create(make_frame(spark, rows, SYNC_STAGING))
    assert values(scan_staging(tables, "Mtran"), "feed") == ["MTRAN", "mtran"]
    assert values(scan_staging(tables, "PRICE/LOG"), "feed") == ["price/log"]
    assert values(scan_staging(tables, ""), "feed") == [""]
    assert scan_staging(tables).count() == len(feeds)
    plan = physical_plan(scan_staging(tables, "mtran"))
    assert "PartitionFilters: [isnotnull(feed_folder" in plan


def test_later_loads_do_not_overwrite_restored_day(spark, tables):
    valid_capture = capture(1, "08:00", [version_cells("pos", "T1")], "pos")
    captures_df = captures_frame(
        spark, valid_capture, capture(2, "09:00", [["End of list"]], "pos")
    )
    load_version_days(tables, captures_df)
    assert tables["pos_versions"].read().isEmpty()

    upkeep.restore_version_days(tables, captures_df)
    other_portal_capture = capture(
        3, "10:00", [version_cells("pos", "T2")], "pos", portal_id=2
    )
    for batch_df in (captures_frame(spark, other_portal_capture), captures_df):
        load_version_days(tables, batch_df)
        assert values(tables["pos_versions"].read(), "store_code") == ["T1", "T2"]
