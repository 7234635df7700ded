"""Tests for staging version history and carry-forward under any arrival order and batching."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from gridsnap.plans import carrying, loads, upkeep
from gridsnap.schemas import SYNC_STAGING
from tests.builders import (
    at,
    row_multiset,
    blank_capture,
    capture,
    captures_frame,
    data_files,
    make_frame,
    history_frame,
    history_row,
    lag_cells,
    stopping_at,
    values,
)


@pytest.fixture
def deliver(spark, tables):
    def load_batch(*captures, carry_forward=True):
        loads.load_lag(tables, captures_frame(spark, *captures), carry_forward)
        carried_df = tables["sync_history"].scan().where("carried")
        return values(carried_df, "capture_id", "store_code")

    return load_batch


def adopt(spark, tables, *store_codes):
    tables["sync_staging"].create(
        make_frame(spark, map(history_row, store_codes), SYNC_STAGING)
    )


def test_history_is_independent_of_arrival_order_and_batching(tables, deliver):
    """Each portal receives the same four captures, distributed differently across four batches."""
    batches = [[], [], [], []]
    for portal_id, batch_indices in enumerate(product(range(4), repeat=4)):
        portal_captures = [
            capture(1, "07:00", [lag_cells("first")]),
            capture(2, "07:30", [lag_cells("stray")], feed="MSTRAN"),
            blank_capture(3, "08:00"),
            capture(4, "09:00", [lag_cells("last")]),
        ]
        for row, batch_index in zip(portal_captures, batch_indices):
            ids = {
                "portal_id": portal_id,
                "capture_id": 10 * portal_id + row["capture_id"],
            }
            batches[batch_index].append({**row, **ids})
    for captures in batches:
        deliver(*captures)
    history_df = (
        tables["sync_history"]
        .read()
        .select("portal_id", F.hour("cut_off"), "store_code")
    )
    expected = [(7, "first"), (8, "first"), (8, "stray"), (9, "last")]
    assert row_multiset(history_df) == {
        (portal_id, *row): 1 for portal_id in range(256) for row in expected
    }


def test_late_captures_replace_add_and_retract_carried_rows(spark, tables, deliver):
    adopt(spark, tables, "old", "old")
    assert (
        deliver(blank_capture(8, "08:00"), capture(9, "09:00", []), carry_forward=False)
        == []
    )
    assert deliver() == [(8, "old"), (8, "old")]
    assert deliver(capture(1, "06:00", [lag_cells("new")])) == [(8, "new")]
    other_feed_capture = capture(2, "06:30", [lag_cells("stray")], feed="MSTRAN")
    assert deliver(other_feed_capture) == [(8, "new"), (8, "stray")]
    assert deliver(capture(3, "07:00", []), blank_capture(4, "06:10")) == [(4, "new")]
    assert deliver(capture(5, "06:20", fetch_error="no answer")) == []
    assert deliver(capture(6, "06:05", [lag_cells("rolled back")])) == []


@pytest.mark.parametrize(
    "table, method",
    [
        ("sync_staging", "merge"),
        ("staging_versions", "_rewrite"),
        ("staging_backlog", "clear"),
    ],
)
def test_rerun_recovers_from_failure_at_any_write(
    spark, tables, deliver, table, method
):
    adopt(spark, tables, "old", "old")
    captures = [
        blank_capture(1, "06:00"),
        capture(2, "07:00", [lag_cells("new")]),
        blank_capture(3, "08:00"),
    ]
    with stopping_at(table, method):
        deliver(*captures)
    assert deliver(*captures) == [(1, "old"), (1, "old"), (3, "new")]
    versions = values(tables["staging_versions"].read(), "store_code", "cleared_by")
    assert versions == [("new", None), ("old", 2), ("old", 2)]


def test_rolled_back_rows_are_not_carried_forward_again(spark, tables, deliver):
    pages = [
        capture(1, "07:00", [lag_cells()]),
        blank_capture(2, "08:00"),
        blank_capture(3, "09:00"),
    ]
    deliver(*pages)
    upkeep.rollback_runs(tables, history_frame(spark, history_row(cut_off="08:00")))
    assert deliver(*pages, capture(4, "06:00", [])) == [(3, "T1")]


def test_point_in_time_staging_reads_with_and_without_backlog(spark, tables, deliver):
    def get_stores_as_of(*as_of_times):
        return [
            values(carrying.read_staging_as_of(tables, at(time)), "store_code")
            for time in as_of_times
        ]

    adopt(spark, tables, "old")
    assert get_stores_as_of("06:00") == [["old"]]
    deliver(
        capture(1, "07:00", [lag_cells("T7")]), capture(2, "09:00", [lag_cells("T9")])
    )
    assert get_stores_as_of("06:59", "07:00", "08:30", "09:00") == [
        ["old"],
        ["T7"],
        ["T7"],
        ["T9"],
    ]
    deliver(capture(3, "08:00", [lag_cells("T8")]), carry_forward=False)
    assert get_stores_as_of("07:59", "08:30", "09:00") == [["T7"], ["T8"], ["T9"]]


def test_closed_versions_are_not_rewritten_and_expire_with_history(tables, deliver):
    def make_capture(day):
        return capture(day, f"2024-03-0{day} 07:00", [lag_cells(f"T{day}")])

    def list_closed_version_files():
        return {
            file
            for file in data_files(tables["staging_versions"].path)
            if "2024" in file
        }

    deliver(make_capture(1), make_capture(2), make_capture(3))
    files_before = list_closed_version_files()
    deliver(make_capture(4))
    assert len(files_before) == 2 and files_before < list_closed_version_files()

    deliver(make_capture(5), make_capture(8), carry_forward=False)
    upkeep.expire_history(tables, at("2024-03-07 00:00"), days=0)
    assert values(tables["staging_versions"].read(), "store_code") == ["T5"]
    assert values(tables["staging_backlog"].read(), "capture_id") == [8, 8]
    assert deliver(blank_capture(7, "2024-03-07 07:00")) == [(7, "T5")]
