"""Tests for load jobs: reruns, incremental batches, out-of-order data and crash recovery."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridsnap.operators.pages import parse_pages
from gridsnap.plans import backfill, loads, steps
from gridsnap.plans.batch import apply_captures
from gridsnap.plans.custom import load_report
from gridsnap.queries.sql import load_statement
from gridsnap.schemas import PORTALS, SYNC_STAGING
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.table import Table
from gridsnap.specs import SpecError
from tests.builders import (
    SimulatedCrash,
    at,
    row_multiset,
    blank_capture,
    capture,
    captures_frame,
    make_frame,
    history_frame,
    history_row,
    lag_cells,
    markup_row,
    values,
)
from tests.comparison import assert_matches_sql
from tests.sequential import load_sequentially


def assert_cycle_is_complete(tables, world, world_dir):
    for name, expected in load_sequentially(world).items():
        assert row_multiset(tables[name].read()) == expected, name
    for name, query in (
        ("error_log", "build_error_log"),
        ("alerts", "build_alert_outbox"),
    ):
        assert_matches_sql(
            tables[name].read().toArrow(), load_statement(query), world_dir
        )


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (loads.load_sync_with_retention, "sync_history", "load_sync_with_retention"),
        (loads.merge_recaptured, "sync_history", "merge_recaptured_snapshots"),
        (loads.replace_staging, "sync_staging", "replace_whole_staging"),
    ],
)
def test_load_variants_are_independent_of_batch_boundaries(
    spark, tables, world_dir, job, table, query
):
    tables.adopt(world_dir, [table])
    for parity in (1, 0):
        job(
            tables,
            read_data_dir_captures(spark, world_dir).where(
                F.col("capture_id") % 2 == parity
            ),
        )
    assert_matches_sql(tables[table].read().toArrow(), load_statement(query), world_dir)


def test_processed_captures_are_tracked_per_table(spark, tables):
    staged, archived = (
        capture(hour, f"0{hour}:00", [lag_cells(f"T{hour}")]) for hour in (7, 8)
    )
    loads.load_history(tables, captures_frame(spark, archived))
    loads.refresh_staging(tables, captures_frame(spark, staged))
    assert values(tables["sync_staging"].read(), "store_code") == ["T7"]

    backfill.backfill_history(tables, captures_frame(spark, staged, archived))
    loads.load_sync(tables, captures_frame(spark, archived))
    assert values(backfill.backfill_ledger(tables), "capture_id", "rows_loaded") == [
        (7, 1),
        (8, 1),
    ]


def test_processed_captures_are_not_reparsed(spark, tables):
    parsed_ids = []

    def record_and_parse(captures):
        parsed_ids.append(values(captures, "capture_id"))
        return parse_pages(captures)

    pages = [capture(capture_id, "07:00", [lag_cells()]) for capture_id in (1, 2)]
    for batch in (pages[:1], pages, pages):
        apply_captures(
            tables,
            captures_frame(spark, *batch),
            [steps.append_snapshots],
            record_and_parse,
        )
    assert parsed_ids == [[1], [2], []]


def test_already_loaded_recapture_can_be_merged(spark, tables):
    pages = [
        capture(minute, f"07:0{minute}", [lag_cells(f"T{minute}")]) for minute in (1, 2)
    ]
    loads.load_history(tables, captures_frame(spark, *pages))
    loads.merge_recaptured(tables, captures_frame(spark, *pages))
    assert values(tables["sync_history"].read(), "store_code") == ["T2"]


@pytest.mark.parametrize("batch_size", [2, 8])
def test_blank_grids_carry_staged_rows_forward(spark, tables, batch_size):
    tables["sync_staging"].create(
        make_frame(spark, [history_row("old")] * 2, SYNC_STAGING)
    )
    captures = [
        blank_capture(1, "06:00"),
        capture(2, "07:00", [lag_cells("new"), lag_cells("stray", "MSTRAN")]),
        blank_capture(3, "08:00"),
        blank_capture(4, "08:01", feed="MSTRAN"),
        blank_capture(5, "09:00"),
        capture(6, "09:01", fetch_error="no answer"),
    ]
    for end in range(batch_size, 9, batch_size):
        loads.load_lag(
            tables, captures_frame(spark, *captures[:end]), carry_forward=True
        )
    assert values(
        tables["sync_history"].scan(), F.hour("cut_off"), "store_code", "carried"
    ) == [
        (6, "old", True),
        (6, "old", True),
        (7, "new", None),
        (8, "new", True),
        (8, "stray", True),
    ]


def test_empty_batch_is_a_no_op(spark, tables):
    loads.run_cycle(tables, captures_frame(spark))
    assert loads.count_rows(tables).isEmpty()


def test_retention_stages_only_latest_page_within_working_hours(spark, tables):
    tables["sync_staging"].create(
        make_frame(spark, [history_row("old", feed="STOCKOL")], SYNC_STAGING)
    )
    cut_offs = {
        "before": "2024-01-31 17:01:59",
        "on": "2024-01-31 17:02:00",
        "undated": None,
    }
    tables["sync_history"].create(
        history_frame(spark, *map(history_row, cut_offs, cut_offs.values()))
    )
    captures = [
        capture(1, "06:59", [lag_cells("early")]),
        capture(2, "07:00", [lag_cells("first")]),
        capture(3, "17:02:00.900", [lag_cells("last", "MSTRAN")], cut_off=at("16:59")),
        capture(4, "17:05", [lag_cells("late")]),
    ]
    loads.load_sync_with_retention(tables, captures_frame(spark, *captures))
    assert values(tables["sync_staging"].read(), "store_code") == ["last"]
    assert values(tables["sync_history"].read(), "store_code") == [
        "first",
        "last",
        "on",
        "undated",
    ]


def test_backfill_resumes_from_interrupted_day(spark, tables, monkeypatch):
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    landed = [
        capture(day.day, "07:00", [lag_cells()] * day.day, landed_at=at(f"{day} 08:00"))
        for day in days
    ]
    captures = captures_frame(spark, *landed)
    original_merge = Table.merge

    def crash_on_second_ledger_write(table, *args, **kwargs):
        if "load_ledger" in table.path and table.exists():
            raise SimulatedCrash
        original_merge(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "merge", crash_on_second_ledger_write)
        backfill.backfill_history(tables, captures)
    assert tables["sync_history"].read().count() == 3

    assert backfill.backfill_history(tables, captures) == days[1:]
    assert backfill.backfill_history(tables, captures) == []
    ledger = backfill.backfill_ledger(tables)
    assert values(ledger, "batch_day", "rows_loaded") == [
        (day, day.day) for day in days
    ]


def test_backfill_reads_each_page_once(spark, tables):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda html: read_count.add(1) or html)
    landed = [capture(day, f"2024-03-0{day} 07:00", [lag_cells()]) for day in (1, 2, 3)]
    captures = captures_frame(spark, *landed).withColumn("html", count_reads("html"))
    assert len(backfill.backfill_history(tables, captures)) == read_count.value == 3


PRICES_SPEC = {
    "report": "prices",
    "grid_id": "main.grid",
    "columns": [
        {"name": "item"},
        {"name": "cents", "type": "number"},
        {"name": "since", "type": "time", "format": "dd/MM/yyyy"},
    ],
    "error_policy": "row",
    "replace_key": ["portal", "feed"],
}


def price_capture(capture_id, captured_at, feed, *rows):
    html = f'<table id="main.grid">{"".join(map(markup_row, rows))}</table>'
    return capture(capture_id, captured_at, report="prices", feed=feed, html=html)


@pytest.mark.parametrize(
    ("policy", "items"), [("row", ["rice", "soap"]), ("page", ["soap"])]
)
def test_custom_report_load_applies_error_policy(spark, tables, policy, items):
    spec = {**PRICES_SPEC, "error_policy": policy}
    initial = price_capture(1, "07:00", "food", ["tea", "1", ""])
    other_feed = price_capture(2, "07:00", "home", ["soap", "2", "29/02/2024"])
    updated = price_capture(
        3, "2024-03-05 07:00", "FOOD", ["rice", "3", ""], ["salt", "n/a", ""]
    )
    load_report(tables, captures_frame(spark, initial, other_feed), spec)
    records = load_report(tables, captures_frame(spark, updated, initial), spec).read()
    assert values(records, "item") == items
    assert values(records.dropna(), "cents", "since") == [(2, at("2024-02-29 00:00"))]
    quarantine = spark.read.parquet(f"{tables.path}/prices_quarantine.parquet")
    assert values(quarantine, "reason", "cells") == [("type", ["salt", "n/a", ""])]


def test_invalid_spec_is_rejected_before_any_write(spark, tables):
    captures = captures_frame(
        spark, price_capture(1, "07:00", "food", ["tea", "1", ""])
    )
    with pytest.raises(SpecError):
        load_report(tables, captures, {**PRICES_SPEC, "error_policy": "hope"})
    assert not os.path.exists(tables.path)
