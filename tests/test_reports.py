"""Test each report on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from gridsnap.operators.pages import describe_pages
from gridsnap.queries.registry import QUERIES
from gridsnap.schemas import INPUTS
from tests.builders import (
    DAY,
    arrow_table,
    at,
    capture,
    captures_frame,
    history_row,
    lag_cells,
    page_html,
    values,
    version_cells,
)

MARCH_1 = date(2024, 3, 1)
STORES = [
    {"store_code": "T1", "portal_id": 1, "warehouse_code": "G1", "region": "R01"},
    {"store_code": "T2", "portal_id": 1, "warehouse_code": "G1", "region": "R02"},
]


def spell(value) -> str:
    """Format a value compactly; timestamps include the day of the month unless they fall on DAY."""
    if isinstance(value, datetime):
        return (
            f"{value:%H:%M}"
            if str(value.date()) == DAY
            else f"{value.day}@{value:%H:%M}"
        )
    if isinstance(value, date):
        return f"day{value.day}"
    if isinstance(value, list):
        return f"[{','.join(value)}]"
    return (
        "-"
        if value is None
        else f"{value:g}" if isinstance(value, float) else str(value)
    )


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables, all others empty, and return its rows as sorted strings."""

    def run_query(name, parameters=None, drop_cols=(), **rows_by_table):
        for table, schema in INPUTS.items():
            pq.write_table(
                arrow_table(rows_by_table.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        result_df = QUERIES[name](spark, str(tmp_path), **parameters or {})
        return sorted(
            " ".join(map(spell, row)) for row in result_df.drop(*drop_cols).collect()
        )

    return run_query


def make_history_rows(*snapshots: str) -> list[dict]:
    """Build history rows from snapshot strings of the form "<cut-off> <store> <store> ..."."""
    parsed_snapshots = [snapshot.split(" ") for snapshot in snapshots]
    return [
        history_row(store, cut_off)
        for cut_off, *stores in parsed_snapshots
        for store in stores
    ]


def make_version_row(
    day, store="T1", number="1.0", status="Tidak OK", time="10:00", **overrides
):
    row = {"portal_id": 1, "store_code": store, "program": "till", "version": number}
    return {
        **row,
        "status": status,
        "loaded_at": at(f"2024-03-0{day} {time}"),
        **overrides,
    }


def make_reading(number, time, status, store="T1", **overrides):
    row = history_row(store, server_ts=at(time), status=status, reading_id=number)
    return {**row, **overrides}


def make_marker_row(time, status="DONE"):
    check_fields = {"check_note": "AMAN", "check_status": status}
    return {"portal_id": 1, "report": "pos", "loaded_at": at(time), **check_fields}


def make_timetable_tables(*minutes, report="sync"):
    slots = [
        {"timetable": "own", "report": report, "slot_minute": minute}
        for minute in minutes
    ]
    return {"portals": [{"portal_id": 1, "timetable": "own"}], "timetable_slots": slots}


def test_collector_health(report):
    valid_capture = capture(
        1, "07:02", [lag_cells(), ["End of list"]], landed_at=at("07:03")
    )
    captures = [
        valid_capture,
        valid_capture,
        capture(2, "08:05", fetch_error=""),
        capture(3, "09:00", []),
    ]
    assert report("collector_health", captures=captures) == [
        "1 sync day1 3 1 0 0 0 1 1 1 300 60"
    ]


def test_missed_slots(report):
    failed_capture = capture(2, "08:59", fetch_error="")
    captures = [
        capture(1, "06:59"),
        failed_capture,
        failed_capture,
        capture(3, "09:00"),
    ]
    date_range = {"first": MARCH_1, "last": MARCH_1}
    actual = report(
        "missed_slots",
        date_range,
        captures=captures,
        **make_timetable_tables(420, 480, 540),
    )
    assert actual == ["1 sync 07:00 0", "1 sync 08:00 1"]


def test_retry_chains(report):
    captures = [
        capture(1, "23:50", fetch_error=""),
        capture(2, "2024-03-02 00:10", feed="mtran", fetch_error="down"),
        capture(3, "2024-03-02 00:10"),
        capture(4, "23:55", feed=None, fetch_error="down"),
    ]
    actual = report("retry_chains", captures=captures)
    assert actual == ["1 1 sync MTRAN 23:50 2 3 2@00:10", "4 1 sync - 23:55 1 - -"]


def test_overtaken_captures(report):
    captures = [
        capture(1, "07:00", landed_at=at("09:01")),
        capture(2, "08:00", landed_at=at("09:00")),
        capture(3, "09:00"),
        capture(4, "09:00", landed_at=at("10:00")),
    ]
    assert report("overtaken_captures", captures=captures) == [
        "1 1 sync MTRAN 07:00 09:01 09:00"
    ]


def test_error_signatures(report):
    captures = [
        capture(2, "07:00", fetch_error="code 502"),
        capture(1, "08:00", fetch_error="code 7\nat line 3", portal_id=2),
        capture(3, "09:00", fetch_error=""),
    ]
    actual = report("error_signatures", captures=captures * 2)
    assert actual == ["sync  1 1 09:00 09:00 3", "sync code # 2 2 07:00 08:00 1"]


def test_frozen_pages(report):
    captures = [
        capture(1, "07:00", [lag_cells()]),
        capture(2, "08:00", fetch_error="down"),
        capture(3, "09:00", html=page_html("sync", [lag_cells()], ["other", "labels"])),
        capture(4, "10:00", [lag_cells("t1")]),
        capture(5, "11:00", []),
        capture(6, "12:00", []),
    ]
    assert report("frozen_pages", captures=captures) == ["1 1 MTRAN 07:00 09:00 2 1"]


def test_grid_header_drift(report):
    pages = [
        page_html("sync", [["x"]], list(labels))
        for labels in ("ab", "ba", "aB", "abc", "")
    ]
    captures = [
        capture(capture_id, "07:00", html=html) for capture_id, html in enumerate(pages)
    ]
    assert report("grid_header_drift", captures=captures) == [
        "1 1 sync [b,a] [a,b] order",
        "2 1 sync [a,B] [a,b] labels",
        "3 1 sync [a,b,c] [a,b] width",
    ]


def test_reconcile_staging_history(report):
    staging = [history_row(feed="mtran")] * 3 + [history_row(feed="STOCKOL")]
    history = make_history_rows("06:00 T1 T1 T1", "07:00 T1 T2")
    actual = report(
        "reconcile_staging_history", sync_staging=staging, sync_history=history
    )
    assert actual == ["1 MTRAN 07:00 3 2 2 1 False", "1 STOCKOL - 1 0 1 0 False"]


def test_audit_history_quality(report):
    timestamps = {"trx_ts": at("06:00"), "server_ts": at("06:46")}
    history = [history_row(**timestamps)] * 2 + [
        history_row("T9", lag_minutes=-1, **timestamps)
    ]
    history += [history_row("", None)]
    actual = report("audit_history_quality", sync_history=history, stores=STORES)
    assert actual == ["1 - 1 0 1 0 0 0", "1 day1 3 1 0 1 1 1"]


def test_store_directory_drift(report):
    history = make_history_rows("07:00 T1 T2 T9") + [
        history_row("T1", "06:00", warehouse_code="G2"),
        history_row("T2", "08:00", warehouse_code="G2"),
    ]
    actual = report("store_directory_drift", sync_history=history, stores=STORES)
    assert actual == ["T2 08:00 1 G2 1 G1 warehouse", "T9 07:00 1 G1 - - unlisted"]


def test_lag_rollup(report):
    history = make_history_rows("07:00 T1 T1 ") + [
        history_row("T9", feed="mtran", lag_minutes=-15)
    ]
    assert report(
        "lag_rollup", drop_cols=["day", "feed"], sync_history=history, stores=STORES
    ) == [
        "region R01 - 2 1 45 45",
        "region UNKNOWN - 1 1 -15 -15",
        "total - - 3 2 25 45",
        "warehouse R01 G1 2 1 45 45",
        "warehouse UNKNOWN G1 1 1 -15 -15",
    ]


def test_worst_stores_per_warehouse(report):
    history = make_history_rows("07:00 T1 T2 T2 T2 T3", "08:00 T3") + [
        history_row("T2", None)
    ]
    actual = report("worst_stores_per_warehouse", {"top": 2}, sync_history=history)
    assert actual == ["G1 1 T3 2 1 45", "G1 2 T1 1 1 45"]


def test_warehouse_incidents(report):
    intervals = ["T1 01:00 09:00", "T1 02:00 08:00", "T2 03:00 04:00", "T3 04:00 05:00"]
    intervals += ["T4 07:00 06:00"]
    history = [
        history_row(store, trx_ts=at(start), server_ts=at(end))
        for store, start, end in map(str.split, intervals)
    ]
    actual = report("warehouse_incidents", {"min_stores": 2}, sync_history=history)
    assert actual == ["G1 03:00 05:00 2"]


def test_time_weighted_availability(report):
    statuses = [
        ("07:00", "ok"),
        ("07:01", "?"),
        ("07:03", "NOK"),
        ("07:04", "NOK"),
        (None, "OK"),
    ]
    readings = [
        make_reading(reading_id, *pair) for reading_id, pair in enumerate(statuses)
    ]
    actual = report("time_weighted_availability", feed_status=readings * 2)
    assert actual == ["G1 MTRAN 3 180 60 0.75"]


def test_failure_episodes_and_snapshot_changes(report):
    history = make_history_rows("07:00 T1 T1 T2", "08:00 T1", "09:00 ", "10:00 T1")
    assert report(
        "failure_episodes", drop_cols=["portal_id", "feed"], sync_history=history
    ) == [
        "T1 07:00 08:00 2 45 09:00",
        "T1 10:00 10:00 1 45 -",
        "T2 07:00 07:00 1 45 08:00",
    ]
    assert report(
        "snapshot_changes", drop_cols=["portal_id", "feed"], sync_history=history
    ) == [
        "07:00 - 2 0 0",
        "08:00 07:00 0 1 1",
        "09:00 08:00 0 0 1",
        "10:00 09:00 1 0 0",
    ]


def test_lag_board_as_of(report):
    history = make_history_rows("06:00 T2", "07:00 T1", "07:01 T3")
    history += [history_row("T1", "2020-01-01 07:00", "stockol", lag_minutes=None)]
    actual = report("lag_board_as_of", {"as_of": at("07:00")}, sync_history=history)
    assert actual == ["1 T1 45 - - 2"]


@pytest.mark.parametrize(
    ("usual", "stores", "expected"),
    [
        (10, "A B C D", ["1 MTRAN 12:00 4 10 1"]),
        (10, "A B C C", []),
        (9, "A B C D", []),
    ],
)
def test_failure_spikes(report, usual, stores, expected):
    history = make_history_rows(
        *[f"0{hour}:00 A" for hour in range(usual - 1)], f"12:00 {stores}"
    )
    history += [
        history_row("A", "2024-02-23 12:00"),
        history_row("A", "2024-02-23 11:59"),
    ]
    assert report("failure_spikes", sync_history=history) == expected


def test_lag_by_link_type(report):
    link_types = [("08:00", "fibre"), ("08:00", "Radio"), ("08:30", "")]
    kiosks = [
        make_version_row(1, time=time, link_type=link_type)
        for time, link_type in link_types
    ]
    history = make_history_rows("07:00 T1", "08:00 T1") + [
        history_row("T1", "09:00", lag_minutes=50)
    ]
    actual = report("lag_by_link_type", sync_history=history, kiosk_versions=kiosks)
    assert actual == ["RADIO MTRAN 2 1 47.5", "UNKNOWN MTRAN 1 1 45"]


def test_store_daily_scorecard(report):
    actual = report(
        "store_daily_scorecard",
        sync_history=make_history_rows("07:00 T1 T1", "08:00 "),
        pos_versions=[
            make_version_row(1),
            make_version_row(1, number="2"),
            make_version_row(1, "T2", status="OK"),
        ],
        kiosk_versions=[make_version_row(2, "T9")],
        stores=STORES,
    )
    assert actual == ["1 T1 day1 R01 1 0.5 45 1 0", "1 T9 day2 - 0 - - 0 1"]


def test_polling_blind_spots(report):
    statuses = [("06:00", "NOK"), ("08:00", "OK"), ("09:00", "nok"), ("09:30", "NOK")]
    statuses += [("10:00", "OK")]
    readings = [
        make_reading(reading_id, *pair) for reading_id, pair in enumerate(statuses)
    ]
    times = ["2024-02-29 23:59", "08:00", "09:10", "10:00"]
    captures = [
        capture(i, time, [lag_cells()] * 2, feed="MSTRAN")
        for i, time in enumerate(times)
    ]
    assert report(
        "polling_blind_spots", feed_status=readings * 2, captures=captures
    ) == [
        "0 1 T1 MTRAN 06:00 1 00:00 08:00 0 -",
        "2 1 T1 MTRAN 09:00 2 08:00 10:00 2 08:00",
    ]


def test_version_spread(report):
    versions = [(1, "1.10"), (1, "1.02"), (2, "1.2.0"), (2, "1.9"), (2, "v3")]
    rows = [make_version_row(day, number=version) for day, version in versions] + [
        make_version_row(1, "", "9")
    ]
    assert report(
        "version_spread", drop_cols=["report", "program"], pos_versions=rows * 2
    ) == [
        "day1 1.02 1 1",
        "day1 1.10 1 0",
        "day2 1.2.0 1 2",
        "day2 1.9 1 1",
        "day2 v3 1 -",
    ]


def test_outdated_streaks_and_version_timeline(report):
    rows = [
        make_version_row(1),
        make_version_row(3, number="2.0"),
        make_version_row(3, time="09:00"),
    ]
    rows += [
        make_version_row(4, "", status="OK"),
        make_version_row(5, status="TIDAK OK"),
    ]
    drop_cols = ["report", "portal_id", "store_code", "program"]
    streaks = report("outdated_streaks", drop_cols=drop_cols, pos_versions=rows)
    assert streaks == ["day1 day3 2 False", "day5 day5 1 True"]
    periods = report("version_timeline", drop_cols=drop_cols, pos_versions=rows)
    assert periods == ["day1 day3 1.0 -", "day3 day5 2.0 1.0", "day5 - 1.0 2.0"]


def test_intraday_version_fixes_and_contradicted_all_clears(report):
    t1_cells = version_cells("pos", "T1")
    t2_cells = version_cells("pos", "T2")
    captures = [
        capture(1, "07:00", [t1_cells, t2_cells], "pos"),
        capture(2, "07:00", report="pos", alert_text="Safe"),
        capture(3, "08:00", [["End of list"]], "pos"),
        capture(4, "09:00", [t1_cells, version_cells("pos", "T2", version="2")], "pos"),
        capture(5, "09:30", report="pos", alert_text=""),
        capture(6, "10:00", [version_cells("pos", "T1", status="OK"), t2_cells], "pos"),
        capture(7, "11:00", report="pos", alert_text="Safe"),
    ]
    fixes = report("intraday_version_fixes", captures=captures)
    assert fixes == ["pos 1 day1 T1 till.exe 07:00 09:00 10:00"]
    assert report("contradicted_all_clears", captures=captures) == [
        "2 1 pos 07:00 Safe 1 4 1 contradicted",
        "5 1 pos 09:30  4 6 0 plausible",
        "7 1 pos 11:00 Safe 6 - - unknown",
    ]


def test_daily_audit_verdict(report):
    actual = report(
        "daily_audit_verdict",
        {"first": MARCH_1, "last": date(2024, 3, 4)},
        pos_versions=[
            make_version_row(1),
            make_version_row(2),
            make_version_row(3, status="OK"),
        ],
        all_clear=[
            make_marker_row("10:00"),
            make_marker_row("2024-03-02 09:00"),
            make_marker_row("2024-03-04 09:00", "AMAN"),
        ],
        **make_timetable_tables(420, 480, report="pos"),
    )
    assert actual == [
        "1 pos day1 1 10:00 all_clear",
        "1 pos day2 1 2@09:00 outdated",
        "1 pos day3 0 - clean",
        "1 pos day4 0 - unchecked",
    ]


@pytest.mark.parametrize(
    ("name", "parameters", "expected"),
    [
        ("filter_sync_exceptions", {}, ["1", "2"]),
        ("filter_sync_exceptions", {"regions": ["R01"]}, ["1"]),
        ("filter_sync_exceptions", {"feed": "stockol", "regions": []}, []),
        ("filter_inventory_exceptions", {}, ["5", "6"]),
        ("filter_inventory_exceptions", {"regions": ["R02", "R03"]}, ["6"]),
    ],
)
def test_reading_filters(report, name, parameters, expected):
    readings = [
        make_reading(1, "07:00", "nok", region="R01", lag_minutes=0),
        make_reading(2, "07:00", "NOK", feed="mtran"),
        make_reading(3, "07:00", "NOK ", region="R01"),
        make_reading(4, "07:00", None, lag_minutes=9999),
        make_reading(5, "07:00", "NOK", feed="STOCKOL", region="R01"),
        make_reading(6, "07:00", "NOK", feed="Stockol", region="R02"),
    ]
    drop_cols = INPUTS["feed_status"].names[1:]
    assert report(name, parameters, drop_cols, feed_status=readings) == expected


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({}, ["kiosk T2", "pos T1", "pos T9"]),
        ({"regions": ["R01", "R02"]}, ["kiosk T2", "pos T1"]),
        ({"programs": ["till"]}, ["pos T1", "pos T9"]),
        ({"regions": ["R02"], "programs": ["till"]}, []),
    ],
)
def test_version_filter(report, parameters, expected):
    actual = report(
        "filter_version_exceptions",
        parameters,
        ["portal_id"],
        pos_versions=[
            make_version_row(1),
            make_version_row(1, "T9"),
            make_version_row(1, "T2", status="OK"),
        ],
        kiosk_versions=[make_version_row(1, "T2", status="tidak ok", program="menu")],
        stores=STORES,
    )
    assert [" ".join(line.split()[:2]) for line in actual] == expected


def test_regional_work_list(report):
    actual = report(
        "regional_work_list",
        {"regions": ["R01"]},
        sync_staging=[
            history_row(store, feed="mtran", status="nok") for store in ("T1", "T2")
        ],
        pos_versions=[make_version_row(1), make_version_row(2, "T2", status="OK")],
        kiosk_versions=[make_version_row(1, program="menu")],
        stores=STORES,
    )
    assert actual == ["T1 R01 - [MTRAN] [] [menu] 45"]


def test_replay_failed_runs(report):
    history = [
        history_row(feed="mstran"),
        history_row(feed="STOCKOL"),
        history_row(cut_off=None),
    ]
    captures = [
        capture(1, "07:01", fetch_error="down"),
        capture(2, "07:02", [lag_cells()]),
        capture(3, "07:10", [lag_cells(lag="60")] * 2, cut_off=at("07:05")),
    ]
    actual = report("replay_failed_runs", sync_history=history, captures=captures)
    assert actual == ["1 MTRAN - 1 45", "1 MTRAN 07:05 2 60", "1 STOCKOL 07:00 1 45"]


def test_learn_status_threshold(report):
    samples = [
        (10, "OK"),
        (20, "nok"),
        (30, "OK"),
        (40, "NOK"),
        (None, "NOK"),
        (50, "?"),
    ]
    readings = [
        make_reading(i, None, status, lag_minutes=lag)
        for i, (lag, status) in enumerate(samples)
    ]
    assert report("learn_status_threshold", feed_status=readings * 2) == [
        "MTRAN 20 4 1 0"
    ]


def test_alert_digest(report):
    times = ["07:59", "07:00", "08:00"]
    captures = [
        capture(i, time, report="pos", fetch_error=time) for i, time in enumerate(times)
    ]
    routes = [{"report": "pos", "kind": "failed", "title": "Tills"}]
    actual = report(
        "alert_digest", captures=[*captures, capture(9, "07:00")], alert_routes=routes
    )
    assert actual == [
        "1 pos failed 07:00 Tills 2 07:59 Tills\nAn error occurred: 07:00",
        "1 pos failed 08:00 Tills 1 08:00 Tills\nAn error occurred: 08:00",
    ]


def test_describe_pages(spark):
    grid_html = page_html("sync", [["é"], [], ["é"]])
    captures_df = captures_frame(
        spark, capture(1, "07:00", html=grid_html), capture(2, "07:00", html="東")
    )
    page_stats_df = describe_pages(captures_df)
    assert values(page_stats_df, *page_stats_df.columns) == [
        (1, 1, "sync", len(grid_html) + 2, 2),
        (2, 1, "sync", 3, None),
    ]
