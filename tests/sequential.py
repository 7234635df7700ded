"""A brute-force reference loader that applies captures sequentially to in-memory lists of rows."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

from gridsnap.plans.loads import STORED_TABLES
from gridsnap.schemas import INPUTS
from tests.builders import SPECS


def load_sequentially(dataset, carry_forward=False):
    """Return the stored tables after a full load cycle, each as a multiset of rows."""
    tables = {name: list(dataset.tables[name]) for name in STORED_TABLES}
    inventory_history = []
    captures = {
        capture["capture_id"]: capture for capture in dataset.tables["captures"]
    }
    for capture in sorted(
        captures.values(), key=lambda c: (c["captured_at"], c["capture_id"])
    ):
        report = capture["report"]
        grid = dataset.grids.get(capture["capture_id"])
        if capture["fetch_error"] is not None:
            if report == "sync" and capture["cut_off"]:
                _delete(tables["sync_history"], capture, _same_run(capture))
        elif report in ("pos", "kiosk"):
            if capture["alert_text"] is not None:
                _append_marker(tables["all_clear"], capture)
            elif grid:
                _load_versions(tables[f"{report}_versions"], capture, grid)
        elif grid or (carry_forward and grid == []):
            history = tables["sync_history"] if report == "sync" else inventory_history
            _load_lag(tables["sync_staging"], history, capture, grid)
    tables["sync_history"] += inventory_history
    return {
        name: Counter(
            tuple(row[column] for column in INPUTS[name].names) for row in rows
        )
        for name, rows in tables.items()
    }


def _load_lag(staging, history, capture, grid):
    def matches_feed(row):
        return (
            capture["feed"] is not None
            and row["feed"].upper() == capture["feed"].upper()
        )

    if grid:
        _delete(staging, capture, matches_feed)
        staging += [record for record in _parse_records(capture, grid) if record]
    feed_rows = [
        row
        for row in staging
        if row["portal_id"] == capture["portal_id"] and matches_feed(row)
    ]
    history += [{**row, "cut_off": capture["cut_off"]} for row in feed_rows]


def _load_versions(table, capture, grid):
    is_same_day = _same_day(capture)
    existing_rows = [
        row
        for row in table
        if row["portal_id"] == capture["portal_id"] and is_same_day(row)
    ]
    if all(row["loaded_at"] <= capture["captured_at"] for row in existing_rows):
        _delete(table, capture, is_same_day)
        records = _parse_records(capture, grid)
        table += records if all(records) else []


def _append_marker(markers, capture):
    def is_provisional(row):
        has_safe_status = (row["check_status"] or "").upper() == "AMAN"
        return (
            has_safe_status
            and row["report"] == capture["report"]
            and _same_day(capture)(row)
        )

    _delete(markers, capture, is_provisional)
    marker = {
        "loaded_at": capture["captured_at"],
        "check_note": "AMAN",
        "check_status": "DONE",
    }
    markers.append({**capture, **marker})


def _same_run(capture):
    return lambda row: row["cut_off"] == capture["cut_off"]


def _same_day(capture):
    return lambda row: row["loaded_at"].date() == capture["captured_at"].date()


def _delete(rows, capture, predicate):
    rows[:] = [
        row
        for row in rows
        if row["portal_id"] != capture["portal_id"] or not predicate(row)
    ]


def _parse_records(capture, grid):
    """Parse each non-empty grid row into a record, or None if the row is malformed."""

    def parse_row(cells):
        columns = zip(SPECS[capture["report"]].columns, cells, strict=True)
        try:
            parsed = {
                column.name: _parse_cell(text, column.type) for column, text in columns
            }
        except ValueError:
            return None
        return {
            **parsed,
            "portal_id": capture["portal_id"],
            "loaded_at": capture["captured_at"],
        }

    return [parse_row(cells) for cells in grid if cells]


def _parse_cell(text, column_type):
    if column_type == "text":
        return text
    if not text:
        return None
    if column_type == "time":
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if not re.fullmatch("[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)
