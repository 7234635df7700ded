"""Test builders for HTML pages, captures and DataFrames. All values are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from html import escape
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gridsnap.schemas import CAPTURES, SYNC_HISTORY
from gridsnap.sources.table import Table
from gridsnap.specs import ALL_REPORTS

SPECS = {spec.report: spec for spec in ALL_REPORTS}
DAY = "2024-03-01"


def at(value):
    """Parse a local timestamp, defaulting the date to `DAY` if only a time is given."""
    if value is None or isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value if "-" in value else f"{DAY} {value}")


def lag_cells(store="T1", feed="MTRAN", lag="45", status="NOK"):
    return [store, "G1", feed, f"{DAY} 06:10:00", f"{DAY} 06:55:00", lag, status]


def version_cells(report, store="T1", **changes):
    times = dict.fromkeys(("build_ts", "reported_ts", "updated_ts"), f"{DAY} 06:00:00")
    values = {
        "store_code": store,
        "program": "till.exe",
        "status": "Tidak OK",
        **times,
        **changes,
    }
    return [values.get(name, "") for name in SPECS[report].names]


def markup_row(cells, tag="td"):
    return (
        "<tr>"
        + "".join(f"<{tag}>{escape(cell, False)}</{tag}>" for cell in cells)
        + "</tr>"
    )


def page_html(report, rows, header=None):
    """Build an HTML page with the report's grid. Each row is a list of cell values or raw HTML."""
    header = SPECS[report].names if header is None else header
    body = markup_row(header, "th") if header else ""
    body += "".join(row if isinstance(row, str) else markup_row(row) for row in rows)
    return (
        f'<html><body><table id="{SPECS[report].grid_id}">{body}</table></body></html>'
    )


def capture(capture_id, captured_at, rows=None, report="sync", **changes):
    """Build a capture for portal 1. Lag captures use the start of the hour as their cut-off."""
    captured_ts = at(captured_at)
    feed = {"sync": "MTRAN", "inventory": "STOCKOL"}.get(report)
    return {
        "capture_id": capture_id,
        "portal_id": 1,
        "report": report,
        "feed": feed,
        "cut_off": feed and captured_ts.replace(minute=0, second=0, microsecond=0),
        "captured_at": captured_ts,
        "landed_at": captured_ts,
        "html": None if rows is None else page_html(report, rows),
        "alert_text": None,
        "fetch_error": None,
        **changes,
    }


def blank_capture(capture_id, captured_at, report="sync", **changes):
    """Build a capture whose grid has no header or data rows."""
    return capture(
        capture_id, captured_at, None, report, html=page_html(report, [], []), **changes
    )


def history_row(store="T1", cut_off="07:00", feed="MTRAN", **changes):
    row = {"portal_id": 1, "store_code": store, "warehouse_code": "G1", "feed": feed}
    return {**row, "lag_minutes": 45, "cut_off": at(cut_off), **changes}


def as_json(row):
    return json.dumps(row, default=lambda ts: ts.isoformat(), ensure_ascii=False)


def arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_frame(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def captures_frame(spark, *rows):
    return make_frame(spark, rows, CAPTURES)


def history_frame(spark, *rows):
    return make_frame(spark, rows, SYNC_HISTORY)


def values(rows, *columns):
    """Collect columns into a sorted list: scalars for one column, tuples for several."""
    collected = [tuple(row) for row in rows.select(*columns).collect()]
    return sorted((row if len(columns) > 1 else row[0] for row in collected), key=repr)


def row_multiset(rows):
    """Count the occurrences of each distinct row in a DataFrame."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows.collect()
    )


def data_files(path):
    """Return the relative paths of the Parquet part files under a directory."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*.parquet")}


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def refusing(*names):
    """Make Spark reject every write to some tables, by asking for a codec that does not exist."""
    original_writer = Table._writer

    def patched_writer(table, rows):
        codec = "unknown" if Path(table.path).stem in names else "snappy"
        return original_writer(table, rows).option("compression", codec)

    with patch.object(Table, "_writer", patched_writer):
        yield


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping_at(name, method):
    """Inject a `SimulatedCrash` into a method of the named table and assert the block raises it."""
    original_method = getattr(Table, method)

    def patched_method(table, *args, **kwargs):
        if Path(table.path).stem == name:
            raise SimulatedCrash
        return original_method(table, *args, **kwargs)

    with patch.object(Table, method, patched_method), pytest.raises(SimulatedCrash):
        yield
