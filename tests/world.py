"""Randomly generated synthetic input tables for tests.

Values are sampled from low-cardinality sets so that ties, duplicates and key collisions, which are
rare in real data, occur frequently. Some cells and log lines are intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from gridsnap.defaults import ROUTES, TIMETABLES
from gridsnap.schemas import INPUTS
from tests.builders import SPECS, arrow_table, capture, page_html

PORTALS = [1, 1, 2, 3]
STORES = ["", "007", "7", "t1", "É1", *(f"T{number}" for number in range(1, 9))]
WAREHOUSES = ["G1", "G1", "G1", "G2", ""]
FEEDS = [
    "MTRAN",
    "MTRAN",
    "mtran",
    "MSTRAN",
    "MSTRAN",
    "STOCKOL",
    "Stockol",
    "",
    "A/B=%",
    "MTRAN ",
]
LAGS = [None, -5, 0, 29, 30, 30, 31, 60, 61, 5000, 12_000_000, 2**63 - 1, -(2**63)]
VERSIONS = ["1.9", "1.10", "1.02", "1.2.0", "1.2", "0", "0.0.1", "2"]
VERSIONS += ["", "1..2", "v3", "1234567890"]
TEXTS = ["", "a & b", "<x>", 'say "hi"', "two\nlines", "東口", "&amp;"]
# Intentionally malformed cell values.
BAD_CELLS = [
    "n/a",
    "2024-02-30 10:00:00",
    "2024-02-03T10:00:00",
    "1.0",
    "9223372036854775808",
]
FETCH_ERRORS = ["", "code 502", "code 7\r\nat 1"]
PAGINATION_ROW_HTML = "<tr><td><table><tr><td>1</td><td>2</td></tr></table></td></tr>"
MINUTES = [0, 419, 420, 420, 435, 450, 480, 720, 765, 870, 1019, 1020, 1430, 1439]


class SyntheticDataset:
    """Input tables generated from a random seed.

    `tables` maps each table name to its rows; `grids` maps capture IDs to their rows of cells.
    """

    def __init__(self, seed, captures=260):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.grids = {}
        self.tables = {
            "captures": self._repeated(
                [self._capture(capture_id) for capture_id in range(captures)]
            ),
            "sync_history": self._repeated(
                [self._listing() for _ in range(1500)] + self._spike()
            ),
            "sync_staging": self._repeated([self._reading(0) for _ in range(40)]),
            "pos_versions": self._repeated([self._version() for _ in range(160)]),
            "kiosk_versions": self._repeated([self._version() for _ in range(160)]),
            "all_clear": self._repeated([self._marker() for _ in range(120)]),
            "feed_status": self._repeated(
                [self._reading(reading_id) for reading_id in range(900)]
            ),
            "error_lines": [self._line(line_no) for line_no in range(-3000, 20000, 97)],
            "stores": [self._store(store_code) for store_code in STORES[:-2]],
            "portals": self._rows(
                "portals", [(1, "full"), (2, "split"), (4, "full"), (5, "none")]
            ),
            "alert_routes": self._rows("alert_routes", ROUTES),
            "timetable_slots": [
                {"timetable": timetable, "report": report, "slot_minute": minute}
                for timetable, reports in TIMETABLES.items()
                for report, minutes in reports.items()
                for minute in minutes
            ],
        }

    def write(self, output_dir):
        for name, rows in self.tables.items():
            pq.write_table(
                arrow_table(rows, INPUTS[name]), f"{output_dir}/{name}.parquet"
            )
        return str(output_dir)

    def _rows(self, table_name, rows):
        return [dict(zip(INPUTS[table_name].names, row)) for row in rows]

    def _repeated(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _chance(self, probability):
        return self.random.random() < probability

    def _maybe(self, value):
        return None if self._chance(0.1) else value

    def _time(self, days, minutes=MINUTES, fraction=True):
        """Return a random timestamp on one of `days`, given as offsets from 27 February 2024."""
        micros = self.pick([0, 0, 0, 1, 250000]) if fraction else 0
        offset = timedelta(
            self.pick(days), minutes=self.pick(minutes), microseconds=micros
        )
        return datetime(2024, 2, 27) + offset

    def _run(self, days):
        return self._maybe(
            self._time(days, [419, 420, 720, 765, 870, 1020], fraction=False)
        )

    def _reading(self, reading_id):
        return {
            "reading_id": reading_id,
            "portal_id": self.pick(PORTALS),
            "store_code": self.pick(STORES),
            "warehouse_code": self.pick(WAREHOUSES),
            "feed": self.pick(FEEDS),
            "trx_ts": self._maybe(self._time([-1, 0], fraction=False)),
            "server_ts": self._maybe(self._time([12], [0, 119, 120, 150, 180])),
            "lag_minutes": self.pick(LAGS),
            "status": self.pick(["NOK", "NOK", "nok", "OK", "ok", "", "NOK "]),
            "region": self.pick(["R01", "R02", None]),
        }

    def _listing(self):
        trx_ts = self._time([-9, -8], range(0, 1440, 10))
        return {
            **self._reading(0),
            "trx_ts": self._maybe(trx_ts),
            "server_ts": self._maybe(
                trx_ts + timedelta(minutes=self.pick([-5, 0, 30, 60, 60]))
            ),
            "cut_off": self._run([-31, -30, -29, -14, -8, -7, -1, 0, 0, 1]),
        }

    def _spike(self):
        snapshot_key = {
            "portal_id": 1,
            "feed": "MSTRAN",
            "cut_off": datetime(2024, 2, 27, 7),
        }
        return [
            {**self._listing(), **snapshot_key, "store_code": store} for store in STORES
        ]

    def _version(self):
        text_cols = [
            "store_name",
            "store_ip",
            "description",
            "company",
            "remark",
            "updated_by",
        ]
        ts_cols = ["build_ts", "reported_ts", "updated_ts"]
        return {
            **{name: self.pick(TEXTS) for name in text_cols},
            **{
                name: self._maybe(self._time([-3, 12], [0, 150], fraction=False))
                for name in ts_cols
            },
            "portal_id": self.pick(PORTALS),
            "store_code": self.pick(STORES[:4]),
            "branch_code": self.pick(WAREHOUSES),
            "warehouse_code": self.pick(WAREHOUSES),
            "program": self.pick(["till.exe", "till.exe", "Till.exe", ""]),
            "version": self.pick(VERSIONS),
            "status": self.pick(["Tidak OK", "TIDAK OK", "tidak ok", "OK", ""]),
            "link_type": self.pick(["LAN", "lan", "Cell", ""]),
            "loaded_at": self._time([-36, -30, -14, -9, -8, -7, -7, -2, -1, 0]),
        }

    def _marker(self):
        return {
            "portal_id": self.pick(PORTALS),
            "report": self.pick(["pos", "kiosk", "POS"]),
            "loaded_at": self._time([-8, -7, -3, -1, 0, 1]),
            "check_note": self.pick(["AMAN", "AMAN", "aman", None]),
            "check_status": self.pick(["DONE", "DONE", "AMAN", "aman", None]),
        }

    def _store(self, store_code):
        region = self.pick(["R01", "R01", "R02", "r01", None])
        name = self._maybe(store_code)
        return {
            "store_code": store_code,
            "portal_id": 1,
            "store_name": name,
            "region": region,
        }

    def _line(self, line_no):
        ts_prefixes = ["2024-03-10 02:30:00: ", "2024-02-01 10:00:00.000120: ", "", ""]
        ts_prefixes += [
            "2024-02-30 10:00:00: ",
            "2024-02-01 10:00:00.12: ",
            "2024-02-01 10:00:00:",
        ]
        messages = [
            "An error occurred: x",
            "Database error",
            "Alert found: ",
            "alert found",
            "",
        ]
        messages += ["Element not found ", "  at step 2024-02-01 10:00:00: again"]
        line = self.pick(ts_prefixes) + self.pick(messages)
        return {"portal_id": self.pick(PORTALS), "line_no": line_no, "line": line}

    def _capture(self, capture_id):
        report = self.pick(["sync"] * 7 + ["inventory", "pos", "kiosk"] * 3 + ["Sync"])
        is_lag_report = report not in ("pos", "kiosk")
        feed = self._maybe(self.pick(FEEDS[:7])) if is_lag_report else None
        return capture(
            capture_id,
            self._time([-1, 0, 1, 2]),
            report=report,
            portal_id=self.pick(PORTALS),
            feed=feed,
            cut_off=self._run([-1, 0, 1]) if is_lag_report else None,
            landed_at=self._time([1, 2, 3]),
            html=self._page(capture_id, report, feed),
            alert_text=self.pick(TEXTS) if self._chance(0.15) else None,
            fetch_error=self.pick(FETCH_ERRORS) if self._chance(0.2) else None,
        )

    def _page(self, capture_id, report, feed):
        if report not in SPECS:
            return page_html("sync", [])
        if self._chance(0.08):
            return self.pick([None, "", "<p>Sign in</p>"])
        columns = SPECS[report].names
        if self._chance(0.12):
            self.grids[capture_id] = []
            return page_html(report, [], header=[])
        header = self.pick(
            [columns] * 5 + [columns[::-1], columns + ["more"], ["x", *columns[1:]]]
        )
        rows = [self._cells(report, feed) for _ in range(self.pick([0, 1, 2, 4]))]
        if feed and self._chance(0.35):
            rows = [["T1", "G1", feed.upper(), "", "", "+07", "NOK"]] * 2
        is_paginated = self._chance(0.08)
        self.grids[capture_id] = [
            [],
            *rows,
            *([["12", "1", "2"], ["1", "2"]] if is_paginated else []),
        ]
        return page_html(report, rows + [PAGINATION_ROW_HTML] * is_paginated, header)

    def _cells(self, report, feed):
        record = self._version() if report in ("pos", "kiosk") else self._reading(0)
        if feed and self._chance(0.7):
            record["feed"] = feed
        cells = [_format_cell(record[name]) for name in SPECS[report].names]
        if self._chance(0.15):
            cells[self.random.randrange(len(cells))] = self.pick(BAD_CELLS)
        return cells[:-1] if self._chance(0.05) else cells


def _format_cell(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return "" if value is None else str(value).strip()
