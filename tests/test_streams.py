"""Test that streams match batch results across batch boundaries, arrival orders and restarts."""

from __future__ import annotations

import os
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from gridsnap.plans import upkeep
from gridsnap.plans.loads import load_history
from gridsnap.sources import table as table_module
from gridsnap.streaming import bursts, loads, readings, runs
from gridsnap.streaming.landing import StreamJob
from tests.builders import (
    arrow_table,
    as_json,
    at,
    capture,
    captures_frame,
    lag_cells,
    values,
    version_cells,
)


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Write each list of rows to a landing file and run the stream, one file per micro-batch."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def run_stream(job, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(rows, job.schema), landing_dir / f"{next(file_ids)}.parquet"
            )
        paths = (str(landing_dir), tables.path, str(tmp_path / "checkpoint"))
        query = job.start(spark, *paths, max_files=1)
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    return run_stream


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit log entry to simulate a crash between processing and commit."""
    for file in (tmp_path / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        file.unlink()


def make_reading(reading_id, time, status, lag=45, **overrides):
    defaults = {"portal_id": 1, "store_code": "T1", "feed": "mtran", "lag_minutes": lag}
    return {
        "reading_id": reading_id,
        "server_ts": at(time),
        "status": status,
        **defaults,
        **overrides,
    }


def test_json_lines_stream_rolls_back_run_when_failure_arrives_first(
    spark, tables, tmp_path
):
    job = loads.as_stream(load_history, json_lines=True)
    landing_dir = tmp_path / "lines"
    landing_dir.mkdir()
    failure = capture(2, "07:04", feed="MSTRAN", fetch_error="no answer")
    pages = [
        capture(1, "07:02", [lag_cells("before")]),
        capture(3, "07:06", [lag_cells("after")]),
    ]
    for file_id, captures in enumerate([[failure], pages]):
        # Each file ends with a deliberately truncated JSON record.
        lines = [*map(as_json, captures), as_json(captures[0])[:20]]
        (landing_dir / f"{file_id}.json").write_text("\n".join(lines))
        job.start(
            spark, str(landing_dir), tables.path, str(tmp_path / "progress")
        ).awaitTermination()
    assert values(tables["sync_history"].read(), "store_code") == ["after"]
    assert spark.read.text(f"{tables.path}/broken_lines").count() == 2


def test_polling_stream_picks_up_new_files_while_running(spark, tables, tmp_path):
    job = runs.RUN_PAIRS
    landing_dir = tmp_path / "polled"
    landing_dir.mkdir()
    paths = (str(landing_dir), tables.path, str(tmp_path / "progress"))
    query = job.start(spark, *paths, interval="1 second")
    try:
        captures_frame(spark, capture(1, "07:02")).write.mode("append").parquet(
            str(landing_dir)
        )
        # The first call may return after a trigger that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and values(runs.sync_runs(tables).read(), "state") == [
            "partial"
        ]
    finally:
        query.stop()


def test_batches_run_with_adaptive_execution(deliver):
    aqe_settings = []
    job = StreamJob(
        loads.FULL_CYCLE.schema,
        lambda root, _: aqe_settings.append(
            root.spark.conf.get("spark.sql.adaptive.enabled")
        ),
    )
    deliver(job, [capture(1, "07:00")])
    assert aqe_settings == ["true"]


def test_late_failure_merges_two_bursts_across_midnight(tables, deliver):
    def make_failure(capture_id, time, report="sync"):
        return capture(capture_id, time, report=report, fetch_error="")

    def read_bursts():
        return values(bursts.failure_bursts(tables).read(), "failures", "reports")

    before_midnight = make_failure(1, "23:45")
    after_midnight = make_failure(2, "2024-03-02 00:15", "pos")
    isolated = make_failure(3, "2024-03-02 00:30:00.000001")
    deliver(
        bursts.FAILURE_BURSTS,
        [capture(9, "23:55")],
        [before_midnight, after_midnight, isolated, isolated],
    )
    assert read_bursts() == [(1, ["pos"]), (1, ["sync"]), (1, ["sync"])]
    deliver(
        bursts.FAILURE_BURSTS,
        [make_failure(4, "2024-03-02 00:00", "kiosk"), after_midnight],
    )
    assert read_bursts() == [(1, ["sync"]), (3, ["kiosk", "pos", "sync"])]


def test_multi_day_burst_preserves_start_time(tables, deliver):
    times = [at("07:00") + timedelta(minutes=15 * step) for step in range(400)]
    failures = [
        capture(capture_id, time, fetch_error="down")
        for capture_id, time in enumerate(times)
    ]
    deliver(bursts.FAILURE_BURSTS, failures[:-40])
    deliver(bursts.FAILURE_BURSTS, failures[-40:])
    bursts_df = bursts.failure_bursts(tables).read()
    assert values(bursts_df, "started_at", "ended_at", "failures") == [
        (times[0], times[-1], 400)
    ]


def test_run_transitions_from_partial_to_complete_to_failed(tables, deliver):
    def read_runs():
        columns = ["attempts", "mtran_capture_id", "mstran_capture_id", "state"]
        return values(runs.sync_runs(tables).read(), *columns)

    first_capture = capture(1, "07:03")
    late_capture = capture(2, "07:02")
    ignored_captures = [
        capture(8, "07:04", cut_off=None),
        capture(9, "07:04", report="inventory"),
    ]
    deliver(runs.RUN_PAIRS, ignored_captures, [first_capture, first_capture])
    assert read_runs() == [(1, 1, None, "partial")]
    deliver(
        runs.RUN_PAIRS,
        [first_capture, late_capture, capture(3, "07:05", feed="mstran")],
    )
    assert read_runs() == [(3, 1, 3, "complete")]
    deliver(runs.RUN_PAIRS, [capture(4, "07:06", fetch_error="")])
    assert read_runs() == [(4, 1, 3, "failed")]


def test_late_and_duplicate_readings_count_once_in_event_time_hour(tables, deliver):
    first_reading = make_reading(1, "2024-03-10 02:59:59", "nok")
    deliver(
        readings.HOURLY_LAG,
        [first_reading, first_reading, make_reading(2, "2024-03-10 03:00", None, None)],
    )
    late_batch = [
        first_reading,
        make_reading(3, "2024-03-10 02:00", "OK", 90),
        make_reading(4, None, "NOK"),
    ]
    deliver(readings.HOURLY_LAG, late_batch)
    hourly_df = readings.hourly_lag(tables).read()
    assert values(hourly_df, *hourly_df.columns) == [
        (at("2024-03-10 02:00"), None, "MTRAN", 2, 1, 90),
        (at("2024-03-10 03:00"), None, "MTRAN", 1, 0, None),
    ]


def test_late_reading_updates_failure_start_but_not_status(tables, deliver):
    def ingest_and_read_state(*rows):
        deliver(readings.STORE_STATE, rows)
        return values(
            readings.store_state(tables).read(), "reading_id", "status", "nok_since"
        )

    nok_readings = [make_reading(hour, f"0{hour}:00", "nok") for hour in (3, 5, 7)]
    assert ingest_and_read_state(
        *nok_readings, make_reading(9, "09:00", "unknown")
    ) == [(7, "NOK", at("03:00"))]
    assert ingest_and_read_state(make_reading(4, "04:00", "OK")) == [
        (7, "NOK", at("05:00"))
    ]
    assert ingest_and_read_state(*nok_readings, make_reading(1, "01:00", "NOK")) == [
        (7, "NOK", at("05:00"))
    ]
    assert ingest_and_read_state(make_reading(8, "07:00", "ok")) == [(8, "OK", None)]


@pytest.mark.parametrize("order", [list, reversed])
def test_store_state_is_independent_of_write_order(tables, deliver, monkeypatch, order):
    write_counts = []

    def run_sequentially(_, actions):
        write_counts.append(len(actions))
        return [action() for action in order(actions)]

    monkeypatch.setattr(table_module, "run_together", run_sequentially)
    first_batch = [
        make_reading(store, "01:00", "NOK", store_code=f"T{store}") for store in (1, 2)
    ]
    second_batch = [
        make_reading(3, "02:00", "OK"),
        make_reading(4, "02:00", "NOK", store_code="T2"),
    ]
    deliver(readings.STORE_STATE, first_batch)
    deliver(readings.STORE_STATE, second_batch)
    state = values(
        readings.store_state(tables).read(), "store_code", "reading_id", "nok_since"
    )
    assert 2 in write_counts and state == [("T1", 3, None), ("T2", 4, at("01:00"))]


def test_late_version_page_does_not_overwrite_newer_page(tables, deliver):
    def make_version_capture(capture_id, time, report):
        return capture(
            capture_id, time, [version_cells(report, f"T{capture_id}")], report
        )

    empty_capture = capture(2, "09:00", [], "kiosk")
    deliver(
        loads.DAILY_VERSIONS, [make_version_capture(1, "09:00", "pos"), empty_capture]
    )
    deliver(
        loads.DAILY_VERSIONS,
        [
            make_version_capture(3, "08:00", "pos"),
            make_version_capture(4, "08:00", "kiosk"),
        ],
    )
    assert values(tables["pos_versions"].read(), "store_code") == ["T1"]
    assert tables["kiosk_versions"].read().isEmpty()


def test_redelivered_capture_does_not_restore_expired_rows(tables, deliver):
    page = capture(1, "07:02", [lag_cells()])
    deliver(loads.SYNC_HISTORY, [page])
    upkeep.expire_history(tables, at("2024-06-01 00:00"))
    deliver(loads.SYNC_HISTORY, [page, capture(2, "07:03", [lag_cells("new")])])
    assert values(tables["sync_history"].read(), "store_code") == ["new"]


def make_portal_captures(portal_id):
    """Build two hours of successful and failed captures for a portal."""
    variants = [
        {"rows": [lag_cells()]},
        {"rows": [version_cells("pos")], "report": "pos"},
        {"report": "kiosk", "fetch_error": "down"},
    ]
    return [
        capture(
            10_000 * portal_id + 100 * hour + i,
            f"0{hour}:00",
            portal_id=portal_id,
            **overrides,
        )
        for hour in (7, 8)
        for i, overrides in enumerate(variants)
    ]


def make_portal_readings(portal_id, minute=0):
    status = "OK" if minute else "NOK"
    return [
        make_reading(
            100 * portal_id + minute, f"07:{minute:02}", status, portal_id=portal_id
        )
    ]
