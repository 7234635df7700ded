"""Tests for incremental ingestion from a landing folder using a manifest of processed files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridsnap.plans import landing, loads
from gridsnap.plans.batch import TableWriteError
from gridsnap.plans.landing import LandingJob
from gridsnap.schemas import CAPTURES
from tests.builders import (
    arrow_table,
    as_json,
    capture,
    lag_cells,
    refusing,
    stopping_at,
    values,
)

HISTORY_JOB = LandingJob("history", loads.load_history)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def hourly_capture(hour):
    return capture(hour, f"0{hour}:01", [lag_cells(f"T{hour}")])


def write_captures(path, *rows):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table(rows, CAPTURES), path)


def stem():
    return F.regexp_extract("file", r"/(\w+)\.\w+$", 1)


def run(job, tables, folder):
    return values(
        job.run(tables, str(folder)), stem(), "state", "rows_read", "new_captures"
    )


def test_only_new_and_changed_files_are_read(tables, folder):
    unchanged_file = folder / "odd [name], {100%}" / "a.parquet"
    changed_file = folder / "b.parquet"
    assert run(HISTORY_JOB, tables, folder) == []
    write_captures(
        unchanged_file, hourly_capture(1), hourly_capture(1), hourly_capture(2)
    )
    write_captures(changed_file, hourly_capture(3))
    assert run(HISTORY_JOB, tables, folder) == [("a", "new", 3, 2), ("b", "new", 1, 1)]

    # Corrupt the processed file but keep its size and mtime: it looks unchanged, yet a read would fail.
    original_stat = unchanged_file.stat()
    unchanged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(unchanged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_captures(changed_file, hourly_capture(3), hourly_capture(4))
    write_captures(
        folder / "c.parquet",
        hourly_capture(1),
        capture(9, "02:02", fetch_error="no answer"),
    )
    expected = [("a", "unchanged", 0, 0), ("b", "changed", 2, 1), ("c", "new", 2, 1)]
    assert run(HISTORY_JOB, tables, folder) == expected
    assert run(HISTORY_JOB, tables, folder) == [
        (name, "unchanged", 0, 0) for name in "abc"
    ]

    assert values(tables["sync_history"].read(), "store_code") == ["T1", "T3", "T4"]
    assert values(HISTORY_JOB.history_rows(tables), stem(), "history_rows") == [
        ("a", 1),
        ("b", 2),
    ]
    runs = tables["landing_runs"].read().drop("job")
    assert values(runs, *runs.columns) == [
        (1, 0, 0, 0),
        (2, 2, 0, 0),
        (3, 1, 1, 1),
        (4, 0, 0, 3),
    ]


def test_file_is_marked_processed_only_after_all_writes_succeed(tables, folder):
    job = LandingJob("lag", loads.load_lag)
    write_captures(folder / "a.parquet", hourly_capture(1))
    with refusing("sync_staging"), pytest.raises(TableWriteError):
        run(job, tables, folder)
    with stopping_at("landing_manifest", "insert"):
        run(job, tables, folder)
    assert run(job, tables, folder) == [("a", "new", 1, 1)]
    for name in ("sync_history", "sync_staging"):
        assert values(tables[name].read(), "store_code") == ["T1"]


def test_file_modified_during_load_is_reprocessed(tables, folder):
    def load_and_append(root, captures):
        loads.load_history(root, captures)
        write_captures(folder / "a.parquet", hourly_capture(1), hourly_capture(2))

    write_captures(folder / "a.parquet", hourly_capture(1))
    assert run(LandingJob("history", load_and_append), tables, folder) == [
        ("a", "new", 1, 1)
    ]
    assert run(HISTORY_JOB, tables, folder) == [("a", "changed", 2, 1)]


def test_each_job_has_its_own_manifest_and_respects_max_files(tables, folder):
    def record_batch(_, captures):
        batches.append(values(captures, "capture_id"))

    batches = []
    for hour in (1, 2, 3):
        write_captures(folder / f"f{hour}.parquet", hourly_capture(hour))
        os.utime(folder / f"f{hour}.parquet", (0, 10 - hour // 2))
    for job in (HISTORY_JOB, LandingJob("notes", record_batch, max_files=2)):
        assert run(job, tables, folder) == [
            (f"f{hour}", "new", 1, 1) for hour in (1, 2, 3)
        ]
    assert batches == [[2, 3], [1]]


def test_multiple_scans_are_materialized_into_one_batch(tables, folder, monkeypatch):
    def record_batch(_, captures):
        assert not any(str(folder) in path for path in captures.inputFiles())
        batches.append(values(captures, "capture_id"))

    batches = []
    monkeypatch.setattr(landing, "FILES_PER_SCAN", 2)
    for hour in (1, 2, 3):
        write_captures(folder / f"f{hour}.parquet", hourly_capture(hour))
    expected = [(f"f{hour}", "new", 1, 1) for hour in (1, 2, 3)]
    assert run(LandingJob("notes", record_batch), tables, folder) == expected
    assert batches == [[1, 2, 3]]


def test_appended_json_lines_are_loaded_incrementally(tables, folder):
    job = LandingJob("history", loads.load_history, "json")
    # Truncate the second line to simulate a partial write.
    text = f"{as_json(hourly_capture(1))}\n{as_json(hourly_capture(2))}\n"
    (folder / "a.json").write_text(text[:-30])
    assert run(job, tables, folder) == [("a", "new", 1, 1)]
    (folder / "a.json").write_text(text)
    assert run(job, tables, folder) == [("a", "changed", 2, 1)]
    assert values(tables["sync_history"].read(), "store_code") == ["T1", "T2"]
