"""End-to-end CLI tests, from initialising an empty directory to generating a report."""

from __future__ import annotations

import json

import pytest

from gridsnap.cli import main
from gridsnap.queries.loads import LENIENT_KIOSK_SPEC
from gridsnap.queries.registry import QUERIES
from tests.builders import (
    as_json,
    blank_capture,
    capture,
    captures_frame,
    lag_cells,
    values,
    version_cells,
)


def test_load_maintain_and_report(spark, tables, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "board")
    pages = [
        capture(hour, f"0{hour}:02", [lag_cells(f"T{hour}")]) for hour in (6, 7, 8, 9)
    ]
    captures_frame(spark, *pages).write.parquet(landing_dir)

    main(["init", tables.path, "--buckets", "4"])
    with pytest.raises(SystemExit, match="buckets=4"):
        main(["init", tables.path, "--buckets", "8"])
    main(["load", "sync", landing_dir, tables.path])
    main(["rollback", tables.path, "--portal", "1", "--cut-off", "2024-03-01 08:00"])
    main(["expire", tables.path, "--as-of", "2024-03-02 07:00", "--days", "1"])
    main(["merge-files", tables.path])
    main(["load", "cycle", landing_dir, tables.path])
    assert values(tables["sync_history"].read(), "store_code") == ["T7", "T9"]

    with pytest.raises(SystemExit, match="jdbc.url"):
        main(["export", tables.path, "sync_staging"])

    as_of = "as_of=2024-03-01 08:30"
    main(
        [
            "query",
            "lag_board_as_of",
            tables.path,
            "--set",
            as_of,
            "--output",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "store_code", "mtran_lag") == [
        ("T7", 45)
    ]


def test_json_lines_load_through_every_entry_point(spark, tables, tmp_path):
    landing_dir = tmp_path / "landing"
    spec_path = tmp_path / "spec.json"
    logs_dir = str(tmp_path / "logs")
    landing_dir.mkdir()
    captures = [
        capture(1, "07:02", [lag_cells(), ["End of list"]]),
        capture(2, "07:05", [version_cells("kiosk")], "kiosk"),
    ]
    (landing_dir / "0.json").write_text("\n".join(map(as_json, captures)))
    spec_path.write_text(json.dumps(LENIENT_KIOSK_SPEC))
    path_args = [str(landing_dir), tables.path]

    main(["init", tables.path])
    main(["import", "json", *path_args])
    main(["load-spec", str(spec_path), *path_args, "--format", "json"])
    main(
        ["stream", "sync", *path_args, str(tmp_path / "checkpoint"), "--format", "json"]
    )
    main(["snapshot", tables.path, "--run-time", "2024-03-01 07:00"])
    main(["compact", tables.path])
    main(["export-log", tables.path, logs_dir])
    main(["import", "logs", logs_dir, tables.path])

    def read_column(table_name, column):
        return values(spark.read.parquet(f"{tables.path}/{table_name}.parquet"), column)

    assert read_column("captures", "capture_id") == [1, 2]
    assert read_column("kiosk_records", "store_code") == ["T1"]
    assert read_column("history_compact", "copies") == [2]
    assert read_column("imported_errors", "kind") == ["rejected"]


def test_ingest_repair_carry_forward_and_point_in_time_read(
    spark, tables, tmp_path, capsys
):
    landing_dir, rules_path, output_dir = (
        str(tmp_path / name) for name in ("landing", "rules.json", "staged")
    )
    malformed_capture = capture(
        1, "07:02", [lag_cells("T1"), [*lag_cells("T2"), "one more"]]
    )
    pages = captures_frame(
        spark, malformed_capture, blank_capture(2, "08:02"), capture(3, "09:02", [])
    )
    pages.coalesce(1).write.parquet(landing_dir)
    (tmp_path / "rules.json").write_text(json.dumps({"ignore_extra_cells": True}))

    main(["init", tables.path])
    for state in ("new", "unchanged"):
        main(["ingest", "cycle", landing_dir, tables.path])
        assert f"{state}|" in capsys.readouterr().out
    main(["repair", rules_path, tables.path])
    main(["load", "carried-cycle", landing_dir, tables.path])
    main(
        ["staging", tables.path, "--as-of", "2024-03-01 08:30", "--output", output_dir]
    )
    assert values(tables["sync_history"].read(), "store_code") == [
        "T1",
        "T1",
        "T2",
        "T2",
    ]
    assert values(spark.read.parquet(output_dir), "store_code") == ["T1", "T2"]


def test_every_query_is_listed_with_its_description(capsys):
    main(["queries"])
    listing = capsys.readouterr().out
    assert len(listing.splitlines()) == 2 * len(QUERIES)
    assert "expire_history [as_of=...] [days=...]" in listing


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "nothing", "data"], "no query"),
        (["load-spec", "missing.json", "captures", "root"], "missing.json"),
        (["repair", "missing.json", "root"], "missing.json"),
        (["query", "lag_rollup", "missing"], "does not exist"),
        (["init", "root", "--adopt", "missing"], "Not found"),
        (["expire", "mistyped", "--as-of", "2024-03-01"], "not a table root"),
    ],
)
def test_invalid_arguments_exit_with_a_clear_error(spark, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(arguments)
