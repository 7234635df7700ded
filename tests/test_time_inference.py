"""Test strict timestamp parsing and inference of a portal's format by elimination."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridsnap.functions.time_formats import (
    DAY_FIRST,
    ISO,
    MONTH_FIRST,
    DEFAULT_FORMATS,
    TimeFormat,
)
from gridsnap.operators.time_inference import eliminate_formats, infer_times
from gridsnap.schemas import INT, LONG, TEXT, TEXTS, TIME, schema
from tests.builders import at, make_frame, values

STRFTIME_FORMATS = {
    ISO: "%Y-%m-%d %H:%M:%S",
    DAY_FIRST: "%d/%m/%Y %H:%M:%S",
    MONTH_FIRST: "%m/%d/%Y %H:%M:%S",
}
TIME_CELLS_SCHEMA = schema(
    row_no=INT, portal_id=LONG, report=TEXT, captured_at=TIME, time_cells=TEXTS
)


def make_time_cells_df(spark, rows):
    return make_frame(
        spark,
        [
            dict(zip(TIME_CELLS_SCHEMA.names, (row_no, *row)))
            for row_no, row in enumerate(rows)
        ],
        TIME_CELLS_SCHEMA,
    )


def parse_time_strictly(text, pattern):
    try:
        timestamp = datetime.strptime(text, STRFTIME_FORMATS[pattern])
    except ValueError:
        return None
    return timestamp if timestamp.strftime(STRFTIME_FORMATS[pattern]) == text else None


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # 02:30 on this date falls in a DST gap in the session time zone.
    valid = {
        "10.03.2024 02:30": at("2024-03-10 02:30"),
        "29.02.0004 00:00": datetime(4, 2, 29),
    }
    invalid = [
        "1.03.2024 02:30",
        "10x03x2024 02:30",
        "30.02.2024 02:30",
        "10.03.2024 24:00",
        "",
        None,
    ]
    invalid += [
        "10.03.0000 02:30",
        "10.03.2024 02:30:00",
        "10.03.2024 02:30\n",
        "１0.03.2024 02:30",
    ]
    input_df = make_frame(
        spark, [{"text": text} for text in (*valid, *invalid)], schema(text=TEXT)
    )
    time_format = TimeFormat("dd.MM.yyyy HH:mm")
    parsed_df = input_df.select("text", time_format.read(F.col("text")).alias("time"))
    assert dict(parsed_df.collect()) == {**valid, **dict.fromkeys(invalid)}
    assert set(values(parsed_df, time_format.write(F.col("time")))) == {*valid, None}


@pytest.mark.parametrize(
    "pattern", ["", "dd/MM", "dd/MM/yy", "dd MMM yyyy", "dd/MM/yyyy dd", "%d"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        TimeFormat(pattern)


def test_infers_daily_format_from_one_unambiguous_cell_without_guessing(spark):
    ambiguous, day_first, month_first = (
        f"{prefix}/2024 06:00:00" for prefix in ("01/03", "13/02", "02/13")
    )
    cases = [
        (1, "07:00", [ambiguous, ""], "typed", "2024-03-01 06:00"),
        (1, "08:00", [day_first, "n/a"], "unreadable", "2024-02-13 06:00"),
        (2, "07:00", [ambiguous, month_first], "typed", "2024-01-03 06:00"),
        (2, "2024-03-02 07:00", [ambiguous, ""], "ambiguous", None),
        (
            2,
            "2024-03-02 07:00",
            ["03/03/2024 06:00:00", ""],
            "typed",
            "2024-03-03 06:00",
        ),
        (3, "07:00", [day_first, month_first], "conflict", None),
        (4, "07:00", ["", ""], "typed", None),
    ]
    cells_df = make_time_cells_df(
        spark,
        [(portal_id, "sync", at(time), cells) for portal_id, time, cells, *_ in cases],
    )
    actual = values(infer_times(cells_df), "row_no", "verdict", F.get("times", 0))
    assert actual == [
        (row_no, case[3], at(case[4])) for row_no, case in enumerate(cases)
    ]
    (inferred,) = eliminate_formats(cells_df).where("portal_id = 1").collect()
    assert (inferred.formats, inferred.counterexamples) == (
        [DAY_FIRST],
        [ambiguous, None, day_first],
    )


def test_inference_matches_brute_force_on_random_cells(spark):
    rng, rows, expected = random.Random(3), [], []

    def make_random_cell(portal_id):
        timestamp = datetime(
            2024, rng.choice([2, 3]), rng.choice([2, 3, 3, 4, 12, 13]), 6
        )
        pattern = rng.choice(
            [DEFAULT_FORMATS[portal_id % 3]] * 20 + list(DEFAULT_FORMATS)
        )
        return rng.choice(
            [timestamp.strftime(STRFTIME_FORMATS[pattern])] * 8
            + ["", "3/2/2024 06:00:00"]
        )

    for portal_id in rng.choices(range(60), k=400):
        report = rng.choice(["sync", "pos"])
        rows.append(
            (
                portal_id,
                report,
                at("07:00"),
                [make_random_cell(portal_id), make_random_cell(portal_id)],
            )
        )
    for row_no, (*group_key, cells) in enumerate(rows):
        group_cells = [
            text
            for *row_key, row_cells in rows
            if row_key == group_key
            for text in row_cells
        ]
        parseable_cells = [
            text
            for text in group_cells
            if any(parse_time_strictly(text, p) for p in STRFTIME_FORMATS)
        ]
        formats = [
            p
            for p in STRFTIME_FORMATS
            if all(parse_time_strictly(text, p) for text in parseable_cells)
        ]
        candidates_per_cell = [
            {parse_time_strictly(text, p) for p in formats} for text in cells
        ]
        verdicts = {
            "conflict": not formats,
            "unreadable": any(text and text not in parseable_cells for text in cells),
            "ambiguous": any(len(candidates) > 1 for candidates in candidates_per_cell),
        }
        times = [
            min(candidates) if len(candidates) == 1 else None
            for candidates in candidates_per_cell
        ]
        expected.append(
            (row_no, formats, times, next(filter(verdicts.get, verdicts), "typed"))
        )
    actual = values(
        infer_times(make_time_cells_df(spark, rows)),
        "row_no",
        "formats",
        "times",
        "verdict",
    )
    assert sorted(actual) == expected and len({row[3] for row in expected}) == 4
