"""Tests for content-based column matching, using pages with deliberately reordered columns."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsnap.functions.assignment import match, match_all
from gridsnap.models.column_looks import ColumnProfiles
from gridsnap.models.realignment import (
    infer_layouts,
    realign_pages,
    restore_column_order,
)
from gridsnap.operators.pages import parse_pages
from gridsnap.plans import loads
from gridsnap.plans.repair import reprocess_rejects
from gridsnap.queries import models
from gridsnap.session import stored
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.specs import FEEDS, SYNC
from tests.builders import (
    capture,
    captures_frame,
    lag_cells,
    page_html,
    physical_plan,
    values,
)

BASELINE_CAPTURES = [
    capture(i, "07:00", [lag_cells(f"T{n}", lag=str(30 + n)) for n in range(i, 20, 3)])
    for i in range(6)
]
NUMBERED_HEADERS = [f"Field {i}" for i in range(9)]


def make_reordered_capture(capture_id, rows, order, header):
    """Build a capture with columns in ``order``; an index one past the end adds an extra column."""
    rows = [[[*cells, "open"][i] for i in order] for cells in rows]
    return capture(capture_id, "07:00", html=page_html("sync", rows, header))


@pytest.mark.parametrize("height, width", [(1, 1), (2, 2), (5, 5), (6, 4), (3, 5)])
def test_assignment_and_margin_match_brute_force(height, width):
    rng = np.random.default_rng(height)
    orders = set(permutations([*range(height), *[None] * (width - height)], width))
    for scores in rng.integers(-6, 7, (40, height, width)).tolist():
        totals = {
            order: sum(
                scores[row][column]
                for column, row in enumerate(order)
                if row is not None
            )
            for order in orders
        }
        actual, (best, second_best, *_) = match(scores), [
            *sorted(totals.values())[::-1],
            -np.inf,
        ]
        assert totals[tuple(actual["sources"])] == actual["total"] == best
        assert actual["margin"] == best - second_best


def test_assignment_prefers_global_optimum_over_greedy_choice():
    assert match([[10, 9], [8, 0]]) == {"sources": [1, 0], "total": 17, "margin": 7}


def test_batched_assignment_matches_unbatched_for_mixed_shapes(monkeypatch):
    monkeypatch.setattr("gridsnap.functions.assignment._SCORES_AT_ONCE", 200)
    rng = np.random.default_rng(1)
    matrices = [rng.integers(-3, 4, rng.integers(3, 6, 2)).tolist() for _ in range(150)]
    matrices[5:5] = [None, []]
    actual = match_all(pa.array(matrices, pa.list_(pa.list_(pa.float64())))[1:])
    assert actual.to_pylist() == list(map(match, matrices[1:]))


def test_reordered_columns_are_detected_with_unchanged_header(spark):
    rows = [lag_cells(f"T{n}") for n in range(40, 48)]
    default_order = list(range(7))
    drifted = [
        make_reordered_capture(10, rows, [1, 0, *default_order[2:]], SYNC.names),
        make_reordered_capture(11, rows, [0, 1, 2, 4, 3, 5, 6], SYNC.names),
        make_reordered_capture(12, rows, default_order, SYNC.names[::-1]),
    ]
    result = realign_pages(
        parse_pages(captures_frame(spark, *BASELINE_CAPTURES, *drifted))
    )
    expected = [
        (capture_id, None, cells) for capture_id in (10, 11, 12) for cells in rows
    ]
    assert values(result, "capture_id", "reason", "cells") == expected


def test_realignment_needs_no_sort_or_extra_join(spark):
    swapped = make_reordered_capture(
        10, [lag_cells("T40")] * 8, [1, 0, 2, 3, 4, 5, 6], SYNC.names
    )
    empty_captures = [
        capture(11, "07:00", fetch_error="no answer"),
        capture(12, "07:00", []),
    ]
    pages = stored(
        parse_pages(
            captures_frame(spark, *BASELINE_CAPTURES, swapped, *empty_captures)
        ),
        "pages",
    )
    profiles = ColumnProfiles.learn(pages.where("capture_id < 10"))
    realigned = realign_pages(pages, looks=profiles)
    restored = restore_column_order(pages, profiles)
    for plan in map(physical_plan, (realigned, restored)):
        # The only join looks up each report's usual header.
        assert plan.count("Join ") == 1 and "Sort" not in plan
    assert values(realigned, "capture_id", "cells") == [(10, lag_cells("T40"))] * 8
    assert restored.count() == pages.count()
    assert values(restored.exceptAll(pages), "capture_id") == [10]


def test_infers_swapped_columns_on_held_out_pages_with_unchanged_header(
    spark, sample_dir
):
    pages = stored(parse_pages(read_data_dir_captures(spark, sample_dir)), "pages")
    profiles = ColumnProfiles.learn(pages.where("capture_id % 4 > 0"))
    held_out = pages.join(profiles.headers, "report").where(
        "header = usual_header AND cell_rows > 0"
    )
    rng, captures, orders = random.Random(4), [], {}
    for row in held_out.where("capture_id % 4 = 0").orderBy("capture_id").collect():
        order = list(range(len(row.header)))
        if row.capture_id % 8:
            i, j = rng.sample(order, 2)
            order[i], order[j] = j, i
        rows = [
            [cells[index] for index in order]
            for cells in row.rows
            if len(cells) == len(order)
        ]
        html, orders[row.capture_id] = page_html(row.report, rows, row.header), order
        captures.append(
            capture(row.capture_id, row.captured_at, report=row.report, html=html)
        )
    layouts = infer_layouts(
        parse_pages(captures_frame(spark, *captures)), profiles
    ).collect()
    assert all(row.layout == "usual" for row in layouts if row.capture_id % 8 == 0)
    is_correct = [
        row.source_columns == orders[row.capture_id]
        for row in layouts
        if row.capture_id % 8
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97


def test_redesigned_pages_yield_consistent_records(spark, sample_dir):
    """There is no ground-truth column order, so check each lag against its timestamp difference."""
    history = models.load_redesigned_history(spark, sample_dir)
    expected_lag = F.timestamp_diff("MINUTE", F.col("trx_ts"), F.col("server_ts"))
    lag_matches = values(
        history.dropna(), F.abs(expected_lag - F.col("lag_minutes")) <= 1
    )
    assert len(lag_matches) > 800 and np.mean(lag_matches) > 0.97
    assert set(values(history, F.upper("feed"))) <= set(FEEDS)

    layouts_df = models.redesigned_page_layouts(spark, sample_dir)
    layouts = dict(values(layouts_df, "capture_id", "layout"))
    rows = models.realign_redesigned_grids(spark, sample_dir).collect()
    assert {row.capture_id for row in rows} == {
        n for n in layouts if layouts[n] != "usual"
    }
    is_recovered = [
        row.reason is None for row in rows if layouts[row.capture_id] == "moved"
    ]
    assert (
        np.mean(is_recovered) > 0.95 and list(layouts.values()).count("ambiguous") < 4
    )
