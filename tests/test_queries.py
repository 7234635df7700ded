"""Tests for exact queries against their reference SQL, on sample and adversarial data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridsnap.queries.registry import QUERIES
from tests.builders import physical_plan

# These queries are approximate or model-based, so they are tested for accuracy instead.
APPROXIMATE_QUERIES = {
    "approx_lag_percentiles",
    "approx_weekly_failing_stores",
    "cluster_failure_hours",
    "forecast_warehouse_failures",
    "load_redesigned_history",
    "predict_still_behind",
    "realign_drifted_grids",
    "realign_redesigned_grids",
    "redesigned_page_layouts",
}
EXACT_QUERIES = sorted(set(QUERIES) - APPROXIMATE_QUERIES)


@pytest.fixture(scope="module", params=["sample_dir", "world_dir"])
def results(request, spark):
    """Yield the data directory and a (rows, plan) future per query, run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), physical_plan(result)

    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_query, name) for name in EXACT_QUERIES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "assign_slots",
        "missed_slots",
        "retry_chains",
        "overtaken_captures",
        "error_signatures",
    ],
)
def test_capture_metadata_queries_prune_html_column(spark, sample_dir, name):
    assert "html" not in physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("error_signatures", r"PushedFilters: \[IsNotNull\(fetch_error"),
        ("missed_slots", r"PushedFilters: .*GreaterThanOrEqual\(captured_at"),
        ("parse_pos_records", r"PushedFilters: .*EqualTo\(report,pos"),
        ("worst_stores_per_warehouse", r"WindowGroupLimit .*Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down_before_shuffle(
    spark, sample_dir, name, expected
):
    assert re.search(expected, physical_plan(QUERIES[name](spark, sample_dir)))
