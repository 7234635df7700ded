"""Accuracy tests for approximate aggregations and models, using exact results and held-out data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsnap.analytics import sketches
from gridsnap.functions.times import local_time_literal
from gridsnap.models.forecast import forecast_failures
from gridsnap.models.persistence import backtest
from gridsnap.models.realignment import realign_pages
from gridsnap.models.segments import segment_stores, build_stop_profiles
from gridsnap.operators.pages import parse_pages
from gridsnap.queries import lag, models
from gridsnap.queries.sql import expand_dependencies
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.inputs import read_table
from gridsnap.specs import SYNC
from tests.builders import (
    at,
    row_multiset,
    capture,
    captures_frame,
    history_frame,
    history_row,
    lag_cells,
    page_html,
    values,
)
from tests.comparison import connect

SPLIT_TIME = datetime(2024, 2, 20)

FORECAST_EXAMPLES_SQL = """
-- uses: snapshot_sequence
SELECT portal_id, feed, cut_off, store_code, list_contains(next_codes, store_code), next_cut_off
FROM (
    SELECT *, unnest(codes) AS store_code,
           lead(codes) OVER (PARTITION BY portal_id, feed ORDER BY cut_off) AS next_codes
    FROM snapshot_sequence
)
WHERE next_cut_off IS NOT NULL
"""


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "sync_history")


def run_duckdb_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(expand_dependencies(sql)).fetchall()


def assert_within_rank_tolerance(estimate, quantile, sorted_values):
    min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.005) * len(sorted_values)), len(sorted_values)
    )
    assert estimate in sorted_values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("folder", ["sample_dir", "world_dir"])
def test_percentiles_are_observed_lags_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT (warehouse_code, upper(feed)), list(lag_minutes ORDER BY lag_minutes)
             FROM sync_history WHERE lag_minutes IS NOT NULL GROUP BY ALL"""
    lags = dict(run_duckdb_query(data_dir, sql))
    estimates = lag.approx_lag_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        key: len(lags[key]) for key in lags
    }
    for row in estimates:
        for name, quantile in sketches.QUANTILES.items():
            assert_within_rank_tolerance(row[name], quantile, lags[row[:2]])


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_count = 1_000_000
    df = spark.range(row_count).select(
        F.lit("G1").alias("warehouse_code"),
        F.lit("MTRAN").alias("feed"),
        F.col("id").cast("string").alias("store_code"),
        F.col("id").alias("lag_minutes"),
        local_time_literal(SPLIT_TIME).alias("cut_off"),
    )
    estimates = sketches.estimate_lag_percentiles(df).first()
    for name, quantile in sketches.QUANTILES.items():
        assert_within_rank_tolerance(estimates[name], quantile, range(row_count))
    daily = sketches.build_daily_store_sketches(df)
    assert len(daily.first().sketch) < 20_000
    weekly = sketches.estimate_weekly_failing_stores(daily).first()
    assert weekly[2:] == pytest.approx((row_count, row_count), rel=0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "world_dir"])
def test_weekly_store_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """-- uses: snapshot_rows
        SELECT (d.feed, d.day),
               (count(DISTINCT store_code) FILTER (r.day = d.day), count(DISTINCT store_code))
        FROM (SELECT DISTINCT feed, day FROM snapshot_rows WHERE store_code <> '') d
        JOIN snapshot_rows r ON r.feed = d.feed AND r.day BETWEEN d.day - 6 AND d.day
        WHERE store_code <> '' GROUP BY 1"""
    exact_counts = dict(run_duckdb_query(data_dir, sql))
    estimates = lag.approx_weekly_failing_stores(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_predictions_beat_base_rate_on_held_out_days(spark, sample_dir):
    examples = run_duckdb_query(sample_dir, FORECAST_EXAMPLES_SQL)
    base_rate = np.mean([example[4] for example in examples if example[5] < SPLIT_TIME])
    scored = models.predict_still_behind(spark, sample_dir).collect()
    assert sorted(row[:5] for row in scored) == sorted(
        e[:5] for e in examples if e[2] >= SPLIT_TIME
    )
    labels, probabilities = np.array([row[4:] for row in scored]).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) < 0.95 * np.mean(
        (base_rate - labels) ** 2
    )


def test_predictions_do_not_leak_future_data(history, tmp_path):
    truncated_df = history.where(
        F.col("cut_off") < local_time_literal(SPLIT_TIME + timedelta(days=2))
    )
    early_rows = backtest(truncated_df, SPLIT_TIME, str(tmp_path / "early")).collect()
    full_by_key = {
        row[:4]: row
        for row in backtest(history, SPLIT_TIME, str(tmp_path / "full")).collect()
    }
    assert len(early_rows) > 1000
    assert [row.probability for row in early_rows] == pytest.approx(
        [full_by_key[row[:4]].probability for row in early_rows]
    )


def test_predictions_default_to_one_half_without_training_data(spark, tmp_path):
    rows = [history_row(cut_off=time, lag_minutes=None) for time in ("07:00", "08:00")]
    scored = backtest(history_frame(spark, *rows), SPLIT_TIME, str(tmp_path / "model"))
    assert values(scored, "still_behind", "probability") == [(True, 0.5)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, history
):
    sql = """SELECT (warehouse_code, cut_off::DATE), count(DISTINCT store_code) FROM sync_history
             WHERE store_code <> '' AND warehouse_code <> '' AND cut_off IS NOT NULL GROUP BY 1"""
    counts = dict(run_duckdb_query(sample_dir, sql))
    start_date = SPLIT_TIME.date()
    warehouses = {warehouse for warehouse, day in counts if day < start_date}
    keys = [
        (warehouse, start_date + timedelta(offset))
        for warehouse in warehouses
        for offset in range(7)
    ]
    forecast = models.forecast_warehouse_failures(spark, sample_dir)
    rows = forecast.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts.get(key, 0)) for key in keys
    )

    baseline = [
        counts.get((row.warehouse_code, row.day - timedelta(7)), 0) for row in rows
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() <= 0.8 * abs(baseline - actual).sum()

    train_only_forecast = forecast_failures(
        history.where(F.col("cut_off") < local_time_literal(SPLIT_TIME)), start_date
    )
    assert row_multiset(train_only_forecast.drop("actual")) == row_multiset(
        forecast.drop("actual")
    )


def test_forecast_is_zero_for_long_inactive_warehouse(spark):
    history = history_frame(spark, history_row(cut_off="2020-01-01 07:00"))
    forecast = forecast_failures(history, date(2024, 3, 1))
    assert values(forecast, "actual", "forecast") == [(0, 0)] * 7


def test_forecast_trains_on_full_history(spark):
    start_date = date(2024, 6, 1)
    days = [start_date - timedelta(days_ago) for days_ago in range(29, 141)]
    rows = [
        history_row(f"T{store}", f"{day} 07:00") for day in days for store in range(5)
    ]
    forecast = forecast_failures(history_frame(spark, *rows), start_date)
    assert values(forecast, "forecast") == pytest.approx([5] * 7)


def test_segments_are_a_stable_k_means_solution(spark, sample_dir, history):
    sql = """SELECT store_code, list(hour(trx_ts))
             FROM (SELECT DISTINCT store_code, trx_ts FROM sync_history)
             WHERE store_code <> '' AND trx_ts IS NOT NULL GROUP BY 1 HAVING count(*) >= 10"""
    hours = dict(run_duckdb_query(sample_dir, sql))
    result = models.cluster_failure_hours(spark, sample_dir)
    rows = result.collect()
    assert {row.store_code: row.stops for row in rows} == {
        code: len(hours[code]) for code in hours
    }

    profiles = np.array(
        [np.bincount(hours[r.store_code], minlength=24) / r.stops for r in rows]
    )
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [centroid for _, centroid in sorted({(r[2], tuple(r[3])) for r in rows})]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and (distances.argmin(axis=1) == labels).all()
    for label, centroid in enumerate(centroids):
        assert centroid == pytest.approx(
            profiles[labels == label].mean(axis=0), abs=0.001
        )
    assert (
        distances.min(axis=1).sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )

    assert row_multiset(
        segment_stores(build_stop_profiles(history).repartition(3))
    ) == row_multiset(result)


@pytest.mark.parametrize("stores", [0, 2])
def test_segmentation_handles_fewer_stores_than_segments(spark, stores):
    rows = [
        history_row(f"T{store}", trx_ts=at(f"05:0{minute}"))
        for store in range(stores)
        for minute in range(10)
    ]
    segmented = segment_stores(build_stop_profiles(history_frame(spark, *rows)))
    assert values(segmented, "segment", F.get("centre", 5)) == [(0, 1.0)] * stores


def test_realignment_restores_permuted_columns(spark, sample_dir):
    """Hold out every tenth clean page, add a column, permute the columns and drop or replace the header."""
    pages = parse_pages(read_data_dir_captures(spark, sample_dir))
    pages = pages.where("cell_rows > 0 AND malformed_rows = 0")
    common_headers = (
        pages.groupBy("header").count().where("count > 100").select("header")
    )
    rng, captures, expected = random.Random(2), [], {}
    for row in pages.join(common_headers, "header").orderBy("capture_id").collect():
        header, rows = row.header, [cells for cells in row.rows if cells]
        if row.capture_id % 10 == 0:
            order = rng.sample(range(len(header) + 1), len(header) + 1)
            header = rng.choice([[], [f"Column {i}" for i in range(len(order))]])
            expected |= {
                (row.capture_id, row_no): cells
                for row_no, cells in enumerate(rows, bool(header))
            }
            rows = [[[*cells, "open"][i] for i in order] for cells in rows]
        html = page_html(row.report, rows, header)
        captures.append(
            capture(row.capture_id, row.captured_at, report=row.report, html=html)
        )

    recovered = realign_pages(parse_pages(captures_frame(spark, *captures))).collect()
    assert {row[:2] for row in recovered} == set(expected)
    correct_count = sum(row.cells == expected[row[:2]] for row in recovered)
    assert len(expected) > 500 and correct_count >= 0.95 * len(expected)


def test_realignment_of_drifted_sample_pages_matches_header_labels(spark, sample_dir):
    sql = """-- uses: grid_header_drift
        SELECT capture_id, [coalesce(list_position(header, label), place) - 1
                            FOR label, place IN usual_header]
        FROM grid_header_drift"""
    expected = dict(run_duckdb_query(sample_dir, sql))
    recovered = models.realign_drifted_grids(spark, sample_dir).collect()
    assert all(row.source_columns == expected[row.capture_id] for row in recovered)

    sql = """-- uses: grid_header_drift, page_rows
        SELECT capture_id, row_no FROM page_rows SEMI JOIN grid_header_drift USING (capture_id)
        WHERE cells <> []"""
    assert sorted(row[:2] for row in recovered) == sorted(
        run_duckdb_query(sample_dir, sql)
    )
    assert not any(None in row.cells for row in recovered)
    assert sum(row.reason is None for row in recovered) > 0.95 * len(recovered)


def test_unrecoverable_rows_include_rejection_reason(spark):
    names, cells = SYNC.names, lag_cells()
    baseline = [capture(capture_id, "07:00", [cells]) for capture_id in range(3)]
    reversed_rows = [cells[::-1], ["End of list"], lag_cells(lag="n/a")[::-1]]
    drifted = [
        capture(7, "08:00", html=page_html("sync", reversed_rows, names[::-1])),
        capture(8, "08:00", html=page_html("sync", [cells[1:]], names[1:])),
    ]
    result = realign_pages(parse_pages(captures_frame(spark, *baseline, *drifted)))
    assert values(result, "capture_id", "row_no", "reason", "cells") == [
        (7, 1, None, cells),
        (7, 2, "width", ["End of list"]),
        (7, 3, "type", reversed_rows[2]),
        (8, 1, "missing_column", cells[1:]),
    ]
