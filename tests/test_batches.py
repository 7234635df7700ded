"""Tests for batch cost, and that fast paths for few rows or few duplicates preserve results."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gridsnap import session
from gridsnap.operators import copies
from gridsnap.operators.pages import check_pages, parse_pages
from gridsnap.plans import loads, steps
from gridsnap.plans.batch import unfinished_pages
from gridsnap.plans.ledger import parse_unfinished
from gridsnap.schemas import CAPTURES
from gridsnap.sources.captures import read_captures
from gridsnap.sources.partitions import among
from gridsnap.sources.table import Table
from tests.builders import (
    arrow_table,
    capture,
    history_frame,
    history_row,
    lag_cells,
    physical_plan,
    settings,
    values,
)


@pytest.fixture
def landed(spark, tmp_path_factory):
    """Return a helper that writes one file per capture list to a new directory and reads it back."""

    def write_and_read(*batches):
        landing_dir = tmp_path_factory.mktemp("landing")
        for i, rows in enumerate(batches):
            pq.write_table(arrow_table(rows, CAPTURES), landing_dir / f"{i}.parquet")
        return read_captures(spark, str(landing_dir))

    return write_and_read


def portal_captures(*portal_ids, hour=7):
    return [
        capture(100 * hour + n, f"0{hour}:01", [lag_cells()], portal_id=n)
        for n in portal_ids
    ]


def total_job_count(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def find_shuffles(df):
    return re.findall(r"\bExchange \w+", physical_plan(df))


def stage_total(spark, metric):
    """Sum a metric over all stages in the job group named after that metric."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(metric))
    stages = map(
        context.statusStore().lastStageAttempt,
        {n for job in jobs for n in job.stageIds},
    )
    return sum(getattr(stage, metric)() for stage in stages)


def collect_with_metric(metric, df):
    """Collect a DataFrame and return its rows with the resulting increase in a stage metric."""
    spark = df.sparkSession
    before = stage_total(spark, metric)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", metric)
    try:
        return df.collect(), stage_total(spark, metric) - before
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames written to tables, forcing all of them to be treated as large."""
    written_dfs, original_writer = [], Table._writer
    monkeypatch.setattr(session, "SMALL_BYTES", -1)
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda table, df: written_dfs.append(df) or original_writer(table, df),
    )
    return written_dfs


def test_deduplication_does_not_shuffle_pages_or_grids(spark, tables, landed):
    num_files = spark.sparkContext.defaultParallelism
    captures = landed(
        *(portal_captures(0, 0, portal_id) for portal_id in range(1, num_files + 1))
    )
    pages = parse_pages(captures)
    assert find_shuffles(pages) == [] and sorted(values(pages, "portal_id")) == list(
        range(num_files + 1)
    )

    loads.load_history(tables, captures.where("portal_id = 1"))
    targets = ["sync_history"]
    for expected_ids in ([0, *range(2, num_files + 1)], []):
        with parse_unfinished(
            tables, "load_ledger", captures, targets, check_pages
        ) as pending_df:
            assert (
                find_shuffles(pending_df) == []
                and sorted(values(pending_df, "portal_id")) == expected_ids
            )
        loads.load_history(tables, captures)


def test_deduplication_falls_back_to_shuffle_above_broadcast_limit(landed, monkeypatch):
    monkeypatch.setattr(copies, "BROADCAST_CAPTURES", 1)
    pages = parse_pages(landed(portal_captures(1, 2, 3), portal_captures(1, 2)))
    assert "Broadcast" not in physical_plan(pages) and values(pages, "portal_id") == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("finished", [200, 500])
def test_finished_pages_are_not_shuffled_even_above_broadcast_limit(
    spark, tables, landed, monkeypatch, finished
):
    num_files = spark.sparkContext.defaultParallelism
    rows = portal_captures(*range(600), 0, 599)
    captures = landed(*(rows[i::num_files] for i in range(num_files)))
    loads.load_history(tables, captures.where(F.col("portal_id") < finished))
    monkeypatch.setattr(copies, "BROADCAST_CAPTURES", 10)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        parse_unfinished(
            tables, "load_ledger", captures, ["sync_history"], check_pages
        ) as pending_df,
    ):
        pages, records_shuffled = collect_with_metric("shuffleWriteRecords", pending_df)
    assert sorted(page.portal_id for page in pages) == list(range(finished, 600))
    num_ids = min(finished, len(pages))
    num_filter_words = len(pages) // 6 + 1
    assert records_shuffled - num_ids - num_filter_words < len(pages) + finished / 10


def test_error_logging_skips_decoding_most_valid_pages(tables, landed):
    valid = capture(0, "07:01", [lag_cells()])
    malformed = capture(0, "07:01", [lag_cells()[1:]])
    rows = [
        {**(valid if i % 100 else malformed), "capture_id": i} for i in range(10_000)
    ]

    def parse(captures):
        return check_pages(captures).coalesce(1)

    with unfinished_pages(tables, landed(rows), [steps.log_errors], parse) as pages:
        error_pages, records_read = collect_with_metric(
            "inputRecords", pages.rows.where(steps.log_errors.is_due())
        )
    assert sorted(page.capture_id for page in error_pages) == list(
        range(0, 10_000, 100)
    )
    assert len(error_pages) <= records_read < len(rows) / 4


def test_join_with_few_clearing_captures_does_not_shuffle_rows(
    spark, tables, landed, written
):
    page = capture(0, "07:01", [lag_cells()])
    pages = [{**page, "capture_id": i} for i in range(20_000)]
    failure = capture(20_000, "07:00", fetch_error="no answer")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        loads.load_lag(tables, landed([*pages, failure]))
    plans = "".join(map(physical_plan, written))
    assert "_cleared_by" in plans and not re.search("SortMergeJoin.*_cleared_by", plans)
    assert values(tables["sync_staging"].scan(), "capture_id") == [19_999]
    assert tables["sync_history"].read().count() == len(pages)


def test_merge_joins_stored_rows_only_if_any_has_a_key(spark, tables, written):
    history = tables["sync_history"]
    df = history_frame(spark, history_row("T1"))
    history.create(df)
    for _ in range(2):
        history.merge(
            df.withColumns({"capture_id": F.col("portal_id"), "row_no": F.lit(1)})
        )
    assert ["Join" in physical_plan(written_df) for written_df in written[1:]] == [
        False,
        True,
    ]
    assert history.read().count() == 2


def test_removes_duplicates_with_the_same_file_position(tables, landed):
    captures = landed(portal_captures(1, 2))
    assert values(parse_pages(captures.union(captures)), "portal_id") == [1, 2]
    for batch_df in (captures.where("portal_id = 1"), captures):
        loads.load_history(tables, batch_df.union(batch_df))
    assert values(tables["sync_history"].read(), "portal_id") == [1, 2]


def test_missing_observation_metrics_are_recomputed(tables, landed, monkeypatch):
    monkeypatch.setattr(Observation, "get", {})
    loads.load_history(tables, landed(portal_captures(1, 1, 2)))
    assert values(tables["sync_history"].read(), "portal_id") == [1, 2]
