"""Queries that fit models on the tables and apply them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridsnap.models.column_looks import ColumnProfiles
from gridsnap.models.forecast import forecast_failures
from gridsnap.models.persistence import backtest
from gridsnap.models.realignment import PAGE_COLUMNS, infer_layouts, realign_pages
from gridsnap.models.segments import segment_stores, build_stop_profiles
from gridsnap.models.threshold import learn_thresholds
from gridsnap.operators.pages import parse_pages
from gridsnap.plans.loads import run_realigned_cycle
from gridsnap.schemas import SYNC_HISTORY
from gridsnap.session import stored, work_folder
from gridsnap.sources.captures import read_data_dir_captures
from gridsnap.sources.catalog import ROW_KEY, WorkingCopy
from gridsnap.sources.inputs import read_table

# Captures from the portals' trial sites, whose grid layouts change frequently.
_REDESIGNED_CAPTURES_TABLE = "redesigned_captures"


def learn_status_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the per-feed lag threshold at which portals flag a store, with its goodness of fit."""
    return learn_thresholds(read_table(spark, data_dir, "feed_status"))


def predict_still_behind(
    spark: SparkSession, data_dir: str, *, split: datetime = datetime(2024, 2, 20)
) -> DataFrame:
    """Predict the probability that a store listed from `split` onward is listed in the next run."""
    history = read_table(spark, data_dir, "sync_history")
    return backtest(history, split, work_folder(spark, "model"))


def cluster_failure_hours(
    spark: SparkSession, data_dir: str, *, segments: int = 4, partitions: int = 4
) -> DataFrame:
    """Cluster stores into segments by the hours at which their feeds stall."""
    profiles = build_stop_profiles(read_table(spark, data_dir, "sync_history"))
    return segment_stores(profiles, segments, partitions)


def forecast_warehouse_failures(
    spark: SparkSession, data_dir: str, *, first: date = date(2024, 2, 20)
) -> DataFrame:
    """Return forecast and actual failing stores per warehouse for the week starting on `first`."""
    return forecast_failures(read_table(spark, data_dir, "sync_history"), first)


def realign_drifted_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of drifted pages in the expected column order, or with a failure reason."""
    return realign_pages(parse_pages(read_data_dir_captures(spark, data_dir)))


def redesigned_page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column positions of each trial site page, with a confidence measure."""
    pages = stored(
        parse_pages(
            read_data_dir_captures(spark, data_dir, _REDESIGNED_CAPTURES_TABLE)
        ).select(*PAGE_COLUMNS),
        "pages",
    )
    return infer_layouts(pages, _learn_column_profiles(spark, data_dir))


def realign_redesigned_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of drifted trial site pages, either realigned or with a failure reason."""
    pages = parse_pages(
        read_data_dir_captures(spark, data_dir, _REDESIGNED_CAPTURES_TABLE)
    )
    return realign_pages(pages, looks=_learn_column_profiles(spark, data_dir))


def load_redesigned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trial site captures, mapping cells to columns by content, and return the history."""
    tables = WorkingCopy(spark, data_dir, "alert_routes")
    run_realigned_cycle(
        tables,
        read_data_dir_captures(spark, data_dir, _REDESIGNED_CAPTURES_TABLE),
        _learn_column_profiles(spark, data_dir),
    )
    return tables["sync_history"].scan().select(*ROW_KEY, *SYNC_HISTORY.names)


def _learn_column_profiles(spark: SparkSession, data_dir: str) -> ColumnProfiles:
    pages = parse_pages(read_data_dir_captures(spark, data_dir))
    return ColumnProfiles.learn(stored(pages.select(*PAGE_COLUMNS), "pages"))
