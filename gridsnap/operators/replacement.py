"""Overwrite rules that drop rows superseded by later captures.

Applying loads sequentially, each overwriting a slice of the table, is equivalent to keeping a row
if and only if no later capture overwrote its slice. Any number of loads can therefore be applied
with one aggregation and one anti-join, regardless of arrival order.

Each rule takes rows that carry the `captured_at` and `capture_id` of their page. Imported rows have
neither and are treated as older than every capture. The overwriting captures are passed separately
from the rows because an empty page still overwrites its slice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import capture_sort_key
from gridsnap.functions.times import day_of
from gridsnap.operators.joins import lookup
from gridsnap.operators.records import is_accepted


def drop_superseded(
    rows: DataFrame,
    clearing: DataFrame,
    key: Mapping[str, Column],
    exempt: Column | None = None,
) -> DataFrame:
    """Drop rows for which `clearing` has a later capture with the same `key`, unless `exempt`."""
    latest_captures = clearing.groupBy(
        [expr.alias(name) for name, expr in key.items()]
    ).agg(F.max(capture_sort_key()).alias("_cleared_by"))
    is_superseded = F.col("capture_id").isNull() | (
        capture_sort_key() < F.col("_cleared_by")
    )
    if exempt is not None:
        is_superseded &= ~exempt
    return lookup(rows, latest_captures, key, "left_anti", where=is_superseded)


def replace_all(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop rows superseded by a later load of the same portal."""
    return drop_superseded(rows, loads, {"portal": F.col("portal_id")})


def replace_feed(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop rows superseded by a later load of the same portal and feed.

    Loads match on their requested feed and are ignored if it is null.
    """
    key = {"portal": F.col("portal_id"), "feed": F.upper("feed")}
    return drop_superseded(rows, loads.dropna(subset="feed"), key)


def get_latest_feed_loads(loads: DataFrame) -> DataFrame:
    """Return the latest load per portal and feed, which is all `replace_feed` needs."""
    latest_loads = loads.groupBy("portal_id", "feed").agg(
        F.max(capture_sort_key()).alias("latest")
    )
    return latest_loads.select("portal_id", "feed", "latest.*")


def replace_snapshot(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop rows superseded by a later load of the same portal, feed and cut-off.

    Loads with a null feed or cut-off are ignored.
    """
    key = {
        "portal": F.col("portal_id"),
        "feed": F.upper("feed"),
        "cut_off": F.col("cut_off"),
    }
    return drop_superseded(rows, loads.dropna(subset=["feed", "cut_off"]), key)


def replace_day(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop rows superseded by a later load of the same portal captured on their `loaded_at` day."""
    key = {"portal": F.col("portal_id"), "day": day_of("loaded_at")}
    return drop_superseded(
        rows, loads.withColumn("loaded_at", F.col("captured_at")), key
    )


def get_latest_daily_loads(loads: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return the latest load per portal and day, skipping days that already have a newer row."""
    return _find_replaceable_days(loads, existing_rows).select("portal_id", "latest.*")


def find_fallback_loads(loads: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return the days emptied by a rejected latest load, with the accepted load to fall back on.

    `capture_id` and `captured_at` are null if no load was accepted or an existing row is newer.
    """
    rejected_days = _find_replaceable_days(loads, existing_rows).where(
        ~F.col("latest").eqNullSafe(F.col("latest_good"))
    )
    fallback = F.when(_is_not_stale("latest_good"), F.col("latest_good"))
    return rejected_days.withColumn("fallback", fallback).select(
        "portal_id", "day", "fallback.*"
    )


def _find_replaceable_days(loads: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return each portal and day whose latest load is at least as recent as its existing rows."""
    daily_loads = loads.groupBy("portal_id", day_of("captured_at").alias("day")).agg(
        F.max(capture_sort_key()).alias("latest"),
        F.max(F.when(is_accepted(), capture_sort_key())).alias("latest_good"),
    )
    latest_existing = existing_rows.groupBy(
        "portal_id", day_of("loaded_at").alias("day")
    ).agg(F.max("loaded_at").alias("stored_at"))
    return daily_loads.join(latest_existing, ["portal_id", "day"], "left").where(
        _is_not_stale("latest")
    )


def _is_not_stale(load_col: str) -> Column:
    stored_at = F.col("stored_at")
    return stored_at.isNull() | (stored_at <= F.col(load_col)["captured_at"])
