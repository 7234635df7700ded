"""Derive each store's current state from the portals' raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_status, has_store
from gridsnap.operators.joins import lookup
from gridsnap.specs import STATUS_BEHIND, STATUS_OK

STORE_FEED_KEY = ["portal_id", "store_code", "feed"]
READING_ORDER = ["server_ts", "reading_id"]


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a store, timestamp and OK or behind status; uppercase feed and status."""
    is_valid = (
        has_store()
        & F.col("server_ts").isNotNull()
        & has_status(STATUS_OK, STATUS_BEHIND)
    )
    return readings.where(is_valid).withColumns(
        {name: F.upper(name) for name in ("feed", "status")}
    )


def get_latest_ok_readings(rated: DataFrame) -> DataFrame:
    """Return the timestamp and id of the latest OK reading per store and feed, as struct `ok`."""
    grouped_ok = rated.where(has_status(STATUS_OK)).groupBy(STORE_FEED_KEY)
    return grouped_ok.agg(F.max(F.struct(*READING_ORDER)).alias("ok"))


def drop_settled(rated: DataFrame, last_ok: DataFrame) -> DataFrame:
    """Drop readings that precede the latest OK reading for their store and feed.

    They can no longer affect the current state, even with late-arriving data.
    """
    sort_key = F.struct(*READING_ORDER)
    return lookup(
        rated, last_ok, STORE_FEED_KEY, "left_anti", where=sort_key < F.col("ok")
    )


def get_current_state(unsettled_readings: DataFrame) -> DataFrame:
    """Return the latest reading per store and feed, and `nok_since`, the current failure's start."""
    latest = F.max(F.struct(*READING_ORDER, "lag_minutes", "status"))
    nok_since = F.min(F.when(has_status(STATUS_BEHIND), F.col("server_ts")))
    state = unsettled_readings.groupBy(STORE_FEED_KEY).agg(
        latest.alias("last"), nok_since.alias("nok_since")
    )
    latest_columns = [
        f"last.{name}" for name in ("reading_id", "server_ts", "lag_minutes", "status")
    ]
    return state.select(*STORE_FEED_KEY, *latest_columns, "nok_since")
