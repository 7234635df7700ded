"""Polling coverage: which outages in the portals' readings were detected or missed by polling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_status, has_store, upper_feed
from gridsnap.functions.times import day_of, days, truncate_to_hour
from gridsnap.operators.joins import lookup
from gridsnap.operators.readings import (
    READING_ORDER,
    STORE_FEED_KEY,
    filter_valid_readings,
)
from gridsnap.operators.records import extract_lag_records
from gridsnap.operators.series import max_of, min_of, with_running_aggregates
from gridsnap.session import checkpoint
from gridsnap.specs import STATUS_BEHIND, STATUS_OK


def find_polled_outages(readings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run of failing readings and count the pages that listed the store during it.

    The outage window runs from the previous OK reading to the next one, falling back to the start
    or end of the day if either is missing. Listings and readings are unioned into one timeline, so
    each listing is matched to its window by the last OK reading before it, avoiding a range join.
    """
    valid_readings = filter_valid_readings(readings).select(
        *STORE_FEED_KEY, *READING_ORDER, "status"
    )
    listings = extract_lag_records(pages).where(has_store() & has_status(STATUS_BEHIND))
    listed_at = F.col("captured_at").alias("server_ts")
    listings = listings.select(
        "portal_id", "store_code", upper_feed(), listed_at, "capture_id"
    )
    events = checkpoint(
        valid_readings.unionByName(listings, allowMissingColumns=True).distinct()
    )

    ok_reading = F.when(has_status(STATUS_OK), F.struct(*READING_ORDER))
    # Readings have a null capture id, so they sort before listings with the same timestamp.
    order_cols = ["server_ts", "capture_id", "reading_id"]
    aggregates = {
        "before": {"last_ok": max_of(ok_reading)},
        "after": {"next_ok": min_of(ok_reading)},
    }
    events = with_running_aggregates(
        events, STORE_FEED_KEY, order_cols, truncate_to_hour("server_ts"), **aggregates
    )
    events = checkpoint(events.where(ok_reading.isNull()))
    outage_keys = [*STORE_FEED_KEY, "last_ok"]

    day_start = day_of("server_ts").cast("timestamp_ntz")
    failing_readings = events.where(has_status(STATUS_BEHIND))
    outages = failing_readings.groupBy(outage_keys).agg(
        F.min_by("reading_id", F.struct(*READING_ORDER)).alias("first_reading_id"),
        F.min("server_ts").alias("first_nok_at"),
        F.count("*").alias("readings"),
        F.min(F.coalesce("last_ok.server_ts", day_start)).alias("window_start"),
        F.max(F.coalesce("next_ok.server_ts", day_start + days(1))).alias("window_end"),
    )
    listing_events = events.dropna(subset="capture_id").select(
        *outage_keys, F.col("server_ts").alias("seen_at")
    )
    in_window = (F.col("seen_at") >= F.col("window_start")) & (
        F.col("seen_at") < F.col("window_end")
    )
    outage_cols = ["first_nok_at", "readings", "window_start", "window_end"]
    return (
        lookup(outages, listing_events, outage_keys, "left", where=in_window)
        .groupBy("first_reading_id", *STORE_FEED_KEY, *outage_cols)
        .agg(
            F.count("seen_at").alias("pages"), F.min("seen_at").alias("first_listed_at")
        )
    )
