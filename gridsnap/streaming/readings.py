"""Streaming jobs over raw portal readings: hourly aggregates and each store's current state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsnap.functions.choices import has_status, upper_feed
from gridsnap.functions.times import truncate_to_hour
from gridsnap.operators.joins import lookup
from gridsnap.operators.readings import (
    STORE_FEED_KEY,
    get_current_state,
    drop_settled,
    get_latest_ok_readings,
    filter_valid_readings,
)
from gridsnap.schemas import BOOL, FEED_STATUS, INT, LONG, TEXT, TIME, schema
from gridsnap.session import materialised
from gridsnap.sources.catalog import TableRoot, by_day, by_hour
from gridsnap.sources.partitions import PartitionColumn
from gridsnap.sources.table import Layout, Table
from gridsnap.specs import STATUS_BEHIND
from gridsnap.streaming.landing import StreamJob

# Each store bucket is subpartitioned by the table root's portal buckets.
STORE_BUCKETS = 8

_BY_HOUR = (by_day("hour_start"), by_hour("hour_start"))
_BY_STORE = (
    PartitionColumn(
        "bucket", INT, lambda: F.pmod(F.crc32("store_code"), STORE_BUCKETS)
    ),
)

_HOUR = schema(hour_start=TIME, region=TEXT, feed=TEXT)
_COUNTED = StructType([*_HOUR, *schema(reading_id=LONG, behind=BOOL, lag_minutes=LONG)])
_COUNTS = StructType([*_HOUR, *schema(readings=LONG, nok_readings=LONG, max_lag=LONG)])
_READING = schema(
    portal_id=LONG,
    store_code=TEXT,
    feed=TEXT,
    reading_id=LONG,
    server_ts=TIME,
    lag_minutes=LONG,
    status=TEXT,
)
_STATE = StructType([*_READING, *schema(nok_since=TIME)])
_STATE_LAYOUT = Layout(_STATE, _BY_STORE, ("reading_id", "nok_since"), by_portal=True)


def hourly_lag(tables: TableRoot) -> Table:
    """Return the table of reading counts, NOK counts and maximum lag per hour, region and feed."""
    return tables.table("hourly_lag", Layout(_COUNTS, _BY_HOUR))


def store_state(tables: TableRoot) -> Table:
    """Return the table of current status and failure start time per store and feed."""
    return tables.table("store_state", _STATE_LAYOUT)


def _counted_readings_table(tables: TableRoot) -> Table:
    return tables.table("counted_readings", Layout(_COUNTED, _BY_HOUR, ("reading_id",)))


def _unsettled_readings_table(tables: TableRoot) -> Table:
    layout = Layout(_READING, _BY_STORE, ("reading_id",), by_portal=True)
    return tables.table("unsettled_readings", layout)


def _prepare_hourly_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("server_ts").isNotNull()).select(
        truncate_to_hour("server_ts").alias("hour_start"),
        "region",
        upper_feed(),
        "reading_id",
        has_status(STATUS_BEHIND).alias("behind"),
        "lag_minutes",
    )


def _recount_hours(tables: TableRoot, batch: DataFrame) -> None:
    """Merge deduplicated readings into hourly partitions, then reaggregate the affected hours."""
    readings_table = _counted_readings_table(tables)
    partition_filter = readings_table.around(batch)
    readings_table.merge(batch.distinct(), within=partition_filter)
    hourly_lag(tables).replace_partitions(
        _count_readings(readings_table.read(partition_filter))
    )


def _count_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(_HOUR.names).agg(
        F.count("*").alias("readings"),
        F.count_if("behind").alias("nok_readings"),
        F.max("lag_minutes").alias("max_lag"),
    )


def _prepare_rated_readings(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings).select(_READING.names)


def _update_state(tables: TableRoot, batch: DataFrame) -> None:
    """Retain each store's latest OK reading and all later failures, then recompute its state.

    All of those failures are needed: a late-arriving OK reading may fall between any two of them.
    """
    unsettled_table = _unsettled_readings_table(tables)
    unsettled_table.recover()
    with materialised(batch.distinct()) as batch:
        partition_filter = unsettled_table.around(batch)
        store_keys_df = batch.select(STORE_FEED_KEY).distinct()

        def read_unsettled() -> DataFrame:
            return lookup(
                unsettled_table.read(partition_filter),
                store_keys_df,
                STORE_FEED_KEY,
                "left_semi",
            )

        # A merge appends and overwrites concurrently, so its `keep` rule must not read the target table.
        with materialised(
            get_latest_ok_readings(read_unsettled().unionByName(batch))
        ) as last_ok_df:
            unsettled_table.merge(
                batch, partial(drop_settled, last_ok=last_ok_df), partition_filter
            )
        store_state(tables).refresh(
            get_current_state(read_unsettled()), store_keys_df, partition_filter
        )


HOURLY_LAG = StreamJob(
    FEED_STATUS,
    _recount_hours,
    _prepare_hourly_readings,
    keeps=(_counted_readings_table, hourly_lag),
)
STORE_STATE = StreamJob(
    FEED_STATUS,
    _update_state,
    _prepare_rated_readings,
    keeps=(_unsettled_readings_table, store_state),
)
