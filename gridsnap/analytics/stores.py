"""Store-level views that combine several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.analytics.snapshots import SNAPSHOT_KEYS, filter_snapshot_rows
from gridsnap.analytics.versions import is_outdated
from gridsnap.functions.choices import has_status, has_store, is_report
from gridsnap.functions.times import day_of
from gridsnap.operators.exceptions import FilterValues, among, with_region
from gridsnap.operators.joins import lookup
from gridsnap.operators.series import max_of, with_running_aggregates, sum_of
from gridsnap.session import checkpoint, repartition_by_source_size
from gridsnap.specs import KIOSK, POS, STATUS_BEHIND, STATUS_OUTDATED

_STORE_KEYS = ["portal_id", "store_code"]
_LAG_BLOCK_BITS = 12


def find_open_exceptions(
    staging: DataFrame, versions: DataFrame, stores: DataFrame, regions: FilterValues
) -> DataFrame:
    """Return stores in `regions` that have open exceptions, with the affected feeds and programs.

    A version exception is open if it was recorded on its portal's latest audit day.
    """
    dated_versions = versions.withColumn("day", day_of("loaded_at"))
    latest_audits = dated_versions.groupBy("report", "portal_id").agg(
        F.max("day").alias("day")
    )
    outdated_rows = lookup(
        dated_versions.where(has_status(STATUS_OUTDATED)),
        latest_audits,
        latest_audits.columns,
        "left_semi",
    )
    lag_rows = staging.where(has_status(STATUS_BEHIND))
    exceptions = (
        lag_rows.unionByName(outdated_rows, allowMissingColumns=True)
        .groupBy("store_code")
        .agg(
            _collect_sorted_set(F.upper("feed")).alias("feeds"),
            _collect_sorted_set(F.when(is_report([POS]), F.col("program"))).alias(
                "pos_programs"
            ),
            _collect_sorted_set(F.when(is_report([KIOSK]), F.col("program"))).alias(
                "kiosk_programs"
            ),
            F.max("lag_minutes").alias("max_lag"),
        )
    )
    region_stores = stores.where(among("region", regions)).select(
        "store_code", "region", "store_name"
    )
    return region_stores.join(exceptions, "store_code")


def build_daily_scorecard(
    history: DataFrame, versions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build one health record per store and day it was behind or ran an outdated program."""
    snapshot_day = day_of("cut_off").alias("day")
    lag_rows = filter_snapshot_rows(history).where(has_store())
    lag_rows = lag_rows.select(
        *_STORE_KEYS, snapshot_day, "feed", "cut_off", "lag_minutes"
    )
    outdated_rows = versions.where(is_outdated()).select(
        *_STORE_KEYS, day_of("loaded_at").alias("day"), "report", "program"
    )
    exceptions = lag_rows.unionByName(outdated_rows, allowMissingColumns=True)
    scorecards = (
        repartition_by_source_size(exceptions, [*_STORE_KEYS, "day"], exceptions)
        .groupBy(*_STORE_KEYS, "day", "feed", "cut_off", "report", "program")
        .agg(F.max("lag_minutes").alias("max_lag"))
        .groupBy(*_STORE_KEYS, "day")
        .agg(
            F.count("cut_off").alias("listed"),
            F.max("max_lag").alias("max_lag"),
            F.count_if(is_report([POS])).alias("pos_outdated"),
            F.count_if(is_report([KIOSK])).alias("kiosk_outdated"),
        )
    )
    snapshots_by_day = (
        filter_snapshot_rows(history)
        .select(SNAPSHOT_KEYS)
        .distinct()
        .groupBy("portal_id", snapshot_day)
    )
    scorecards = lookup(
        scorecards,
        snapshots_by_day.agg(F.count("*").alias("taken")),
        ["portal_id", "day"],
        "left",
    )
    return with_region(scorecards, stores).select(
        *_STORE_KEYS,
        "day",
        "region",
        "listed",
        (F.col("listed") / F.col("taken")).alias("listed_share"),
        "max_lag",
        "pos_outdated",
        "kiosk_outdated",
    )


def lag_by_link_type(history: DataFrame, kiosk_versions: DataFrame) -> DataFrame:
    """Compute row count, store count and exact median lag per feed and point-in-time link type.

    The median is derived from a lag histogram, so no task has to hold all of a group's values.
    """
    group_keys = ["link_type", "feed"]
    counts = checkpoint(
        _with_link_type(history, kiosk_versions)
        .groupingSets(
            [[*group_keys, "store_code"], [*group_keys, "lag_minutes"]],
            *group_keys,
            "store_code",
            "lag_minutes",
        )
        .agg(F.sum("copies").alias("copies"))
    )
    group_sizes = (
        counts.dropna(subset="store_code")
        .groupBy(group_keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("stores"))
    )
    histogram = with_running_aggregates(
        counts.dropna(subset="lag_minutes"),
        group_keys,
        ["lag_minutes"],
        F.shiftright("lag_minutes", _LAG_BLOCK_BITS),
        before={"below": sum_of("copies")},
        after={"above": sum_of("copies")},
    )
    median_bins = histogram.where(
        F.abs(F.col("above") - F.col("below")) <= F.col("copies")
    )
    medians = median_bins.groupBy(group_keys).agg(
        F.avg("lag_minutes").alias("median_lag")
    )
    return group_sizes.join(medians, group_keys, "left")


def _with_link_type(history: DataFrame, kiosk_versions: DataFrame) -> DataFrame:
    """Add `link_type` with an as-of join, implemented as a union followed by a forward fill."""
    lag_counts = (
        filter_snapshot_rows(history)
        .where(has_store())
        .groupBy(*_STORE_KEYS, F.col("cut_off").alias("moment"), "feed", "lag_minutes")
        .agg(F.count("*").alias("copies"))
    )
    link_types = (
        kiosk_versions.where(has_store() & (F.col("link_type") != ""))
        .groupBy(*_STORE_KEYS, F.col("loaded_at").alias("moment"))
        .agg(F.max(F.upper("link_type")).alias("line"))
    )
    link_type_event = F.when(F.col("line").isNotNull(), F.struct("moment", "line"))
    # Link type rows have a null feed, so they sort before lag rows with the same timestamp.
    timeline = with_running_aggregates(
        lag_counts.unionByName(link_types, allowMissingColumns=True),
        _STORE_KEYS,
        ["moment", "feed"],
        day_of("moment"),
        before={"reported": max_of(link_type_event)},
    )
    link_type = F.coalesce("reported.line", F.lit("UNKNOWN"))
    return timeline.dropna(subset="copies").withColumn("link_type", link_type)


def _collect_sorted_set(column: Column) -> Column:
    return F.sort_array(F.collect_set(column))
