"""Lag analytics by warehouse and region: rollups, rankings, incidents and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.analytics.snapshots import SNAPSHOT_KEYS, filter_snapshot_rows
from gridsnap.functions.choices import has_store
from gridsnap.functions.times import day_of, truncate_to_hour, seconds_between
from gridsnap.operators.exceptions import with_region
from gridsnap.operators.readings import (
    READING_ORDER,
    STORE_FEED_KEY,
    filter_valid_readings,
)
from gridsnap.operators.series import (
    count_of_rows,
    max_of,
    min_of,
    with_running_aggregates,
    aggregate_islands,
    sum_of,
    with_lead,
)
from gridsnap.session import repartition_by_source_size
from gridsnap.specs import STATUS_BEHIND, STATUS_OK

_WAREHOUSE_STORE_KEYS = ["warehouse_code", "store_code"]


def filter_stores_with_warehouse(history: DataFrame) -> DataFrame:
    """Return rows that have both a store code and a warehouse code."""
    return history.where(has_store() & (F.col("warehouse_code") != ""))


def lag_rollup(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up lagging stores by day and feed at the `warehouse`, `region` and `total` levels.

    Pre-aggregating to one row per store in each group avoids a distinct count of stores.
    """
    snapshot_df = (
        filter_snapshot_rows(history)
        .where(has_store())
        .withColumn("day", day_of("cut_off"))
    )
    enriched_df = with_region(snapshot_df, stores).fillna({"region": "UNKNOWN"})
    keys = ["day", "feed", "region", "warehouse_code"]
    sum_cols = ["row_count", "lags", "lag_sum"]
    per_store_df = (
        repartition_by_source_size(enriched_df, ["day", "feed", "store_code"], history)
        .groupBy(*keys, "store_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count("lag_minutes").alias("lags"),
            F.sum(F.col("lag_minutes").cast("decimal(28,0)")).alias("lag_sum"),
            F.max("lag_minutes").alias("max_lag"),
        )
    )
    depth = F.col("depth")
    region = F.col("region")
    warehouse = F.col("warehouse_code")
    rollup_cols = {
        "region": F.when(depth > 0, region),
        "warehouse_code": F.when(depth > 1, warehouse),
    }
    aggregates = [
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("max_lag").alias("max_lag"),
    ]
    level = F.when(region.isNull(), "total").when(warehouse.isNull(), "region")
    level = level.otherwise("warehouse").alias("level")
    avg_lag = F.try_divide(F.col("lag_sum").cast("double"), "lags").alias("avg_lag")
    return (
        per_store_df.withColumn("depth", F.explode(F.lit([0, 1, 2])))
        .withColumns(rollup_cols)
        .groupBy(*keys, "depth", "store_code")
        .agg(*aggregates)
        .groupBy(*keys, "depth")
        .agg(*aggregates, F.count("*").alias("stores"))
        .select(*keys[:2], level, *keys[2:], "row_count", "stores", avg_lag, "max_lag")
    )


def worst_stores(history: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` stores per warehouse, ranked by the number of snapshots they appear in.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most `top` rows
    per warehouse, regardless of warehouse size.
    """
    snapshot_df = filter_snapshot_rows(
        filter_stores_with_warehouse(history)
    ).withColumn("day", day_of("cut_off"))
    per_store_df = (
        repartition_by_source_size(
            snapshot_df, [*_WAREHOUSE_STORE_KEYS, "day"], history
        )
        .groupBy(*_WAREHOUSE_STORE_KEYS, "day")
        .agg(
            F.count_distinct(*SNAPSHOT_KEYS).alias("snapshots"),
            F.max("lag_minutes").alias("max_lag"),
        )
        .groupBy(_WAREHOUSE_STORE_KEYS)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.count("*").alias("days"),
            F.max("max_lag").alias("max_lag"),
        )
    )
    rank_window = Window.partitionBy("warehouse_code").orderBy(
        F.desc("snapshots"), "store_code"
    )
    return (
        per_store_df.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
        .select(
            "warehouse_code", "position", "store_code", "snapshots", "days", "max_lag"
        )
    )


def warehouse_incidents(history: DataFrame, min_stores: int = 5) -> DataFrame:
    """Find periods when at least `min_stores` stores of a warehouse were lagging concurrently.

    Uses a sweep line: a running sum of +1 at the start of each lag interval and -1 at its end.
    """
    deltas_df = (
        _merge_lag_intervals(history)
        .selectExpr(
            "warehouse_code", "stack(2, started_at, 1, ended_at, -1) AS (moment, step)"
        )
        .groupBy("warehouse_code", "moment")
        .agg(F.sum("step").alias("step"))
    )
    running_counts_df = with_running_aggregates(
        deltas_df,
        ["warehouse_code"],
        ["moment"],
        truncate_to_hour("moment"),
        before={"position": count_of_rows(), "earlier": sum_of("step")},
        after={"until": min_of("moment")},
    ).withColumn("stores", F.col("earlier") + F.col("step"))
    aggregates = {
        "started_at": min_of("moment"),
        "ended_at": max_of("until"),
        "peak_stores": max_of("stores"),
    }
    incident_df = running_counts_df.where(F.col("stores") >= min_stores)
    return aggregate_islands(incident_df, ["warehouse_code"], "position", aggregates)


def time_weighted_availability(readings: DataFrame) -> DataFrame:
    """Compute the fraction of time stores were OK, carrying each status to the next reading."""
    valid_df = filter_valid_readings(readings).select(
        *STORE_FEED_KEY, *READING_ORDER, "warehouse_code", "status"
    )
    intervals_df = with_lead(
        valid_df.distinct(),
        STORE_FEED_KEY,
        READING_ORDER,
        truncate_to_hour("server_ts"),
        "server_ts",
        "until",
    )
    duration = seconds_between("server_ts", "until")
    ok_seconds, nok_seconds = (
        F.zeroifnull(F.sum(F.when(F.col("status") == status, duration))).cast("double")
        for status in (STATUS_OK, STATUS_BEHIND)
    )
    return intervals_df.groupBy("warehouse_code", "feed").agg(
        F.count("*").alias("readings"),
        ok_seconds.alias("ok_seconds"),
        nok_seconds.alias("nok_seconds"),
        F.try_divide(ok_seconds, ok_seconds + nok_seconds).alias("availability"),
    )


def _merge_lag_intervals(history: DataFrame) -> DataFrame:
    """Return non-overlapping lag intervals for each store to avoid double counting."""
    intervals_df = (
        filter_stores_with_warehouse(history)
        .where(F.col("trx_ts") < F.col("server_ts"))
        .groupBy(*_WAREHOUSE_STORE_KEYS, "trx_ts")
        .agg(F.max("server_ts").alias("ended_at"))
    )
    intervals_df = with_running_aggregates(
        intervals_df,
        _WAREHOUSE_STORE_KEYS,
        ["trx_ts"],
        day_of("trx_ts"),
        before={"covered": max_of("ended_at")},
    )
    trimmed_df = intervals_df.withColumn("started_at", F.greatest("trx_ts", "covered"))
    return trimmed_df.where(F.col("started_at") < F.col("ended_at"))
