"""Data quality checks for tables that were loaded without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.analytics.snapshots import (
    SERIES_KEYS,
    filter_snapshot_rows,
    get_latest_snapshots,
)
from gridsnap.analytics.warehouses import filter_stores_with_warehouse
from gridsnap.functions.choices import has_store
from gridsnap.functions.times import day_of, seconds_between
from gridsnap.operators.joins import lookup
from gridsnap.session import repartition_by_source_size

_VALUE_COLUMNS = ["store_code", "warehouse_code", "trx_ts", "server_ts", "lag_minutes"]


def reconcile_staging(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each feed's staged rows with its latest snapshot, including duplicate counts."""
    staged_rows = staging.withColumns({"feed": F.upper("feed"), "staged": F.lit(True)})
    snapshot_rows = get_latest_snapshots(filter_snapshot_rows(history)).withColumn(
        "staged", F.lit(False)
    )
    row_counts = (
        staged_rows.unionByName(snapshot_rows, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, *_VALUE_COLUMNS)
        .agg(
            F.max("cut_off").alias("cut_off"),
            F.count_if("staged").alias("in_staging"),
            F.count_if(~F.col("staged")).alias("in_snapshot"),
        )
    )
    count_diff = F.col("in_staging") - F.col("in_snapshot")
    return row_counts.groupBy(SERIES_KEYS).agg(
        F.max("cut_off").alias("cut_off"),
        F.sum("in_staging").alias("staged_rows"),
        F.sum("in_snapshot").alias("snapshot_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("only_staged"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_snapshot"),
        F.every(count_diff == 0).alias("in_step"),
    )


def audit_history(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the rows failing each quality check per portal and day. A row can fail several."""
    lag = F.col("lag_minutes")
    row_count = F.col("count")
    lag_error_seconds = (
        seconds_between("trx_ts", "server_ts") - lag.cast("decimal(19,0)") * 60
    )
    has_blank_code = ~has_store() | (F.col("warehouse_code") == "")
    has_null_value = (
        F.col("trx_ts").isNull() | F.col("server_ts").isNull() | lag.isNull()
    )
    metrics = {
        "row_count": row_count,
        "repeats": row_count - 1,
        "incomplete": F.when(has_blank_code | has_null_value, row_count),
        "negative_lag": F.when(lag < 0, row_count),
        "lag_mismatch": F.when(F.abs(lag_error_seconds) > 60, row_count),
        "unknown_store": F.when(has_store() & F.col("known").isNull(), row_count),
    }
    known_stores = stores.select("store_code", F.lit(True).alias("known"))
    distinct_rows = (
        repartition_by_source_size(history, history.columns, history)
        .groupBy(history.columns)
        .count()
    )
    return (
        lookup(distinct_rows, known_stores, ["store_code"], "left")
        .groupBy("portal_id", day_of("cut_off").alias("day"))
        .agg(
            *[
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )


def detect_store_directory_drift(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Return stores whose latest history record does not match the store directory.

    `drift` is the first applicable mismatch out of `unlisted`, `portal` and `warehouse`.
    """
    latest_records = (
        filter_snapshot_rows(filter_stores_with_warehouse(history))
        .groupBy("store_code", "portal_id", "warehouse_code")
        .agg(F.max("cut_off").alias("last_seen_at"))
        .groupBy("store_code")
        .agg(
            F.max(F.struct("last_seen_at", "portal_id", "warehouse_code")).alias(
                "latest"
            )
        )
        .select("store_code", "latest.*")
    )
    store_directory = stores.selectExpr(
        "store_code",
        "portal_id AS listed_portal_id",
        "warehouse_code AS listed_warehouse_code",
    )
    drift_type = (
        F.when(F.col("listed_portal_id").isNull(), "unlisted")
        .when(F.col("listed_portal_id") != F.col("portal_id"), "portal")
        .when(
            ~F.col("listed_warehouse_code").eqNullSafe(F.col("warehouse_code")),
            "warehouse",
        )
    )
    joined = latest_records.join(store_directory, "store_code", "left").withColumn(
        "drift", drift_type
    )
    return joined.dropna(subset="drift")
