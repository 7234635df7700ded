"""Forecast the daily number of stores that will fall behind, per warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.analytics.warehouses import filter_stores_with_warehouse
from gridsnap.functions.times import day_of
from gridsnap.operators.joins import lookup
from gridsnap.session import checkpoint

# Smoothing pseudo-count: a weekday's factor stays near 1 until its failure count exceeds this.
_WEEKDAY_PRIOR = 50


def forecast_failures(history: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Return `forecast` and `actual` counts for `days` days from `start_date`.

    The forecast is fitted on all earlier days, as a per-warehouse baseline times a weekday factor.
    The factor is pooled across warehouses, since one warehouse has too few failures to show weekly
    seasonality. The baseline is a median, so that a single outage does not inflate it.
    """
    daily_counts = checkpoint(_count_daily_failures(history, start_date, days))
    is_training_day = F.col("day") < start_date
    warehouse_window = Window.partitionBy("warehouse_code")
    factor = (F.sum("actual") + _WEEKDAY_PRIOR) / (F.sum("usual") + _WEEKDAY_PRIOR)
    weekday_factors = (
        daily_counts.where(is_training_day)
        .withColumn(
            "usual", F.avg("actual").over(warehouse_window).cast("decimal(24,6)")
        )
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(factor.cast("double").alias("factor"))
    )
    baseline = F.median(
        F.when(is_training_day, F.col("actual") / F.col("factor"))
    ).over(warehouse_window)
    return (
        lookup(
            daily_counts,
            F.broadcast(weekday_factors),
            {"weekday": F.weekday("day")},
            "left",
        )
        .fillna({"factor": 1.0})
        .withColumn("forecast", baseline * F.col("factor"))
        .where(~is_training_day)
        .drop("factor")
    )


def _count_daily_failures(history: DataFrame, start_date: date, days: int) -> DataFrame:
    """Count distinct failing stores per day, zero-filled, for each warehouse seen before `start_date`."""
    end_date = start_date + timedelta(days=days - 1)
    counts = (
        filter_stores_with_warehouse(history)
        .where(day_of("cut_off") <= end_date)
        .groupBy("warehouse_code", day_of("cut_off").alias("day"))
        .agg(F.count_distinct("store_code").alias("stores"))
        .groupBy("warehouse_code")
        .agg(
            F.min("day").alias("known_since"),
            F.map_from_entries(F.collect_list(F.struct("day", "stores"))).alias(
                "by_day"
            ),
        )
    )
    actual = F.zeroifnull(F.try_element_at("by_day", "day"))
    return (
        counts.where(F.col("known_since") < start_date)
        .withColumn("day", F.explode(F.sequence("known_since", F.lit(end_date))))
        .select("warehouse_code", "day", actual.alias("actual"))
    )
