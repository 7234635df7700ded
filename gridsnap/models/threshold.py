"""Infer the unpublished lag threshold at which a portal marks a store as behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_status, upper_feed
from gridsnap.operators.series import with_running_aggregates, sum_of
from gridsnap.specs import STATUS_BEHIND, STATUS_OK

_LAG_BLOCK_BITS = 12


def learn_thresholds(readings: DataFrame) -> DataFrame:
    """Return the lowest threshold per feed that minimises errors against the portal's statuses.

    All observed lags are evaluated at once, using cumulative sums over a lag histogram.
    """
    is_valid = F.col("lag_minutes").isNotNull() & has_status(STATUS_OK, STATUS_BEHIND)
    histogram = (
        readings.where(is_valid)
        .select(
            "reading_id",
            upper_feed(),
            "lag_minutes",
            has_status(STATUS_OK).alias("is_ok"),
        )
        .distinct()
        .groupBy("feed", "lag_minutes")
        .agg(
            F.count_if("is_ok").alias("ok"), F.count_if(~F.col("is_ok")).alias("behind")
        )
    )
    candidates = with_running_aggregates(
        histogram,
        ["feed"],
        ["lag_minutes"],
        F.shiftright("lag_minutes", _LAG_BLOCK_BITS),
        before={"misses": sum_of("behind")},
        after={"ok_above": sum_of("ok")},
    ).withColumn("false_alarms", F.col("ok") + F.col("ok_above"))
    error_count = (F.col("false_alarms") + F.col("misses")).alias("errors")
    return (
        candidates.groupBy("feed")
        .agg(
            F.min(F.struct(error_count, "lag_minutes", "false_alarms", "misses")).alias(
                "best"
            ),
            F.sum(F.col("ok") + F.col("behind")).alias("readings"),
        )
        .select(
            "feed",
            F.col("best.lag_minutes").alias("threshold_minutes"),
            "readings",
            "best.false_alarms",
            "best.misses",
        )
    )
