"""Assign captures to timetable slots and generate the expected slots for each portal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import is_report
from gridsnap.functions.times import (
    at_minute,
    day_of,
    explode_date_range,
    in_active_hours,
    minute_of_day,
)
from gridsnap.operators.joins import lookup
from gridsnap.specs import LAG_REPORTS


def build_portal_timetables(portals: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per portal and scheduled report, with up to 1440 `slot_minutes`."""
    slot_minutes = slots.groupBy("timetable", "report").agg(
        F.collect_set("slot_minute").alias("slot_minutes")
    )
    return lookup(portals, slot_minutes, ["timetable"]).drop("timetable")


def assign_slots(captures: DataFrame, timetables: DataFrame) -> DataFrame:
    """Add `slot_ts`, the latest slot at or before the capture on the same day, or null.

    For lag captures, a null `cut_off` defaults to `slot_ts`.
    """
    capture_minute = minute_of_day("captured_at")
    elapsed_slots = F.filter("slot_minutes", lambda slot: slot <= capture_minute)
    default_cut_off = F.when(is_report(LAG_REPORTS), F.col("slot_ts"))
    return (
        lookup(captures, timetables, ["portal_id", "report"], "left")
        .withColumn(
            "slot_ts", at_minute(day_of("captured_at"), F.array_max(elapsed_slots))
        )
        .withColumn("cut_off", F.coalesce("cut_off", default_cut_off))
        .drop("slot_minutes")
    )


def generate_expected_slots(
    timetables: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return every slot for each portal and report from `start_date` through `end_date`."""
    slots = timetables.withColumn("day", explode_date_range(start_date, end_date))
    slots = slots.withColumn("minute", F.explode("slot_minutes"))
    return slots.select(
        "portal_id", "report", at_minute("day", F.col("minute")).alias("slot_ts")
    )


def filter_active_hours(
    captures: DataFrame, start_hour: int = 7, end_hour: int = 17
) -> DataFrame:
    """Return the captures whose run started during working hours."""
    return captures.where(
        in_active_hours(F.coalesce("cut_off", "captured_at"), start_hour, end_hour)
    )
