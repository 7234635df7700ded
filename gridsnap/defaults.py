"""Default timetables and alert routes used to seed a new table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsnap.schemas import ALERT_ROUTES, TIMETABLE_SLOTS
from gridsnap.specs import ALL_REPORTS


def _build_schedule(
    interval_minutes: int, first_hour: int, last_hour: int, past: int = 0
) -> list[int]:
    return list(
        range(first_hour * 60 + past, last_hour * 60 + past + 1, interval_minutes)
    )


# Scheduled fetch times for each report, in minutes after midnight.
TIMETABLES = {
    "full": {spec.report: _build_schedule(60, 7, 20) for spec in ALL_REPORTS},
    "split": {
        "sync": _build_schedule(60, 7, 15),
        "inventory": _build_schedule(30, 16, 21),
    },
    "sync_only": {"sync": _build_schedule(60, 7, 17)},
    "twice_hourly": {
        "sync": _build_schedule(60, 7, 16) + _build_schedule(60, 7, 16, past=10)
    },
}

# Errors that trigger an alert. Sync errors, which are retried, and missing grids never alert.
ROUTES = [
    ("inventory", "row_rejected", "Inventory row rejected"),
    ("inventory", "failed", "Inventory fetch failed"),
    ("pos", "batch_rejected", "Till version page rejected"),
    ("pos", "failed", "Till version fetch failed"),
    ("kiosk", "batch_rejected", "Kiosk version page rejected"),
    ("kiosk", "failed", "Kiosk version fetch failed"),
    ("kiosk", "alert", "Kiosk report answered with a dialog"),
]


def build_default_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the default DataFrames, keyed by table name."""
    slots = [
        (timetable, report, minute)
        for timetable, reports in TIMETABLES.items()
        for report, minutes in reports.items()
        for minute in minutes
    ]
    return {
        "timetable_slots": spark.createDataFrame(slots, TIMETABLE_SLOTS),
        "alert_routes": spark.createDataFrame(ROUTES, ALERT_ROUTES),
    }
