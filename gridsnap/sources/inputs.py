"""Read input tables by name from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsnap.operators.exceptions import union_version_reports
from gridsnap.operators.timetable import build_portal_timetables
from gridsnap.schemas import INPUTS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under a data directory or table root."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    `days` is an inclusive date range used for partition pruning. It has no effect on tables that
    are not partitioned by day.
    """
    schema = INPUTS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if days and "day" in df.columns:
        df = df.where(F.col("day").between(*(day.isoformat() for day in days)))
    return df.select(schema.names)


def read_timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portal's report schedule from the `portals` and `timetable_slots` tables."""
    return build_portal_timetables(
        read_table(spark, data_dir, "portals"),
        read_table(spark, data_dir, "timetable_slots"),
    )


def read_versions(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read the POS and kiosk version tables and union them into a common schema."""
    table_names = ("pos_versions", "kiosk_versions")
    return union_version_reports(
        *(read_table(spark, data_dir, name, days) for name in table_names)
    )
