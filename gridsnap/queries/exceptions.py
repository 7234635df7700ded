"""Exception reports that list failing stores, built from raw readings and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsnap.analytics.stores import find_open_exceptions
from gridsnap.operators import exceptions
from gridsnap.operators.exceptions import FilterValues
from gridsnap.sources.catalog import WorkingCopy, by_text
from gridsnap.sources.inputs import read_table, read_versions


def filter_sync_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str = "MTRAN",
    regions: FilterValues = None,
) -> DataFrame:
    """Return the readings that the sync report lists for one feed."""
    readings = read_table(spark, data_dir, "feed_status")
    return exceptions.filter_sync_exceptions(readings, feed, regions)


def filter_inventory_exceptions(
    spark: SparkSession, data_dir: str, *, regions: FilterValues = None
) -> DataFrame:
    """Return the readings that the inventory report lists."""
    readings = read_table(spark, data_dir, "feed_status")
    return exceptions.filter_inventory_exceptions(readings, regions)


def filter_version_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: FilterValues = None,
    programs: FilterValues = None,
) -> DataFrame:
    """Return the POS and kiosk rows marked as outdated, in a common schema."""
    outdated = exceptions.filter_version_exceptions(
        read_versions(spark, data_dir),
        read_table(spark, data_dir, "stores"),
        regions,
        programs,
    )
    store_columns = ["portal_id", "store_code", "warehouse_code", "region"]
    program_columns = ["program", "version", "build_ts", "status"]
    return outdated.select(
        "report", *store_columns, *program_columns, "seen_at", "loaded_at"
    )


def regional_work_list(
    spark: SparkSession, data_dir: str, *, regions: FilterValues = ("R01", "R02")
) -> DataFrame:
    """Write and return the open exceptions per store in `regions`, partitioned by region."""
    open_exceptions = find_open_exceptions(
        read_table(spark, data_dir, "sync_staging"),
        read_versions(spark, data_dir),
        read_table(spark, data_dir, "stores"),
        regions,
    )
    return WorkingCopy(spark, data_dir).publish(
        "work_list", open_exceptions, by_text("region")
    )
