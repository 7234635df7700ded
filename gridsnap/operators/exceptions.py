"""Exception filters for the four reports, for inputs that the portal has not already filtered.

Filtering uses the status reported by the portal, never the lag or the version. Omitting `regions`
or `programs` disables that filter, so rows with a null value are included too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_status, is_feed
from gridsnap.operators.joins import lookup
from gridsnap.specs import INVENTORY_FEED, KIOSK, POS, STATUS_BEHIND, STATUS_OUTDATED

FilterValues = Sequence[str] | None


def filter_sync_exceptions(
    readings: DataFrame, feed: str, regions: FilterValues = None
) -> DataFrame:
    """Return the readings of `feed` that are marked as behind."""
    return readings.where(
        has_status(STATUS_BEHIND) & is_feed(feed) & among("region", regions)
    )


def filter_inventory_exceptions(
    readings: DataFrame, regions: FilterValues = None
) -> DataFrame:
    """Return the inventory readings that are marked as behind."""
    return filter_sync_exceptions(readings, INVENTORY_FEED, regions)


def union_version_reports(pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    """Union POS and kiosk rows into a common schema, with `report` identifying the source."""
    pos = pos.withColumnsRenamed(
        {"branch_code": "warehouse_code", "reported_ts": "seen_at"}
    )
    kiosk = kiosk.withColumnRenamed("updated_ts", "seen_at")
    common_columns = [
        name for name in pos.columns if name in kiosk.columns and name != "report"
    ]
    return pos.select(F.lit(POS.report).alias("report"), *common_columns).unionByName(
        kiosk.select(F.lit(KIOSK.report).alias("report"), *common_columns)
    )


def filter_version_exceptions(
    versions: DataFrame,
    stores: DataFrame,
    regions: FilterValues = None,
    programs: FilterValues = None,
) -> DataFrame:
    """Return the POS or kiosk rows that are marked as outdated, with their store's region."""
    outdated = versions.where(has_status(STATUS_OUTDATED) & among("program", programs))
    return with_region(outdated, stores).where(among("region", regions))


def with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the `region` of each row's store, or null if the store is not in `stores`."""
    return lookup(df, stores.select("store_code", "region"), ["store_code"], "left")


def among(column: str, values: FilterValues) -> Column:
    """Whether a column's value is in `values`; always true if `values` is None."""
    return F.lit(True) if values is None else F.col(column).isin(list(values))
