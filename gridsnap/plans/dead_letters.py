"""Dead-letter spool for log entries and alerts that could not be written to their target tables.

Jobs report write failures in the log, so a failed write to the log itself needs a fallback. Entries
stay in the spool unchanged until a later run can replay them. Both tables deduplicate by key, so an
entry reaches the log exactly once, however often it is spooled, replayed or regenerated.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.times import day_of
from gridsnap.operators.joins import lookup, union_all
from gridsnap.sources.catalog import SPOOLS, TableRoot
from gridsnap.sources.partitions import PartitionFilter, among

# Errors Spark raises on a failed write. Any other exception is a bug and fails the job.
DELIVERY_ERRORS = (Py4JJavaError, PySparkException)


def deliver(
    tables: TableRoot, name: str, entries: DataFrame, within: PartitionFilter
) -> None:
    """Merge entries into the log or the outbox. If the write fails, spool them and re-raise."""
    try:
        tables[name].merge(entries, within=within)
    except DELIVERY_ERRORS:
        tables[SPOOLS[name]].merge(entries, within=within)
        raise


def replay(tables: TableRoot, name: str) -> None:
    """Move spooled entries into their target table. If the write fails again, they stay spooled."""
    spool = tables[SPOOLS[name]]
    if partitions := spool.filled():
        tables[name].merge(spool.read(), within=among(partitions))
        spool.clear()


def delivery_status(tables: TableRoot) -> DataFrame:
    """Count `delivered` and `waiting` entries per `table_name`, portal, day and kind.

    `waiting_since` is the timestamp of the oldest pending entry. An entry left in both tables by an
    interrupted replay counts as delivered.
    """

    def read_entries(name: str) -> DataFrame:
        delivered = tables[name].read()
        key = tables[name].layout.key
        pending = lookup(
            tables[SPOOLS[name]].read(), delivered.select(*key), key, "left_anti"
        )
        return union_all(
            df.withColumns({"table_name": F.lit(name), "waits": F.lit(is_pending)})
            for df, is_pending in ((delivered, False), (pending, True))
        ).select("table_name", "portal_id", "logged_at", "kind", "waits")

    is_pending = F.col("waits")
    day = day_of("logged_at").alias("day")
    grouped = union_all(map(read_entries, SPOOLS)).groupBy(
        "table_name", "portal_id", day, "kind"
    )
    return grouped.agg(
        F.count_if(~is_pending).alias("delivered"),
        F.count_if(is_pending).alias("waiting"),
        F.min(F.when(is_pending, F.col("logged_at"))).alias("waiting_since"),
    )
