"""Read and write text log files partitioned by portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsnap.operators.series import count_of_rows, with_running_aggregates
from gridsnap.session import listing_in_few_tasks

_PORTAL_FOLDER_PATTERN = r"/portal_id=(-?\d+)/[^/]+\z"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read logs from the `portal_id=<number>` directories under `path`, numbering lines per portal.

    Each portal's files are ordered by name. Large files are read and numbered per input split
    rather than in a single task. The `sequence` column only orders lines within a split, so line
    numbers stay the same if a split is recomputed.
    """
    portal_id = F.regexp_extract("_metadata.file_path", _PORTAL_FOLDER_PATTERN, 1)
    with listing_in_few_tasks(spark):
        text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.where(portal_id != "").select(
        portal_id.cast("bigint").alias("portal_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line"),
    )
    aggregates = {"earlier": count_of_rows()}
    numbered_df = with_running_aggregates(
        lines_df, ["portal_id"], ["sequence"], F.struct("file", "split"), aggregates
    )
    return numbered_df.select(
        "portal_id", (F.col("earlier") + 1).alias("line_no"), "line"
    )


def write_log_files(error_log_df: DataFrame, path: str) -> None:
    """Write log lines in chronological order to a new directory, partitioned by `portal_id`.

    The sort uses range partitioning, so a high-volume portal's log is split across several files
    whose names preserve the order.
    """
    sorted_df = error_log_df.orderBy("portal_id", "logged_at", "capture_id", "row_no")
    sorted_df.select("portal_id", "log_line").write.partitionBy("portal_id").text(path)
