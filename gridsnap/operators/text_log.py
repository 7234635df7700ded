"""Parse the collectors' text logs into structured entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.cells import ISO_TIME
from gridsnap.functions.messages import classify_message
from gridsnap.operators.series import max_of, with_running_aggregates

_ENTRY_START = rf"\A({ISO_TIME}(?:\.\d{{6}})?): "
_BLOCK_BITS = 12


def assign_lines_to_entries(lines: DataFrame) -> DataFrame:
    """Add `entry_no`, the line number where each line's entry starts; null before the first entry.

    A line starts an entry if it begins with a valid timestamp, which is added as `logged_at`.
    """
    logged_at = F.regexp_extract("line", _ENTRY_START, 1).try_cast("timestamp_ntz")
    start_line_no = F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    assigned_lines = with_running_aggregates(
        lines.withColumn("logged_at", logged_at),
        ["portal_id"],
        ["line_no"],
        F.shiftright("line_no", _BLOCK_BITS),
        before={"last_start": max_of(start_line_no)},
    )
    return assigned_lines.withColumn(
        "entry_no", F.coalesce(start_line_no, "last_start")
    ).drop("last_start")


def merge_entry_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return one row per entry, with its timestamp, kind and lines concatenated into a message."""
    line = F.col("line")
    text = F.when(F.col("logged_at").isNull(), line).otherwise(
        F.regexp_replace(line, _ENTRY_START, "")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", text.alias("text"))))
    entries = (
        assigned_lines.dropna(subset="entry_no")
        .groupBy("portal_id", "entry_no")
        .agg(
            F.max("logged_at").alias("logged_at"),
            F.array_join(sorted_lines["text"], "\n").alias("message"),
            F.count("*").alias("line_count"),
        )
    )
    return entries.select(
        "portal_id",
        F.col("entry_no").alias("line_no"),
        "logged_at",
        classify_message(F.col("message")).alias("kind"),
        "message",
        "line_count",
    )


def filter_orphan_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return the lines that belong to no entry because their log starts mid-entry."""
    return assigned_lines.where(F.col("entry_no").isNull()).select(
        "portal_id", "line_no", "line"
    )
