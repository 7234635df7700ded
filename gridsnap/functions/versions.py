"""Sort keys for dotted version strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(version: Column) -> Column:
    """Parse a version into an array of integers, or return null if it is not purely numeric.

    Trailing zero components are dropped, so `1.02` and `1.2.0` get the same key. Keys sort in
    version order: `1.10` is greater than `1.9`.
    """
    parts = F.split(F.regexp_replace(version, r"(?:\.0++)++\z", ""), r"\.")
    return F.when(
        version.rlike(r"\A\d{1,9}+(?:\.\d{1,9}+)*+\z"), parts.try_cast("array<int>")
    )
