"""Partition columns and filters for pruning a table's partitions before listing its files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DataType

from gridsnap.files import build_glob_alternation, find_paths
from gridsnap.schemas import DATE, INT, TEXT

PartitionValues = Mapping[str, object]

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_VALUE_PARSERS = {DATE: date.fromisoformat, INT: int, TEXT: unquote}


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column and the expression that derives it from a row.

    Partitions are listed on the driver, so cardinality must be bounded: use calendar values or a
    fixed set.
    """

    name: str
    type: DataType
    value: Callable[[], Column]


@dataclass(frozen=True)
class PartitionFilter:
    """A filter that selects partitions by their partition values.

    `allows` receives the values of the directory levels visited so far and returns whether any
    partition below them can match. A condition on a partition column that the table lacks excludes
    nothing. If the filter was built from an explicit list of partitions, `listed` holds that list.
    """

    allows: Callable[[PartitionValues], bool] = lambda values: True
    listed: Sequence[PartitionValues] | None = None

    def __and__(self, other: PartitionFilter) -> PartitionFilter:
        return PartitionFilter(
            lambda values: self.allows(values) and other.allows(values)
        )

    def __or__(self, other: PartitionFilter) -> PartitionFilter:
        return PartitionFilter(
            lambda values: self.allows(values) or other.allows(values)
        )

    def count(self, column_names: Sequence[str]) -> int | None:
        """Count these columns' distinct value combinations in `listed`, or return None if unset."""
        if self.listed is None:
            return None
        return len({tuple(map(values.get, column_names)) for values in self.listed})

    def find(
        self, spark: SparkSession, path: str, columns: Sequence[PartitionColumn]
    ) -> dict[str, PartitionValues]:
        """Map each data file in the matching partitions under `path` to its partition values.

        Runs one glob per partition level, restricted to the directories that matched above it.
        """
        pattern = path
        for depth, column in enumerate(columns, 1):
            dir_paths = find_paths(spark, f"{pattern}/{column.name}=*")
            split_paths = (dir_path.split("/")[-depth:] for dir_path in dir_paths)
            matching_dirs = {
                parts[-1]
                for parts in split_paths
                if self.allows(_parse_partition_values(columns, parts))
            }
            if not matching_dirs:
                return {}
            pattern += f"/{build_glob_alternation(sorted(matching_dirs))}"
        files = find_paths(spark, f"{pattern}/[^._]*")
        values_by_file = {
            file: _parse_partition_values(columns, file.split("/")[-1 - len(columns) :])
            for file in files
        }
        return {
            file: values
            for file, values in values_by_file.items()
            if self.allows(values)
        }


def _parse_partition_values(
    columns: Sequence[PartitionColumn], path_parts: Sequence[str]
) -> PartitionValues:
    raw_values = (part.partition("=")[2] for part in path_parts)
    return {
        column.name: (
            None
            if raw_value == _NULL_FOLDER
            else _VALUE_PARSERS[column.type](raw_value)
        )
        for column, raw_value in zip(columns, raw_values)
    }


def among(partitions: Iterable[PartitionValues]) -> PartitionFilter:
    """Build a filter matching any of `partitions`, which must all specify the same columns."""
    partitions = list(partitions)

    @cache
    def get_allowed_values(names: tuple[str, ...]) -> set[tuple]:
        return {tuple(partition[name] for name in names) for partition in partitions}

    def allows(values: PartitionValues) -> bool:
        names = tuple(name for name in values if partitions and name in partitions[0])
        return tuple(values[name] for name in names) in get_allowed_values(names)

    return PartitionFilter(allows, partitions)


def on_days(days: Iterable[date | None]) -> PartitionFilter:
    """Build a filter for the given days. None matches partitions of rows with a null timestamp."""
    return among({"day": day} for day in days)


def between_days(first: date = date.min, last: date = date.max) -> PartitionFilter:
    """Build a filter for the days from `first` to `last`, inclusive."""

    def allows(values: PartitionValues) -> bool:
        day = values.get("day", first)
        return day is not None and first <= day <= last

    return PartitionFilter(allows)
