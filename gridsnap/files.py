"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = _load_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has at least one match."""
    return len(_glob(spark, pattern)) > 0


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching a glob, fetched as one string to avoid a JVM round trip per path."""
    if not len(statuses := _glob(spark, pattern)):
        return []
    paths = _load_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    return (
        _load_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def build_glob_alternation(names: Iterable[str]) -> str:
    """Build a `{a,b,...}` glob fragment that matches exactly the given names."""
    return "{" + ",".join(map(literal_path, names)) + "}"


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _load_java_class(spark: SparkSession, class_name: str):
    """Load a class by fully qualified name to avoid a classpath lookup per package segment."""
    return getattr(spark._jvm, class_name)
