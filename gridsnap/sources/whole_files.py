"""Read large directory trees of small files using distributed file listing.

Spark's built-in readers hold every file's status on the driver, which runs out of memory with
millions of files. Here the listing is a DataFrame that executors build one directory level at a
time. Functions that run on executors are nested, so executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridsnap.files import find_paths
from gridsnap.operators.joins import union_all
from gridsnap.session import checkpoint

_FILES_PER_TASK = 20_000
_FILES_PER_BATCH = 128
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_file": pa.bool_(), "millis": pa.int64()}
)


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path`, `modificationTime` and `content` of each file under a path or glob.

    Empty and hidden files are skipped, and files are opened only if `content` is used. File
    systems that Arrow cannot open fall back to Spark's reader, which lists files on the driver.
    """
    roots = find_paths(spark, pattern)
    if not (roots and (fs_uri := _arrow_origin(roots[0]))):
        files_df = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
        return files_df.select("path", "modificationTime", "content")

    parallelism = spark.sparkContext.defaultParallelism
    level_dfs = []
    dirs_df = spark.createDataFrame([(root,) for root in roots], "path string")
    while not (level_dfs and dirs_df.isEmpty()):
        level_dfs.append(
            checkpoint(_list_entries(dirs_df.repartition(parallelism, "path"), fs_uri))
        )
        dirs_df = level_dfs[-1].where(~F.col("is_file")).select("path")
    files_df = union_all(level_dfs).where("is_file")
    return files_df.repartition(
        max(parallelism, files_df.count() // _FILES_PER_TASK), "path"
    ).select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        _read_content(F.col("path"), fs_uri).alias("content"),
    )


def _arrow_origin(path: str) -> str | None:
    """Return the scheme and host of a qualified path, or None if Arrow cannot find the path."""
    scheme, _, rest = path.partition(":")
    fs_uri = (
        f"{scheme}://{rest.split('/')[2]}" if rest.startswith("//") else f"{scheme}:"
    )
    try:
        fs, base_path = FileSystem.from_uri(f"{fs_uri}/")
        info = fs.get_file_info(base_path.rstrip("/") + path.removeprefix(fs_uri))
    except (pa.ArrowException, OSError, ValueError):
        return None
    return None if info.type == FileType.NotFound else fs_uri


def _list_entries(dirs_df: DataFrame, fs_uri: str) -> DataFrame:
    """List the immediate children of each `path`. A file path yields the file itself."""

    def should_include(entry) -> bool:
        name = entry.base_name
        is_hidden = name[0] == "." or (name[0] == "_" and "=" not in name)
        has_content = entry.type == FileType.Directory or (
            entry.is_file and entry.size > 0
        )
        return has_content and not is_hidden and not name.endswith("._COPYING_")

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(f"{fs_uri}/")
        base_path = base_path.rstrip("/")
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            info = fs.get_file_info(base_path + path.removeprefix(fs_uri))
            candidates = (
                [info] if info.is_file else fs.get_file_info(FileSelector(info.path))
            )
            if entries := list(filter(should_include, candidates)):
                paths = [
                    fs_uri + entry.path.removeprefix(base_path) for entry in entries
                ]
                mtimes_ms = [(entry.mtime_ns or 0) // 10**6 for entry in entries]
                is_file_flags = [entry.is_file for entry in entries]
                yield pa.record_batch(
                    [paths, is_file_flags, mtimes_ms], schema=_ENTRY_SCHEMA
                )

    return dirs_df.mapInArrow(list_directories, from_arrow_schema(_ENTRY_SCHEMA))


def _read_content(path_col: Column, fs_uri: str) -> Column:
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = FileSystem.from_uri(f"{fs_uri}/")

        def read_file(path: str) -> bytes:
            with fs.open_input_file(
                base_path.rstrip("/") + path.removeprefix(fs_uri)
            ) as file:
                return file.read()

        for paths in batches:
            for start in range(0, len(paths), _FILES_PER_BATCH):
                path_chunk = paths.slice(start, _FILES_PER_BATCH).to_pylist()
                yield pa.array(list(map(read_file, path_chunk)), pa.binary())

    return F.arrow_udf(read_files, "binary")(path_col)
