"""Listing and reading files on executors gives the same results as Spark's binaryFile reader."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from gridsnap.session import is_small
from gridsnap.sources.captures import read_saved_files
from gridsnap.sources.whole_files import read_whole_files


def test_saved_files_are_not_listed_on_the_driver(spark, tmp_path):
    visible_files = ["top.html", "a b/100% 東口/1.html", "_key=1/2.gz"]
    for name in [
        *visible_files,
        ".hidden",
        "_work/3.html",
        "a b/4.html._COPYING_",
        "empty",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.removeprefix("empty").encode())
    for pattern, expected_count in ((str(tmp_path), 3), (f"{tmp_path}/t*.html", 1)):
        actual_df = read_whole_files(spark, pattern)
        expected_df = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
        rows = sorted(actual_df.collect())
        assert len(rows) == expected_count and rows == sorted(
            expected_df.select(actual_df.columns).collect()
        )
    saved_files_df = read_saved_files(spark, pattern)
    assert saved_files_df.inputFiles() == [] and not is_small(saved_files_df)


def test_missing_directory_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_whole_files(spark, str(tmp_path / "missing"))
