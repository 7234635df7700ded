"""Test the lifecycle of scratch directories."""

from __future__ import annotations

import pytest

from gridsnap.files import path_exists
from gridsnap.session import scratch_scope, stored


def write_sample_file(spark) -> str:
    return stored(spark.range(1, numPartitions=1), "numbers").inputFiles()[0]


def test_scratch_scope_removes_only_its_own_directories(spark):
    existing_file = write_sample_file(spark)
    with scratch_scope(spark):
        outer_file = write_sample_file(spark)
        with scratch_scope(spark):
            inner_file = write_sample_file(spark)
        later_file = write_sample_file(spark)
        assert [
            path_exists(spark, file) for file in (outer_file, inner_file, later_file)
        ] == [True, False, True]
    assert [
        path_exists(spark, file) for file in (existing_file, outer_file, later_file)
    ] == [True, False, False]


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError), scratch_scope(spark):
        file = write_sample_file(spark)
        raise RuntimeError("stopped")
    assert not path_exists(spark, file)
