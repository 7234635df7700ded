"""Fault tolerance: results depend only on the inputs and shared storage, not on executor state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from gridsnap.llm import queries
from tests.llm.builders import row_multiset

QUERIES = [
    queries.toxicity_scores,
    queries.secret_spans,
    queries.simhash_groups,
    queries.packed_pieces,
    queries.nearest_vectors,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.shuffled_shards,
    queries.predicted_languages,
    queries.token_alignments,
    queries.importance_ranks,
    queries.quality_verdicts,
]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_unchanged_after_executor_loss(spark, query):
    result = query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    before = row_multiset(result)
    simulate_executor_loss(spark)
    assert before and row_multiset(result) == before
