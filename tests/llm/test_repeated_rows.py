"""Data skew: heavily duplicated rows, including their ids, must not concentrate in one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridsnap.llm import decontamination, vector_search
from gridsnap.llm.corpus import merge_spans
from gridsnap.llm.simhash import drop_near_duplicates
from gridsnap.llm.suffix_dedup import remove_duplicate_substrings
from tests.builders import physical_plan, settings
from tests.llm import brute_force
from tests.llm.builders import row_multiset, documents, random_text, table

RNG = random.Random(4)
REPEATED_TEXT = random_text(RNG, 80)
UNIQUE_DOCS = [(doc_id, random_text(RNG, 60)) for doc_id in range(10, 20)]
OVERLAPPING_DOC = (20, f"{random_text(RNG, 200)} {REPEATED_TEXT[50:300]}")
ROWS = [
    (1, REPEATED_TEXT),
    (None, REPEATED_TEXT),
    (2, "too short"),
    (None, None),
] * 100 + [OVERLAPPING_DOC, *UNIQUE_DOCS]


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


def test_substring_dedup_distributes_duplicate_rows_across_partitions(spark):
    result = remove_duplicate_substrings(
        documents(spark, ROWS, parts=8), crowded_anchor=50
    )
    rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert row_multiset(row[:-1] for row in rows) == row_multiset(
        brute_force.find_repeated_spans(ROWS, 200)
    )
    assert all(
        len({row.task for row in rows if row.doc_id == doc_id}) > 2 for doc_id in (1, 2)
    )


def test_contamination_spans_are_deduplicated_before_merging(spark, monkeypatch):
    span_counts = []

    def count_and_merge_spans(spans):
        span_counts.append(spans.count())
        return merge_spans(spans)

    monkeypatch.setattr(decontamination, "merge_spans", count_and_merge_spans)
    items = [(7, " ".join(REPEATED_TEXT.split()[:10]))]
    benchmark = table(spark, items, "item_id long, text string")
    actual = decontamination.find_contamination(documents(spark, ROWS), benchmark)
    assert row_multiset(actual) == row_multiset(
        brute_force.contamination(ROWS, items)
    ) and span_counts == [2]


def test_near_dedup_keeps_one_row_per_duplicate_group(spark):
    deduped = drop_near_duplicates(documents(spark, ROWS)).select("doc_id", "text")
    assert row_multiset(deduped) == row_multiset(set(ROWS) - {(None, REPEATED_TEXT)})


def test_near_dedup_skips_aggregation_when_rows_are_distinct(spark):
    deduped = drop_near_duplicates(
        documents(spark, [*UNIQUE_DOCS, (30, UNIQUE_DOCS[0][1])])
    )
    assert row_multiset(row[:2] for row in deduped.collect()) == row_multiset(
        UNIQUE_DOCS
    )
    assert "Aggregate" not in physical_plan(deduped)


def test_duplicate_vectors_are_distributed_across_shards(spark, monkeypatch):
    original_grow_tree = vector_search._grow_tree

    def grow_tree_with_size_check(centroids, shard):
        if len(shard) > 100:
            raise ValueError(f"a shard has {len(shard)} rows")
        return original_grow_tree(centroids, shard)

    monkeypatch.setattr(vector_search, "_grow_tree", grow_tree_with_size_check)
    query_vectors = [
        (vec_id, [RNG.randint(-9, 9) for _ in range(3)]) for vec_id in range(20)
    ]
    vectors = query_vectors + query_vectors[-1:] * 300
    dfs = (
        table(spark, rows, "vec_id long, vector array<long>")
        for rows in (query_vectors, vectors)
    )
    actual = vector_search.top_inner_products(*dfs, shard_rows=50)
    assert row_multiset(actual) == row_multiset(
        brute_force.top_k_dot_products(query_vectors, vectors, 5)
    )
