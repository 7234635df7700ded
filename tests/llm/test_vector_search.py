"""Tests for ball trees and exact inner-product search over a sharded index."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsnap.llm.ball_tree import NO_SCORE, BallTree
from gridsnap.llm.vector_search import ShardedIndex, quantise, top_inner_products
from tests.llm import brute_force
from tests.llm.builders import row_multiset, table


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, vector array<bigint>")


def test_tree_prunes_clustered_points_and_score_bound_improves_pruning():
    rng = np.random.default_rng(1)
    points = rng.integers(-500, 500, (20, 6)).repeat(200, axis=0) + rng.integers(
        -9, 9, (4000, 6)
    )
    queries = points[::100]
    tree = BallTree.from_bytes(
        BallTree.grow(np.arange(4000), points, leaf_size=16).to_bytes()
    )
    unbounded = tree.search(queries, 5, np.full(40, NO_SCORE))
    bounded = tree.search(queries, 5, unbounded.scores[:, -1])
    expected = np.argsort(-(queries @ points.T), kind="stable")[:, :5]
    assert (unbounded.ids == expected).all() and (bounded.ids == expected).all()
    assert bounded.compared < unbounded.compared < 40 * 4000 / 2


@pytest.mark.parametrize("shard_rows, block_rows", [(10_000, 10_000), (40, 7)])
def test_search_matches_brute_force_with_ties_and_skew(spark, shard_rows, block_rows):
    points = np.random.default_rng(2).integers(-2, 3, (400, 4)).tolist()
    rows = list(enumerate([[0] * 4, *points, *[[2, 2, 2, 1]] * 200], -20))
    queries = rows[::20]
    result = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 5, True, shard_rows, block_rows
    )
    assert row_multiset(result) == row_multiset(
        brute_force.top_k_dot_products(queries, rows, 5)
    )


def test_search_handles_edge_case_vectors(spark):
    large_value = 2_000_000_001
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, []),
        (5, [1]),
        (6, [-1, 5, 7]),
    ]
    invalid_rows = [(7, None), (8, [1, None]), (None, [9, 9])]
    df = vectors(spark, valid_rows + valid_rows[-1:] + invalid_rows)
    expected = brute_force.top_k_dot_products(
        valid_rows, valid_rows + valid_rows[-1:], 9
    )
    assert row_multiset(top_inner_products(df, df, k=9)) == row_multiset(expected)


def test_large_magnitude_vectors_are_searched_and_only_result_overflow_raises(spark):
    def search(query, k, *candidates):
        df = table(
            spark, enumerate([query, *candidates]), "vec_id long, e array<float>"
        )
        df = df.select("vec_id", quantise("e").alias("vector"))
        return sorted(top_inner_products(df.where("vec_id = 0"), df, k).collect())

    candidate_vectors = [[3.0, 0.0], [2e7, 0.0], [2.0, 1e30], [-1e30, 0.0]]
    expected = [(2, 1_310_720_000_000), (1, 3 * 256**2), (3, 2 * 256**2)]
    assert [row[2:] for row in search([1.0, 0.0], 3, *candidate_vectors)] == expected
    assert search([1e30, 1e30, 1.0], 1, [1e30, -1e30, 1.0])[0].score == 256**2
    for query, k in (([1.0, 0.0], 4), ([0.0, 1.0], 1)):
        with pytest.raises(OverflowError, match="64 bits"):
            search(query, k, *candidate_vectors)


def test_trees_are_built_once_and_queries_prune_distant_shards(spark, monkeypatch):
    rng, probe_counts = np.random.default_rng(3), []
    points = rng.integers(-500, 500, (20, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (2000, 8)
    )
    rows = list(enumerate(rng.permutation(points).tolist()))
    build_count = spark.sparkContext.accumulator(0)
    original_grow = BallTree.grow
    original_visit = ShardedIndex._visit

    def visit_spy(index, queries_df, *args):
        probe_counts.append(queries_df.select(F.explode("cells")).count())
        return original_visit(index, queries_df, *args)

    unbound_grow = original_grow.__func__
    monkeypatch.setattr(ShardedIndex, "_visit", visit_spy)
    monkeypatch.setattr(
        BallTree,
        "grow",
        classmethod(lambda *args: build_count.add(1) or unbound_grow(*args)),
    )
    index = ShardedIndex.build(vectors(spark, rows), shard_rows=80)
    result = index.search(vectors(spark, rows[::25]), block_rows=3)
    assert row_multiset(result) == row_multiset(
        brute_force.top_k_dot_products(rows[::25], rows, 5)
    )
    assert build_count.value == index.trees.count() and len(probe_counts) == 3
    assert sum(probe_counts) < 80 * len(index.shards) / 8


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [([0.5, -0.001, 0.003, None, math.nan, math.inf, -math.inf, 1e30],)]
    (quantised,) = table(spark, rows, "e array<float>").select(quantise("e")).first()
    assert quantised == [
        128,
        -1,
        0,
        None,
        None,
        None,
        None,
        256 * float(np.float32(1e30)),
    ]


@pytest.mark.parametrize("asked, rows", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input_returns_no_rows(spark, asked, rows):
    assert (
        top_inner_products(vectors(spark, asked), vectors(spark, rows)).collect() == []
    )
