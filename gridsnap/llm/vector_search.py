"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are assigned to the cell of their nearest centroid, and each cell is split into shards of
bounded size. Each shard's tree is built once and checkpointed to shared storage. Queries probe the
cells in rounds, highest upper bound first, using their current kth score as a pruning threshold.
Cells whose bounding ball cannot reach it are skipped, and the remaining trees prune against it from
the root. A task holds one tree in memory at a time and streams that tree's queries through it.

Only small per-cell summaries, for a bounded number of cells, are collected and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.arrays import concat_ranges, list_array, get_parent_indices
from gridsnap.llm.ball_tree import (
    MAX_SCORE,
    MIN_SCORE,
    NO_SCORE,
    BallTree,
    can_reach_threshold,
    enclosing_radius,
    pad_or_truncate,
)
from gridsnap.session import checkpoint

_MAX_CELLS = 2048
# Rows sampled per cell to fit the centroids, which affect performance but never the result.
_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 4
# Top cells per query. Round one probes the best, round two the rest of these, round three all others.
_BEST_CELLS = 32
_BATCH_ROWS = 1024
_RESULT_COLUMNS = ("query_id", "vec_id", "score")
_RESULT_SCHEMA = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Multiply each component by `scale` and floor it, as a double; non-finite results become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        rounded = F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double"))
        return rounded.when(F.abs(scaled) < np.inf, scaled)

    return F.transform(embedding, quantise_component)


@dataclass(frozen=True)
class CellBounds:
    """The bounding ball of each cell's vectors."""

    centres: np.ndarray
    radii: np.ndarray

    def best(self, vector: Column) -> Column:
        """Return the cells with the highest score upper bounds for a query, in descending order."""

        def find_top_cells(vectors: pa.Array) -> pa.Array:
            top_cells = np.argsort(-self._bounds(vectors))[:, :_BEST_CELLS]
            return list_array(
                np.full(len(top_cells), top_cells.shape[1]), pa.array(top_cells.ravel())
            )

        return _make_batched_udf(find_top_cells, "array<bigint>")(vector)

    def promising(self, vector: Column, threshold: Column) -> Column:
        """Return the cells in which a query can still score at least `threshold`."""

        def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            is_candidate = can_reach_threshold(
                self._bounds(vectors), thresholds.to_numpy()[:, None]
            )
            return list_array(
                is_candidate.sum(axis=1), pa.array(is_candidate.nonzero()[1])
            )

        return _make_batched_udf(find_candidate_cells, "array<bigint>")(
            vector, threshold
        )

    def _bounds(self, vectors: pa.Array) -> np.ndarray:
        queries = _to_matrix(vectors)
        centre_scores = pad_or_truncate(queries, self.centres.shape[1]) @ self.centres.T
        return centre_scores + np.outer(np.linalg.norm(queries, axis=1), self.radii)


@dataclass(frozen=True)
class ShardedIndex:
    """Ball `trees` by `cell` and `shard`, with per-cell bounds (`cells`) and shard counts (`shards`)."""

    trees: DataFrame
    cells: CellBounds
    shards: list[int]

    @classmethod
    def build(cls, vectors: DataFrame, shard_rows: int = 32_768) -> ShardedIndex:
        """Index all valid vectors, in shards of at most roughly `shard_rows` rows."""
        rows = _filter_valid_vectors(vectors)
        centres = _fit_centroids(rows, shard_rows)
        assign_cell = _make_batched_udf(
            lambda batch: pa.array(_find_nearest_centroids(_to_matrix(batch), centres)),
            "long",
        )
        # Salt by row position so that duplicate rows do not skew a single shard.
        salt = F.xxhash64(F.monotonically_increasing_id())
        rows = checkpoint(
            rows.withColumns({"cell": assign_cell("vector"), "lot": salt})
        )
        shard_counts = _count_partitions_per_cell(rows, shard_rows, len(centres))
        sharded_rows = rows.withColumn(
            "shard", F.pmod("lot", _lookup_by_cell(shard_counts))
        ).drop("lot")
        trees = sharded_rows.groupBy("cell", "shard").applyInArrow(
            lambda shard: _grow_tree(centres, shard),
            "cell long, shard long, radius double, tree binary",
        )
        trees = checkpoint(trees)
        radii = dict(trees.groupBy("cell").max("radius").collect())
        cell_bounds = CellBounds(
            centres, np.array([radii.get(cell, 0) for cell in range(len(centres))])
        )
        return cls(trees, cell_bounds, shard_counts)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        exclude_self: bool = True,
        block_rows: int = 1 << 20,
    ) -> DataFrame:
        """Return each query's top `k` matches among the indexed vectors; see `top_inner_products`."""
        if k < 1:
            raise ValueError("k must be positive")
        unique_queries = _filter_valid_vectors(queries).groupBy(
            F.col("vec_id").alias("query_id")
        )
        unique_queries = unique_queries.agg(F.min("vector").alias("vector"))
        unique_queries = checkpoint(
            unique_queries.withColumn("best", self.cells.best(F.col("vector")))
        )
        candidate_cells = self.cells.promising(F.col("vector"), F.col("floor"))
        rounds = [F.array_intersect(candidate_cells, F.slice("best", 1, 1))]
        rounds.append(
            F.array_intersect(candidate_cells, F.slice("best", 2, _BEST_CELLS))
        )
        if len(self.shards) > _BEST_CELLS:
            rounds.append(F.array_except(candidate_cells, "best"))

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        top_k = unique_queries.sparkSession.createDataFrame(
            [], f"{_RESULT_SCHEMA}, rank int"
        ).limit(0)
        for cells in rounds:
            thresholds = top_k.where(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            round_queries = unique_queries.join(thresholds, "query_id", "left")
            round_queries = round_queries.withColumn(
                "floor", F.coalesce("floor", F.lit(NO_SCORE))
            )
            round_queries = checkpoint(
                round_queries.select(
                    "query_id", "vector", "floor", cells.alias("cells")
                )
            )
            matches = self._visit(
                round_queries, block_rows, partial(_search_trees, k, exclude_self)
            )
            ranked = matches.union(top_k.drop("rank")).withColumn(
                "rank", F.row_number().over(rank_window)
            )
            top_k = checkpoint(ranked.where(F.col("rank") <= k))
        for row in top_k.where(F.col("score").isin(MIN_SCORE, MAX_SCORE)).take(1):
            raise OverflowError(
                f"the product of {row.query_id} and {row.vec_id} exceeds 64 bits"
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visit(
        self, queries: DataFrame, block_rows: int, search_fn: Callable
    ) -> DataFrame:
        """Co-partition each query block with a copy of its shard's tree, sorted first, and search it."""
        probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
        n_blocks = _lookup_by_cell(
            _count_partitions_per_cell(probes, block_rows, len(self.shards))
        )
        probes = probes.withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))
        probes = probes.withColumn(
            "shard", _explode_range(_lookup_by_cell(self.shards))
        )
        trees = self.trees.withColumn("block", _explode_range(n_blocks))
        partition_keys = ["cell", "shard", "block"]
        combined = probes.unionByName(trees, allowMissingColumns=True).repartition(
            *partition_keys
        )
        return combined.sortWithinPartitions(*partition_keys, "query_id").mapInArrow(
            search_fn, _RESULT_SCHEMA
        )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer-valued `vector`, which is read as doubles; other
    columns are ignored. Ties go to the smaller id, and with `exclude_self` a query never matches its
    own id. `shard_rows` bounds a task's memory and `block_rows` its queries per shard; neither
    changes the result.

    A row is dropped if its id, its vector or any component is null or not finite. Vectors may be
    of any length, and `OverflowError` is raised only if a score in the result reaches the 64-bit
    limits. Shorter vectors are zero-padded. Duplicate candidate rows are ranked separately; queries
    are deduplicated by id, keeping the lexicographically smallest vector. If either input is empty,
    so is the result.
    """
    return ShardedIndex.build(vectors, shard_rows).search(
        queries, k, exclude_self, block_rows
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    return rows.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < np.inf)
    )


def _fit_centroids(rows: DataFrame, shard_rows: int) -> np.ndarray:
    """Run a few k-means iterations on a sample, using farthest-point initialisation."""
    n_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    target_cells = min(max(2 * n_rows // shard_rows, parallelism), _MAX_CELLS)
    sampled_rows = rows.sample(
        min(target_cells * _SAMPLE_PER_CELL / max(n_rows, 1), 1.0), seed=0
    )
    sample = _to_matrix(sampled_rows.toArrow()["vector"])
    if not len(sample):
        return np.zeros((1, 0))
    centres, distances = [], np.full(len(sample), np.inf)
    while len(centres) < target_cells and distances.max() > 0:
        centres.append(sample[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(sample - centres[-1], axis=1))
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(sample, len(sample) // _BATCH_ROWS + 1)
        cells = np.concatenate(
            [_find_nearest_centroids(batch, np.array(centres)) for batch in batches]
        )
        centres = [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
    return np.array(centres)


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    scores = (
        pad_or_truncate(points, centres.shape[1]) @ centres.T
        - (centres**2).sum(axis=1) / 2
    )
    return scores.argmax(axis=1)


def _count_partitions_per_cell(
    rows: DataFrame, rows_per_partition: int, n_cells: int
) -> list[int]:
    row_counts = dict(rows.groupBy("cell").count().collect())
    return [
        -(-row_counts.get(cell, 0) // rows_per_partition) for cell in range(n_cells)
    ]


def _lookup_by_cell(values: list[int]) -> Column:
    return F.get(
        F.from_json(F.lit(str(values)), "array<bigint>"), F.col("cell").cast("int")
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _make_batched_udf(
    batch_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), _BATCH_ROWS)
        batches = (
            [column.slice(start, _BATCH_ROWS) for column in columns] for start in starts
        )
        return pa.concat_arrays([batch_fn(*batch) for batch in batches])

    return F.arrow_udf(apply_in_batches, result_type)


def _grow_tree(centres: np.ndarray, shard: pa.Table) -> pa.Table:
    points = _to_matrix(shard["vector"])
    n_dims = max(points.shape[1], centres.shape[1])
    (centre,) = pad_or_truncate(centres[shard["cell"][:1].to_numpy()], n_dims)
    radius = enclosing_radius(pad_or_truncate(points, n_dims), centre)
    tree = BallTree.grow(shard["vec_id"].to_numpy(), points)
    shard_key = {name: shard[name][:1] for name in ("cell", "shard")}
    return pa.table({**shard_key, "radius": [radius], "tree": [tree.to_bytes()]})


def _search_trees(
    k: int, exclude_self: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tree with the query rows that follow it in the partition."""
    for batch in batches:
        tree_rows = np.flatnonzero(batch["tree"].is_valid()).tolist()
        for tree_row, stop in zip([-1, *tree_rows], [*tree_rows, len(batch)]):
            if tree_row >= 0:
                tree = BallTree.from_bytes(batch["tree"][tree_row].as_py())
            if block := batch[tree_row + 1 : stop]:
                query_ids = block["query_id"].to_numpy()
                thresholds = block["floor"].to_numpy()
                excluded_ids = query_ids if exclude_self else None
                top_k = tree.search(
                    _to_matrix(block["vector"]), k, thresholds, excluded_ids
                )
                has_score = top_k.scores != NO_SCORE
                columns = [
                    query_ids[has_score.nonzero()[0]],
                    top_k.ids[has_score],
                    top_k.scores[has_score],
                ]
                yield pa.record_batch(columns, list(_RESULT_COLUMNS))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[get_parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
