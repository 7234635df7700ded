"""Solve the linear assignment problem for small score matrices, with the margin over second best."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCHING_TYPE = pa.struct(
    {"sources": pa.list_(pa.int32()), "total": pa.float64(), "margin": pa.float64()}
)
_SCORES_AT_ONCE = 1 << 18


def match(scores: list[list[float]] | None) -> dict | None:
    """Assign a distinct row to each column, maximizing the `total` score.

    `sources` holds each column's row index, or None if there are too few rows to match it.
    `margin` is the score difference between the best and second-best matchings.
    """
    return match_all(pa.array([scores], pa.list_(pa.list_(pa.float64()))))[0].as_py()


def match_all(matrices: pa.Array) -> pa.Array:
    """Compute `match` for each matrix, solving same-shape matrices in vectorized batches."""
    heights = matrices.value_lengths().fill_null(0).to_numpy()
    non_empty = np.flatnonzero(heights)
    widths = (
        matrices.flatten().value_lengths().to_numpy()[np.cumsum(heights)[non_empty] - 1]
    )
    results = [pa.nulls(1, _MATCHING_TYPE)]
    result_indices = np.zeros(len(matrices), int)
    offset = 1
    for height, width in set(zip(heights[non_empty].tolist(), widths.tolist())):
        same_shape = non_empty[(heights[non_empty] == height) & (widths == width)]
        batch_size = max(1, _SCORES_AT_ONCE // max(height, width) ** 2)
        for batch_indices in np.split(
            same_shape, range(batch_size, len(same_shape), batch_size)
        ):
            scores = matrices.take(batch_indices).flatten().flatten().to_numpy()
            results.append(_match_batch(scores.reshape(-1, height, width)))
            result_indices[batch_indices] = offset + np.arange(len(batch_indices))
            offset += len(batch_indices)
    return pa.concat_arrays(results).take(result_indices)


def _match_batch(scores: np.ndarray) -> pa.Array:
    batch_size, height, width = scores.shape
    size = max(height, width)
    padded = np.zeros((batch_size, size, size))
    columns = np.arange(size)
    padded[:, :height, :width] = scores
    assigned_rows = _solve_assignment(-padded)
    permuted = padded[np.arange(batch_size)[:, None], assigned_rows]
    assigned_scores = np.ascontiguousarray(permuted[:, columns, columns])
    # Other matchings permute rows along cycles, so the margin is the cheapest cycle (Floyd-Warshall).
    losses = assigned_scores[:, None] - permuted
    losses[:, columns, columns] = np.inf
    for via in range(size):
        np.minimum(losses, losses[:, :, via, None] + losses[:, None, via], out=losses)
    sources = assigned_rows[:, :width]
    cycle_costs = losses[:, columns, columns][:, :width]
    margins = np.where(sources < height, cycle_costs, np.inf).min(axis=1)
    flat_sources = pa.array(sources.ravel(), pa.int32(), mask=sources.ravel() >= height)
    source_lists = pa.ListArray.from_arrays(
        np.arange(batch_size + 1) * width, flat_sources
    )
    fields = [source_lists, assigned_scores.sum(axis=1), np.maximum(margins, 0.0)]
    return pa.StructArray.from_arrays(fields, fields=_MATCHING_TYPE)


def _solve_assignment(costs: np.ndarray) -> np.ndarray:
    """Return each column's row in the minimum-cost matching of each matrix (Hungarian algorithm).

    Rows are added one at a time along a shortest augmenting path to an unassigned column. Column
    potentials keep the reduced costs along that path non-negative.
    """
    shape = costs.shape[:2]
    batch_indices = np.arange(len(costs))
    assigned_rows = np.full(shape, -1)
    potentials = np.zeros(shape)
    path_ends = np.zeros(len(costs), int)
    for new_row in range(shape[1]):
        distances = costs[:, new_row] - potentials
        predecessors = np.full(shape, -1)
        is_unvisited = np.ones(shape, bool)
        active = batch_indices
        while len(active):
            path_ends[active] = np.where(
                is_unvisited[active], distances[active], np.inf
            ).argmin(axis=1)
            active = active[assigned_rows[active, path_ends[active]] >= 0]
            column = path_ends[active]
            is_unvisited[active, column] = False
            reduced_costs = (
                costs[active, assigned_rows[active, column]] - potentials[active]
            )
            assigned_cost = np.take_along_axis(reduced_costs, column[:, None], axis=1)
            new_distances = (
                distances[active, column, None] + reduced_costs - assigned_cost
            )
            is_shorter = is_unvisited[active] & (new_distances < distances[active])
            distances[active] = np.where(is_shorter, new_distances, distances[active])
            predecessors[active] = np.where(
                is_shorter, column[:, None], predecessors[active]
            )
        potentials += np.where(
            is_unvisited, 0, distances - distances[batch_indices, path_ends, None]
        )
        while len(
            active := np.flatnonzero(predecessors[batch_indices, path_ends] >= 0)
        ):
            prev_column = predecessors[active, path_ends[active]]
            assigned_rows[active, path_ends[active]] = assigned_rows[
                active, prev_column
            ]
            path_ends[active] = prev_column
        assigned_rows[batch_indices, path_ends] = new_row
    return assigned_rows


@F.arrow_udf(from_arrow_type(_MATCHING_TYPE))
def best_matching(scores: pa.Array) -> pa.Array:
    """Compute `match` for a column of score matrices as an Arrow UDF."""
    return match_all(scores)
