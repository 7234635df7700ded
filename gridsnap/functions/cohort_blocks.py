"""Blockwise comparison of cohorts of stores that stopped at the same timestamp.

The module is pickled by value, so the package does not have to be installed on executors.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from gridsnap.functions.forests import build_star_edges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_INSTANTS = 2048


def compare_cohorts(cohorts: pa.Table) -> pa.Table:
    """Return each `cohort`'s count of new `links` per member and a `root` store it connects to.

    The input holds the cohorts of two blocks, or of one block compared with itself. Two cohorts
    form a new link if they share exactly one `higher` timestamp.
    """
    blocks = cohorts["block"].to_numpy()
    sizes = cohorts["size"].to_numpy()
    is_candidate = cohorts["facing"].to_numpy()[:, None] == blocks
    adjacency = is_candidate & (
        _count_pairwise_overlaps(cohorts["higher"].combine_chunks()) == 1
    )
    links = adjacency @ sizes - adjacency.diagonal()
    roots = np.arange(len(cohorts))
    leaves, leaf_roots = build_star_edges(*np.triu(adjacency, 1).nonzero())
    roots[leaves] = leaf_roots
    columns = {
        "cohort": cohorts["cohort"],
        "links": links,
        "root": cohorts["leader"].take(roots),
    }
    return pa.table(columns).filter(links > 0)


def _count_pairwise_overlaps(lists: pa.Array) -> np.ndarray:
    """Return a matrix of the intersection sizes of all pairs of lists."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    value_ids = lists.flatten().dictionary_encode().indices.to_numpy()
    overlaps = np.zeros((len(lists), len(lists)), np.float32)
    batch_ids, column_indices = np.divmod(value_ids, _BATCH_INSTANTS)
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        incidence = np.zeros(
            (len(lists), column_indices[in_batch].max() + 1), np.float32
        )
        incidence[row_indices[in_batch], column_indices[in_batch]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
