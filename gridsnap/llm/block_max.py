"""Exact nearest neighbour search over sparse vectors, using a block-max inverted index.

Each term's posting list is split into blocks of consecutive rows, and the index stores each block's
maximum weight (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
This gives an upper bound on a query's score within a block. A query reads the block with the
highest bound first, and then skips any block whose bound is below its current kth score.

Postings for the most common terms are stored densely, so that a batch of queries can score them
with one matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridsnap.llm.arrays import (
    bounded_slices,
    concat_ranges,
    merge_top_k,
    lengths_to_offsets,
)

# Limits the total number of terms in a query batch; each query also adds a fixed overhead.
_BATCH_TERMS = 1 << 17
_TERMS_PER_QUERY = 128


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `size` rows in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each row."""
        return np.diff(np.searchsorted(self.rows, np.arange(self.size + 1)))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return a matrix of the given rows, renumbered from zero."""
        lengths = self.lengths
        entries = concat_ranges(lengths_to_offsets(lengths)[rows], lengths[rows])
        renumbered = np.repeat(np.arange(len(rows)), lengths[rows])
        return SparseRows(
            len(rows), renumbered, self.terms[entries], self.values[entries]
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return a matrix with only the entries selected by `mask`."""
        return SparseRows(
            self.size, self.rows[mask], self.terms[mask], self.values[mask]
        )


@dataclass(frozen=True)
class Neighbours:
    """The top-k `similarities` and `rows` for each query. Unused slots have similarity 0."""

    similarities: np.ndarray
    rows: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """An index over vectors of positive weights. Pruning works best when similar rows are adjacent.

    Dot products must be exact in double precision, as they are for binary fixed-point weights.
    This ensures that rounding can neither underestimate a bound nor break a tie.
    """

    def __init__(
        self,
        vectors: SparseRows,
        n_terms: int,
        block_size: int = 256,
        common_terms: int = 512,
    ) -> None:
        self._block_size = block_size
        self.n_blocks = vectors.size // block_size + 1
        top_terms = np.argsort(-np.bincount(vectors.terms, minlength=n_terms))[
            :common_terms
        ]
        self._common = np.full(n_terms, -1, np.int32)
        self._common[top_terms] = np.arange(len(top_terms))
        dense, sparse = self._split(vectors, self.n_blocks * block_size, len(top_terms))
        self._filled = dense.reshape(self.n_blocks, block_size, len(top_terms))
        self._filled_maxima = self._filled.max(axis=1)

        # A cell holds the postings for one (term, block) pair.
        cells = (
            sparse.terms.astype(np.int64) * self.n_blocks + sparse.rows // block_size
        )
        order = np.argsort(cells, kind="stable")
        self._members = (sparse.rows[order] % block_size).astype(
            np.min_scalar_type(block_size)
        )
        self._weights = sparse.values[order]
        cells, sizes = np.unique(cells, return_counts=True)
        self._cells = lengths_to_offsets(
            np.bincount(cells // self.n_blocks, minlength=n_terms)
        )
        self._blocks = (cells % self.n_blocks).astype(np.min_scalar_type(self.n_blocks))
        self._postings = lengths_to_offsets(sizes)
        self._maxima = np.maximum.reduceat(self._weights, self._postings[:-1])

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's top-k positive dot products, breaking ties by lowest row index."""
        similarities = np.zeros((queries.size, k))
        rows = np.full((queries.size, k), -1)
        query_ids = np.arange(queries.size)
        blocks_read = 0
        for batch in bounded_slices(queries.lengths + _TERMS_PER_QUERY, _BATCH_TERMS):
            blocks_read += self._search(
                queries.take(query_ids[batch]), similarities[batch], rows[batch]
            )
        return Neighbours(similarities, rows, blocks_read)

    def _split(
        self, vectors: SparseRows, n_rows: int, n_cols: int
    ) -> tuple[np.ndarray, SparseRows]:
        """Split vectors into a dense matrix of common terms and a sparse matrix of the rest."""
        columns = self._common[vectors.terms]
        dense = np.zeros((n_rows, n_cols))
        is_common = columns >= 0
        dense[vectors.rows[is_common], columns[is_common]] = vectors.values[is_common]
        return dense, vectors.where(~is_common)

    def _search(self, queries: SparseRows, scores: np.ndarray, rows: np.ndarray) -> int:
        """Update the top-k `scores` and `rows` in place, and return the number of blocks read."""
        dense, sparse = self._split(queries, queries.size, self._filled.shape[2])
        cells_by_block = self._cells_by_block(sparse)
        bounds = dense @ self._filled_maxima.T
        for block, cells in enumerate(cells_by_block):
            term_bounds = cells.values * self._maxima[cells.terms]
            bounds[:, block] += np.bincount(cells.rows, term_bounds, queries.size)

        best_blocks = bounds.argmax(axis=1)
        blocks_read = 0
        for is_first_pass in (True, False):
            for block in np.argsort(-bounds.sum(axis=0)):
                is_competitive = (bounds[:, block] > 0) & (
                    bounds[:, block] >= scores[:, -1]
                )
                active = np.flatnonzero(
                    is_competitive & ((best_blocks == block) == is_first_pass)
                )
                block_scores = dense[active] @ self._filled[block].T
                block_scores += self._read_cells(cells_by_block[block].take(active))
                _update_top_k(
                    scores, rows, active, block_scores, block * self._block_size
                )
                blocks_read += len(active)
        return blocks_read

    def _cells_by_block(self, queries: SparseRows) -> list[SparseRows]:
        """Return one query matrix per block, with term ids replaced by that block's cell ids."""
        starts = self._cells[queries.terms]
        sizes = self._cells[queries.terms + 1] - starts
        cells = concat_ranges(starts, sizes)
        entries = np.repeat(np.arange(len(sizes)), sizes)
        blocks = self._blocks[cells]
        split_points = np.cumsum(np.bincount(blocks, minlength=self.n_blocks))[:-1]
        return [
            SparseRows(
                queries.size,
                queries.rows[entries[idx]],
                cells[idx],
                queries.values[entries[idx]],
            )
            for idx in np.split(np.argsort(blocks, kind="stable"), split_points)
        ]

    def _read_cells(self, cells: SparseRows) -> np.ndarray:
        """Compute each query's partial dot products over its cells, for every row in the block."""
        lengths = self._postings[cells.terms + 1] - self._postings[cells.terms]
        postings = concat_ranges(self._postings[cells.terms], lengths)
        flat_indices = (
            np.repeat(cells.rows * self._block_size, lengths) + self._members[postings]
        )
        products = np.repeat(cells.values, lengths) * self._weights[postings]
        sums = np.bincount(flat_indices, products, cells.size * self._block_size)
        return sums.reshape(cells.size, self._block_size)


def _update_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    active: np.ndarray,
    block_scores: np.ndarray,
    first_row: int,
) -> None:
    """Merge a block's scores into the top-k in place, sorting only those that reach the kth."""
    query_idx, row_idx = (
        (block_scores >= scores[active, -1:]) & (block_scores > 0)
    ).nonzero()
    n_candidates = np.bincount(query_idx, minlength=len(active))
    # Bucket queries by candidate count to keep the padding small.
    for lower, upper in ((0, 8), (8, 64), (64, block_scores.shape[1])):
        in_bucket = (lower < n_candidates) & (n_candidates <= upper)
        selected = in_bucket[query_idx]
        slot_mask = np.arange(upper) < n_candidates[in_bucket, None]
        new_scores = np.zeros(slot_mask.shape)
        new_rows = np.full(slot_mask.shape, -1)
        new_scores[slot_mask] = block_scores[query_idx[selected], row_idx[selected]]
        new_rows[slot_mask] = first_row + row_idx[selected]
        batch = active[in_bucket]
        scores[batch], rows[batch] = merge_top_k(
            scores[batch], rows[batch], new_scores, new_rows
        )
