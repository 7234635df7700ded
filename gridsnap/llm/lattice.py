"""Lattices for marginalising over all segmentations of words into subword pieces.

Under a unigram model, a word's probability is the sum over its segmentations of the product of the
piece probabilities (Kudo, "Subword Regularization", 2018). The forward algorithm computes this sum
in time linear in the number of piece occurrences. This implementation is vectorised across words.

Short words use raw probabilities. These would underflow for long words, which are computed in log
space instead. That is slower but supports any word length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from gridsnap.llm.arrays import byte_view, concat_ranges, get_parent_indices


def read_tiktoken_vocabulary(path: str) -> list[bytes]:
    """Read a byte-level vocabulary in tiktoken format (one base64 piece and its rank per line)."""
    lines = Path(path).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


class PieceTrie:
    """A trie of vocabulary pieces, stored as an edge list small enough to send to every task."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        node_ids = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        prefixes = list(node_ids)[1:]
        self.n_pieces = len(pieces)
        self.parents = np.array(
            [node_ids[prefix[:-1]] for prefix in prefixes], np.int32
        )
        self.labels = np.array([prefix[-1] for prefix in prefixes], np.uint8)
        self.pieces = np.full(len(node_ids), -1, np.int32)
        self.pieces[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))


class PieceFinder:
    """A trie expanded into a dense transition table, so one lookup advances many words at once."""

    def __init__(self, trie: PieceTrie) -> None:
        alphabet = np.unique(trie.labels)
        self._columns = np.full(256, len(alphabet), np.int32)
        self._columns[alphabet] = np.arange(len(alphabet))
        self._pieces = trie.pieces
        self._steps = np.zeros((len(trie.pieces), len(alphabet) + 1), np.int32)
        self._steps[trie.parents, self._columns[trie.labels]] = np.arange(
            1, len(trie.pieces)
        )

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield matches per span as (start, end, word indices, piece ids), ordered by start."""
        data, offsets = byte_view(words)
        columns = self._columns[data]
        lengths = np.diff(offsets)
        for start in range(lengths.max(initial=0)):
            active_words = np.flatnonzero(lengths > start)
            nodes = np.zeros(len(active_words), np.int32)
            end = start
            while len(active_words):
                nodes = self._steps[nodes, columns[offsets[active_words] + end]]
                end += 1
                piece_ids = self._pieces[nodes]
                yield start, end, active_words[piece_ids >= 0], piece_ids[
                    piece_ids >= 0
                ]
                can_extend = (nodes > 0) & (lengths[active_words] > end)
                active_words = active_words[can_extend]
                nodes = nodes[can_extend]

    def everywhere(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, piece ids) per piece length, with offsets into the flat byte buffer."""
        data, offsets = byte_view(words)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            nodes = self._steps[nodes, self._columns[data[starts + length]]]
            length += 1
            piece_ids = self._pieces[nodes]
            yield starts[piece_ids >= 0], starts[piece_ids >= 0] + length, piece_ids[
                piece_ids >= 0
            ]
            can_extend = (nodes > 0) & (starts + length < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """Segmentation lattice for a batch of short words, with one edge per piece occurrence."""

    def __init__(self, finder: PieceFinder, words: pa.Array) -> None:
        self._edges = list(finder.occurrences(words))
        self._lengths = np.diff(byte_view(words)[1])
        self._ends = (self._lengths, np.arange(len(words)))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of piece probabilities."""
        return np.log(self._forward(probabilities)[self._ends])

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        forward = self._forward(probabilities)
        backward = np.zeros_like(forward)
        backward[self._ends] = word_counts / forward[self._ends]
        counts = np.zeros_like(probabilities)
        for start, end, word_indices, piece_ids in reversed(self._edges):
            suffix_weights = probabilities[piece_ids] * backward[end][word_indices]
            backward[start][word_indices] += suffix_weights
            np.add.at(counts, piece_ids, forward[start][word_indices] * suffix_weights)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute the forward probability of every prefix of each word."""
        n_positions = self._lengths.max(initial=0) + 1
        forward = np.zeros((n_positions, len(self._lengths), *probabilities.shape[1:]))
        forward[0] = 1
        for start, end, word_indices, piece_ids in self._edges:
            path_probs = forward[start].take(word_indices, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
            forward[end][word_indices] = (
                forward[end].take(word_indices, axis=0) + path_probs
            )
        return forward


class LongLattice:
    """Log-space variant of `Lattice` for words of any length.

    Requires at least one word, and every byte must itself be a vocabulary piece. Each position in
    a word, including its end, is a node. Nodes at the same depth are processed together across all
    words, so time and memory scale with the total byte count, however it is split between words.
    """

    def __init__(self, finder: PieceFinder, words: pa.Array) -> None:
        lengths = np.diff(byte_view(words)[1])
        starts, ends, self._pieces = map(np.concatenate, zip(*finder.everywhere(words)))
        self._words = get_parent_indices(lengths)[starts]
        self._starts, self._ends = starts + self._words, ends + self._words
        self._depths = concat_ranges(0, lengths + 1)
        self._lasts = np.cumsum(lengths + 1) - 1

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of piece probabilities."""
        return self._sweep(probabilities, self._starts, self._ends, self._depths)[
            self._lasts
        ]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        forward = self._sweep(probabilities, self._starts, self._ends, self._depths)
        backward = self._sweep(probabilities, self._ends, self._starts, -self._depths)
        log_weights = (
            forward[self._starts]
            + backward[self._ends]
            - forward[self._lasts][self._words]
        )
        edge_counts = (
            np.exp(log_weights) * probabilities[self._pieces] * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(probabilities))

    def _sweep(
        self,
        probabilities: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node, in order of topological `levels`."""
        order = np.lexsort((targets, levels[targets]))
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        log_probs = np.log(probabilities)
        level_offsets = [
            0,
            *(np.flatnonzero(np.diff(levels[nodes])) + 1).tolist(),
            len(nodes),
        ]
        log_sums = np.zeros((len(levels), *probabilities.shape[1:]))
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = log_sums.take(sources[edges], axis=0) + log_probs.take(
                piece_ids[edges], axis=0
            )
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:end] - edges.start
            )
        return log_sums
