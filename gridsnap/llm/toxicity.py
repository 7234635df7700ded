"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are represented as TF-IDF vectors over all their words, with extra weight on words that
predict the label (see `term_weights`). A block-max index over every word of every example finds
each text's nearest neighbours by exact cosine similarity (see `block_max`) for a distance-weighted
vote. A logistic calibration curve, fitted on leave-one-out votes, converts the vote into a
probability.

The model is built from a bounded sample of the labels and sent to the tasks, so scoring is one
scan with no shuffle. Document frequencies are counted over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.arrays import (
    concat_ranges,
    list_array,
    lengths_to_offsets,
    get_parent_indices,
    struct_array,
)
from gridsnap.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from gridsnap.llm.corpus import make_text_udf, sanitize_text
from gridsnap.llm.term_weights import (
    UNKNOWN,
    count_terms,
    count_words,
    compute_idf,
    estimate_label_strengths,
    tokenize_words,
)
from gridsnap.llm.words import TokenizedTexts

TOXICITY_THRESHOLD = 0.3
# Weight boost for a word that always predicts the toxic label.
EMPHASIS = 50
# Long texts dilute even highly weighted words, so they are scored in passages of this many words.
PASSAGE_WORDS = 4096

# Unit vectors are rounded up to multiples of this step, making every cosine exact in doubles.
_QUANTISATION_STEP = 2.0**-24
# Keeps the weight of an identical example finite.
_DISTANCE_FLOOR = 0.05
# Weight of the prior (the toxic fraction of all examples) in every vote.
_PRIOR_WEIGHT = 0.5
_COUNTS_TYPE = "array<struct<word: binary, count: bigint>>"
_PREDICTION_TYPE = (
    "struct<score: double, "
    "evidence: array<struct<doc_id: bigint, similarity: double, toxic_share: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over labelled examples. Those with equal term counts share an index row.

    For each row, `example_ids` holds the smallest id, `sizes` the number of examples and
    `toxic_shares` their toxic fraction. `weights` has one entry per vocabulary word, plus a final
    one for out-of-vocabulary words, which add to a vector's norm but match no example.
    """

    vocabulary: pa.Array
    weights: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    sizes: np.ndarray
    toxic_shares: np.ndarray
    k: int
    curve: tuple[float, float] = (1.0, 0.0)

    def verdict(self, text: Column) -> Column:
        """Return a struct of the text's `score` and its nearest examples as `evidence`."""
        return make_text_udf(lambda: self._verdicts, _PREDICTION_TYPE)(text)

    def vote_odds(self, neighbours: Neighbours) -> np.ndarray:
        """Return each vote's log odds, weighting neighbours by cosine similarity over distance."""
        weights = neighbours.similarities / (
            1 + _DISTANCE_FLOOR - neighbours.similarities
        )
        toxic_shares = np.append(self.toxic_shares, 0)[neighbours.rows]
        prior = (self.toxic_shares.sum() + 0.1) / (len(self.toxic_shares) + 1)
        toxic_votes = (weights * toxic_shares).sum(axis=1) + _PRIOR_WEIGHT * prior
        non_toxic_votes = (weights * (1 - toxic_shares)).sum(axis=1) + _PRIOR_WEIGHT * (
            1 - prior
        )
        return np.log(toxic_votes / non_toxic_votes)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        passages, passage_counts = _split_passages(tokenize_words(texts))
        vectors = _to_unit_vectors(count_terms(passages, self.vocabulary), self.weights)
        neighbours = self.index.search(vectors, self.k)
        log_odds = self.vote_odds(neighbours)
        most_toxic = np.lexsort((-log_odds, get_parent_indices(passage_counts)))[
            lengths_to_offsets(passage_counts)[:-1]
        ]
        similarities = neighbours.similarities[most_toxic]
        rows = neighbours.rows[most_toxic]
        is_match = similarities > 0
        evidence = struct_array(
            doc_id=self.example_ids[rows[is_match]],
            similarity=similarities[is_match],
            toxic_share=self.toxic_shares[rows[is_match]],
        )
        return struct_array(
            score=_sigmoid(np.polyval(self.curve, log_odds[most_toxic])),
            evidence=list_array(is_match.sum(axis=1), evidence),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, k: int = 10, max_examples: int = 5_000
) -> ToxicityModel:
    """Fit the model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` labelled ids are sampled by hash, keeping all their words. This bounds
    the model size, and search time is proportional to it. Null ids and labels are ignored. Ids are
    deduplicated: each keeps one of its texts and is toxic if any of its labels is. Duplicate texts
    share a single vote. With no examples, every score is 0.1.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    valid_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    valid_labels = valid_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    matched_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    ids, sample_labels, counts, vocabulary = _collect_counts(
        texts.join(F.broadcast(sample), "doc_id")
    )
    return _build_model(
        vocabulary, compute_idf(docs, vocabulary), ids, sample_labels, counts, k
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, its `score` from 0 to 1, and its nearest examples as `evidence`.

    The score depends only on the full text; a very long text gets its highest passage score. Ties
    between neighbours go to the less toxic example, then to the smaller id. A text that shares no
    word with any example, such as a null or empty one, has no evidence and is scored from the
    prior alone. Each input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    prediction = model.verdict(sanitize_text()).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.where(model.verdict(sanitize_text()).score < threshold)


def _collect_counts(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, SparseRows, pa.Array]:
    """Collect the examples' ids, labels and term counts, sorted by id, and their vocabulary."""

    def count_words_per_text(texts: pa.Array) -> pa.Array:
        counts, words = count_words(tokenize_words(texts))
        word_bytes = words.take(counts.terms).cast(pa.binary())
        return list_array(
            counts.lengths, struct_array(word=word_bytes, count=counts.values)
        )

    sorted_counts = F.sort_array(
        make_text_udf(lambda: count_words_per_text, _COUNTS_TYPE)("text")
    )
    example_counts = examples.select("doc_id", "label", sorted_counts.alias("counts"))
    table = (
        example_counts.groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
    )
    table = table.sort_by("doc_id")
    count_lists = table["counts"].combine_chunks()
    words, values = count_lists.flatten().flatten()
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    rows = get_parent_indices(count_lists.value_lengths().to_numpy())
    counts = SparseRows(len(table), rows, encoded.indices.to_numpy(), values.to_numpy())
    return (
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        counts,
        encoded.dictionary,
    )


def _build_model(
    vocabulary: pa.Array,
    idf: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
    counts: SparseRows,
    k: int,
) -> ToxicityModel:
    entries = np.stack([counts.terms, counts.values], axis=1)
    offsets = lengths_to_offsets(counts.lengths)
    dedup_keys = np.array(
        [entries[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        object,
    )
    _, first_indices, group_ids, sizes = np.unique(dedup_keys, True, True, True)
    toxic_shares = np.bincount(group_ids, labels, len(sizes)) / sizes
    # Cluster toxic examples so that their highly weighted words raise the bounds of only a few blocks.
    order = np.lexsort((first_indices, toxic_shares))
    first_indices = first_indices[order]
    sizes = sizes[order]
    toxic_shares = toxic_shares[order]

    counts = counts.take(first_indices)
    weights = idf * (
        1
        + EMPHASIS
        * np.append(estimate_label_strengths(counts, toxic_shares, len(vocabulary)), 0)
    )
    vectors = _to_unit_vectors(counts, weights)
    index = BlockMaxIndex(vectors, len(vocabulary))
    model = ToxicityModel(
        vocabulary, weights, index, ids[first_indices], sizes, toxic_shares, k
    )
    neighbours = index.search(vectors, k + 1)
    neighbours.similarities[neighbours.rows == np.arange(vectors.size)[:, None]] = 0
    return replace(
        model, curve=_fit_calibration_curve(model.vote_odds(neighbours), toxic_shares)
    )


def _split_passages(words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into passages; return them as separate texts, with the passage count per text."""
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    starts = words.firsts[
        get_parent_indices(passage_counts)
    ] + PASSAGE_WORDS * concat_ranges(0, passage_counts)
    return replace(words, firsts=np.append(starts, words.firsts[-1])), passage_counts


def _to_unit_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * weights[counts.terms]
    norms = np.sqrt(np.bincount(counts.rows, values**2, counts.size))
    unit_vectors = replace(
        counts,
        values=np.ceil(values / norms[counts.rows] / _QUANTISATION_STEP)
        * _QUANTISATION_STEP,
    )
    return unit_vectors.where(counts.terms != UNKNOWN)


def _fit_calibration_curve(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept, regularised towards the identity mapping.

    Each step uses an upper bound on the curvature of the loss to avoid overshooting.
    """
    features = np.column_stack([log_odds, np.ones(len(log_odds))])
    identity = np.array([1.0, 0.0])
    inverse_curvature = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    coefficients = identity
    for _ in range(300):
        residuals = labels - _sigmoid(features @ coefficients)
        coefficients = coefficients + inverse_curvature @ (
            residuals @ features + identity - coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
