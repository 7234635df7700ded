"""Term counts and weights based on inverse document frequency (IDF) and label association.

In a long text, a few offensive words are diluted by thousands of harmless ones, so plain cosine
similarity matches texts by topic rather than by label. A noisy-OR model therefore attributes each
text's label across all its words, explaining away those that merely co-occur with an offensive one.
Words that better explain the label get higher weights, and no weight falls below the word's IDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.block_max import SparseRows
from gridsnap.llm.corpus import iter_text_batches, sanitize_text
from gridsnap.llm.words import TokenizedTexts, normalise_unicode, split_words

UNKNOWN = -1

# Smoothing: assume that every term also appears in this many extra negative examples.
_NEGATIVE_PSEUDOCOUNT = 3
_EM_ITERATIONS = 40


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and digits in any script."""
    return split_words(normalise_unicode(texts))


def count_words(words: TokenizedTexts) -> tuple[SparseRows, pa.Array]:
    """Return per-text word counts and the vocabulary that maps term ids to words."""
    encoded = words.array.dictionary_encode()
    packed_keys, counts = np.unique(
        words.owners << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rows = packed_keys >> 32
    term_ids = packed_keys & 0xFFFFFFFF
    return SparseRows(len(words.counts), rows, term_ids, counts), encoded.dictionary


def count_terms(words: TokenizedTexts, vocabulary: pa.Array) -> SparseRows:
    """Count words per text by vocabulary id. Each out-of-vocabulary word gets an `UNKNOWN` entry."""
    counts, local_vocabulary = count_words(words)
    local_ids = (
        pc.index_in(vocabulary, local_vocabulary)
        .fill_null(len(local_vocabulary))
        .to_numpy()
    )
    term_ids = np.full(len(local_vocabulary) + 1, UNKNOWN)
    term_ids[local_ids] = np.arange(len(vocabulary))
    return replace(counts, terms=term_ids[counts.terms])


def estimate_label_strengths(
    counts: SparseRows, soft_labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Estimate the probability that each term alone causes the label, given per-row `soft_labels`.

    Each estimate is discounted by the probability that the association is due to chance.
    """
    positives = counts.take(np.flatnonzero(soft_labels))
    smoothed_freq = np.bincount(counts.terms, minlength=n_terms) + _NEGATIVE_PSEUDOCOUNT
    strengths, leak = np.full(n_terms, 0.01), 0.01
    for _ in range(_EM_ITERATIONS):
        log_prob_inactive = np.bincount(
            positives.rows, np.log1p(-strengths[positives.terms]), positives.size
        )
        row_weights = soft_labels[soft_labels > 0] / (
            1 - (1 - leak) * np.exp(log_prob_inactive)
        )
        strengths = (
            strengths
            * np.bincount(positives.terms, row_weights[positives.rows], n_terms)
            / smoothed_freq
        )
        leak = (leak * row_weights.sum() + 1) / (counts.size + 2)
    return strengths * _compute_term_credibility(counts, soft_labels, n_terms)


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all of `docs`.

    An extra trailing value is the IDF of `UNKNOWN` words, assuming a document frequency of one.
    """
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        partial(_count_document_frequencies, vocabulary), "term long, documents long"
    )
    total_counts = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.ones(len(vocabulary) + 1)
    doc_freq[total_counts["term"].to_numpy()] += total_counts["documents"].to_numpy()
    return 1 + np.log(max(doc_freq[-1], 2) / np.append(doc_freq[:-1], 2))


def _compute_term_credibility(
    counts: SparseRows, soft_labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Score terms from 0 to 1 by likelihood ratio against the number of terms at least as frequent."""
    doc_freq = np.bincount(counts.terms, minlength=n_terms)
    positive_freq = np.bincount(counts.terms, soft_labels[counts.rows], n_terms)
    base_rate = (soft_labels.sum() + 0.5) / (counts.size + 1)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1e-9) / (doc_freq * expected_rate))
        for observed, expected_rate in (
            (positive_freq, base_rate),
            (doc_freq - positive_freq, 1 - base_rate),
        )
    )
    n_comparisons = n_terms - np.searchsorted(np.sort(doc_freq), doc_freq)
    return 1 / (1 + n_comparisons * np.exp(-log_likelihood_ratio))


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its document count under an extra term id."""
    doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in iter_text_batches(batches):
        term_ids = count_terms(tokenize_words(batch["text"]), vocabulary).terms
        doc_freq[:-1] += np.bincount(
            term_ids[term_ids != UNKNOWN], minlength=len(vocabulary)
        )
        doc_freq[-1] += len(batch)
    nonzero_ids = np.flatnonzero(doc_freq)
    yield pa.record_batch({"term": nonzero_ids, "documents": doc_freq[nonzero_ids]})
