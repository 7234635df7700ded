"""Tests for the block-max index and toxicity scoring. The insults are made-up nonsense words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from gridsnap.llm.block_max import BlockMaxIndex, SparseRows
from gridsnap.llm.toxicity import (
    EMPHASIS,
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

INSULTS = ["grumf", "snarg", "blörf", "zwick", "drozz"]
NUM_LABELLED = 600


def to_sparse(dense: np.ndarray) -> SparseRows:
    rows, terms = dense.nonzero()
    return SparseRows(len(dense), rows, terms, dense[rows, terms])


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize("common_terms", [0, 10, 30])
def test_index_matches_brute_force_and_skips_blocks(common_terms):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (2200, 30)) * (rng.random((2200, 30)) < 0.08) * 1.0
    examples = np.array(sorted(dense[:1000].tolist()))
    queries = dense[1000:]
    index = BlockMaxIndex(to_sparse(examples), 30, 8, common_terms)
    nearest = index.search(to_sparse(queries), 4)
    scores = queries @ examples.T
    top_rows = np.argsort(-scores, kind="stable")[:, :4]
    top_scores = np.take_along_axis(scores, top_rows, 1)
    assert (nearest.similarities == top_scores).all()
    assert (nearest.rows == np.where(top_scores > 0, top_rows, -1)).all()
    assert nearest.blocks_read < len(queries) * index.n_blocks / 3


@pytest.fixture(scope="module")
def corpus():
    """Return rows and true labels. Every fifth text is toxic; one toxic text has many duplicates."""
    rng, rows, true_labels = random.Random(2), [], {}
    duplicated_text = f"harmless bystander {random_text(rng, 60)} grumf snarg"
    for doc_id in range(900):
        words = random_text(rng, rng.choice([5, 60, 400])).split()
        true_labels[doc_id] = int(doc_id % 5 == 0)
        for _ in range(rng.randint(1, 4) * true_labels[doc_id]):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, duplicated_text if doc_id % 50 == 0 else " ".join(words)))
    return rows, true_labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows, true_labels = corpus
    label_rows = list(true_labels.items())[:NUM_LABELLED] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (601, None),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + rows[:3]), labels(spark, label_rows), k=5
    )


def test_unlabelled_texts_get_calibrated_scores(spark, corpus, model):
    rows, true_labels = corpus
    scored = score_toxicity(documents(spark, rows[NUM_LABELLED:]), model).collect()
    assert all(
        (row.score >= TOXICITY_THRESHOLD) == true_labels[row.doc_id] for row in scored
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in scored]) < 0.01
    )


def test_scores_and_evidence_match_dense_brute_force(spark, corpus, model):
    rows, true_labels = corpus
    bags = [Counter(text.split()) for _, text in rows]
    vocabulary = sorted(set().union(*bags))
    counts = np.array([[bag[word] for word in vocabulary] for bag in bags])
    examples = np.unique(counts[:NUM_LABELLED], axis=0, return_index=True)[1]
    has_term = counts[examples] > 0
    toxic = np.array([true_labels[n] for n in examples])

    strengths = np.full(len(vocabulary), 0.01)
    leak = 0.01
    for _ in range(40):
        posterior_scale = toxic / (
            1 - (1 - leak) * np.exp(has_term @ np.log1p(-strengths))
        )
        strengths = (
            strengths * (posterior_scale @ has_term) / (has_term.sum(axis=0) + 3)
        )
        leak = (leak * posterior_scale.sum() + 1) / (len(examples) + 2)
    support = has_term.sum(axis=0)
    toxic_support = toxic @ has_term
    base_rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    for term in np.flatnonzero(support):
        positives = toxic_support[term]
        negatives = support[term] - toxic_support[term]
        term_rate = toxic_support[term] / support[term]
        likelihood_ratio = (term_rate / base_rate) ** positives * (
            (1 - term_rate) / (1 - base_rate)
        ) ** negatives
        strengths[term] *= likelihood_ratio / (
            likelihood_ratio + (support >= support[term]).sum()
        )
    doc_frequencies = np.where(
        has_term.any(axis=0), (np.vstack([counts, counts[:3]]) > 0).sum(axis=0), 1
    )
    idf = 1 + np.log((len(rows) + 4) / (doc_frequencies + 1))
    weights = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * idf
        * (1 + EMPHASIS * strengths)
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors[examples].T
    prior = (toxic.sum() + 0.1) / (len(toxic) + 1)

    for row in score_toxicity(documents(spark, rows[NUM_LABELLED:]), model).collect():
        top_cosines = np.sort(cosines[row.doc_id])[::-1][:5]
        evidence_ids = [example.doc_id for example in row.evidence]
        similarities = unit_vectors[evidence_ids] @ unit_vectors[row.doc_id]
        assert similarities == pytest.approx(top_cosines[top_cosines > 0], abs=1e-5)
        assert similarities == pytest.approx(
            [example.similarity for example in row.evidence], abs=1e-5
        )
        vote_weights = similarities / (1.05 - similarities)
        neighbour_labels = np.array([true_labels[n] for n in evidence_ids])
        odds = (vote_weights @ neighbour_labels + prior / 2) / (
            vote_weights @ (1 - neighbour_labels) + (1 - prior) / 2
        )
        slope, intercept = model.curve
        assert row.score == pytest.approx(
            1 / (1 + odds**-slope * math.exp(-intercept)), 1e-3
        )


def test_neighbours_disambiguate_texts_sharing_a_high_weight_term(spark):
    rng = random.Random(4)
    farm_words = "farm field barn goat hay".split()
    toxic_texts = [f"grumf {random_text(rng, 8)}" for _ in range(41)]
    benign_texts = [
        f"grumf {' '.join(rng.sample(farm_words, 4))} {random_text(rng, 4)}"
        for _ in range(9)
    ]
    texts = (
        toxic_texts[1:] + benign_texts[1:] + [random_text(rng, 9) for _ in range(100)]
    )
    labels_df = labels(
        spark, [(n, int(text in toxic_texts)) for n, text in enumerate(texts)]
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df, k=5)
    assert model.vocabulary[model.weights.argmax()].as_py() == b" grumf"
    filtered_df = drop_toxic(
        documents(spark, [(1, toxic_texts[0]), (2, benign_texts[0])]), model
    )
    assert row_multiset(filtered_df.select("doc_id")) == row_multiset([(2,)])


def test_examples_with_a_shared_footer_are_not_deduplicated(spark):
    rng = random.Random(5)
    footer = random_text(rng, 300)
    docs = documents(
        spark, [(n, f"{random_text(rng, 20)} {footer}") for n in range(100)]
    )
    assert (
        len(
            fit_toxicity_model(
                docs, labels(spark, [(n, 0) for n in range(100)])
            ).example_ids
        )
        == 100
    )


def test_handles_edge_cases_long_texts_and_benign_terms_from_toxic_duplicates(
    spark, model
):
    clean = [*EDGE_CASE_DOCS, (1, "a harmless bystander")]
    toxic = [
        (2, random_text(random.Random(3), 400_000) + " snarg"),
        (3, "“BLÖRF”!"),
        (None, "zwick"),
    ]
    docs = documents(spark, clean + toxic)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and row_multiset(
        filtered_df.select("doc_id", "text")
    ) == row_multiset(clean)
    assert all(0 < row.score < 1 for row in score_toxicity(docs, model).collect())


def test_max_examples_limits_training_set_size(spark, corpus):
    rows, true_labels = corpus
    unique_doc_labels = labels(
        spark, [pair for pair in true_labels.items() if pair[0] % 50]
    )
    assert (
        fit_toxicity_model(
            documents(spark, rows), unique_doc_labels, max_examples=200
        ).sizes.sum()
        == 200
    )


@pytest.mark.parametrize("rows, known", [([], [(1, 1)]), (EDGE_CASE_DOCS, [])])
def test_returns_default_score_without_training_examples(spark, rows, known):
    docs = documents(spark, rows)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, known))
    ).collect()
    assert [row.score for row in scored] == pytest.approx([0.1] * len(rows))
