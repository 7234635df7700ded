"""Hashed n-gram features, importance weights and resampling."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gridsnap.llm import resampling
from gridsnap.llm.resampling import (
    SamplingConfig,
    HashedNgramFeatures,
    fit_importance_model,
    rank_by_importance,
    resample,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

TARGET_SYLLABLES = "zu vy xo qe"


def texts(spark, values):
    return table(spark, [(text,) for text in values], "text string")


def ranks(spark, rows, target_texts):
    docs = documents(spark, rows)
    ranked = rank_by_importance(
        docs, fit_importance_model(docs, texts(spark, target_texts))
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


@pytest.mark.parametrize("max_words", [1, 2, 4])
@pytest.mark.parametrize("block_bytes", [1, 9, 1 << 20])
def test_incremental_ngram_checksums_match_brute_force(
    monkeypatch, max_words, block_bytes
):
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", block_bytes)
    for text in (
        "",
        "--",
        "One",
        "Ünï_CÖDE, it's 42\x7fx no break" + " " * 30 + "a b c d e",
    ):
        blocks = HashedNgramFeatures(max_words).checksums(text.encode())
        actual = Counter(checksum for _, checksums in blocks for checksum in checksums)
        assert actual == Counter(brute_force.hashed_features(text, max_words, 2**32))


def test_ranks_match_brute_force_for_edge_cases_and_long_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.choice([19, 20, 90]))) for doc_id in range(120)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, random_text(rng, 50, TARGET_SYLLABLES)),
        (200, random_text(rng, 400_000)),
    ]
    rows += [(201, random_text(rng, 50, TARGET_SYLLABLES))] * 60
    target_texts = [
        random_text(rng, 200, TARGET_SYLLABLES),
        None,
        "",
        random_text(rng, 20),
    ]
    assert row_multiset(ranks(spark, rows, target_texts)) == row_multiset(
        brute_force.importance_ranks(rows, target_texts)
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, "word " * 20) for doc_id in range(3000)]
    expected = brute_force.importance_ranks(rows, [])
    assert max(Counter(row[3] for row in expected if row[4]).values()) > 1
    assert row_multiset(ranks(spark, rows, [])) == row_multiset(expected)


def test_resample_favours_target_distribution_and_varies_by_seed(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                random_text(rng, 60, TARGET_SYLLABLES)
                if n % 5 == 0
                else random_text(rng, 60)
            ),
        )
        for n in range(400)
    ]
    docs = documents(spark, rows)
    model = fit_importance_model(
        docs, texts(spark, [random_text(rng, 100_000, TARGET_SYLLABLES)])
    )
    sample_a, sample_b = (
        resample(docs, model, SamplingConfig(percent=10, seed=seed)) for seed in (1, 2)
    )
    sampled_ids = [row.doc_id for row in sample_a.collect()]
    assert sample_a.dtypes == docs.dtypes and row_multiset(sample_a) != row_multiset(
        sample_b
    )
    assert (
        len(sampled_ids) == 40 and sum(doc_id % 5 == 0 for doc_id in sampled_ids) > 20
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: HashedNgramFeatures(0),
        lambda: HashedNgramFeatures(1, 0),
        lambda: SamplingConfig(101),
    ],
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()


def test_empty_input(spark):
    assert ranks(spark, [], ["some target"]).collect() == []
