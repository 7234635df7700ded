"""Kneser-Ney models and quality filtering rules. The low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import string
from statistics import median

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridsnap.llm import key_sums
from gridsnap.llm.key_sums import KeyBags, count_keys
from gridsnap.llm.kneser_ney import UNITS_PER_NAT, KneserNey, NgramCounts
from gridsnap.llm.quality import QualityRules, assess_quality, drop_junk
from gridsnap.llm.text_shape import TEXT_METRICS
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

RNG = random.Random(1)
SYLLABLES = {"north": "ka lo mi ne su ta ri po an el", "east": "ча жи ло ня ру"}
CLEAN_DOCS = [
    (n, random_text(RNG, 300, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 60)
]
LOW_QUALITY_TEXTS = {
    "too_short": [random_text(RNG, 49)],
    "repetitive": ["buy it now " * 30],
    "high_perplexity": [
        " ".join("".join(RNG.choices(string.ascii_letters, k=7)) for _ in range(60)),
        random_text(RNG, 60, SYLLABLES["east"]),
    ],
    "low_perplexity": [
        " ".join(f"{RNG.getrandbits(29):09}" for _ in range(60)) for _ in range(12)
    ],
}


def labelled(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string")


def hash_split(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), 42) % 2


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey([text for _, text, _ in CLEAN_DOCS[:6]], 4)
    for context in (b" ka", b"\xff\xff\xff", b"qka", b"qqq"):
        assert sum(
            model.probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, shard_ngrams, broadcast", [(3, 10**6, 10**6), (6, 700, 300)]
)
def test_surprisals_match_reference_model(spark, order, shard_ngrams, broadcast):
    def count_ngrams(rows):
        docs = table(spark, rows, "doc_id long, text string, model long")
        return NgramCounts.of(docs.select("doc_id", "text", "model"), order)

    noise = LOW_QUALITY_TEXTS["high_perplexity"][0]
    training_texts = {
        0: [CLEAN_DOCS[0][1], noise, noise[:99], noise[:50], noise[:20], ""],
        1: ["Ab 12"],
        2: [],
    }
    training_rows = [
        (0, text, model_id)
        for model_id, texts in training_texts.items()
        for text in texts
    ]
    model = KneserNey.estimate(count_ngrams(training_rows), shard_ngrams)
    eval_texts = [
        "",
        "aB 99",
        CLEAN_DOCS[0][1],
        CLEAN_DOCS[1][1],
        CLEAN_DOCS[2][1],
        noise[::-1],
    ]
    eval_rows = [
        (doc_id, text, doc_id % 3)
        for doc_id, text in enumerate(np.repeat(eval_texts, 3).tolist())
    ]
    surprisals = dict(
        model.score(count_ngrams(eval_rows), F.col("model"), broadcast).collect()
    )
    assert (model.shards > 1) == (order == 6)
    for doc_id, text, model_id in eval_rows:
        expected = brute_force.KneserNey(training_texts[model_id], order).perplexity(
            text
        )
        assert math.exp(
            surprisals[doc_id] / UNITS_PER_NAT / (len(text.encode()) + 1)
        ) == pytest.approx(expected, 1e-5)


def test_count_keys_flushes_partial_counts_over_task_limit(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "_KEYS_IN_TASK", 20)
    df = spark.range(30_000, numPartitions=1).select(F.lit("text"), F.col("id") % 700)
    counts = count_keys(
        df, lambda _, keys: KeyBags(keys.to_numpy(), np.ones(len(keys), int))
    )
    assert dict(counts.collect()) == row_multiset(n % 700 for n in range(30_000))


@pytest.fixture(scope="module")
def corpus():
    low_quality = [text for texts in LOW_QUALITY_TEXTS.values() for text in texts]
    duplicates = [(doc_id, *CLEAN_DOCS[0][1:]) for doc_id in range(500, 506)]
    return (
        CLEAN_DOCS
        + [(doc_id, text, "north") for doc_id, text in enumerate(low_quality, 300)]
        + duplicates
    )


@pytest.fixture(scope="module")
def verdicts(spark, corpus):
    return {
        row.doc_id: row for row in assess_quality(labelled(spark, corpus)).collect()
    }


def test_rejects_low_quality_texts_and_keeps_clean_texts(corpus, verdicts):
    reasons = {
        text: reason for reason, texts in LOW_QUALITY_TEXTS.items() for text in texts
    }
    for doc_id, text, _ in corpus:
        assert verdicts[doc_id].reason == reasons.get(text)
        assert verdicts[doc_id].kept == (text not in reasons)


@pytest.mark.parametrize("lang", SYLLABLES)
@pytest.mark.parametrize("half", [0, 1])
def test_perplexities_and_bounds_match_brute_force(corpus, verdicts, lang, half):
    rules = QualityRules()
    lang_docs = [row[:2] for row in corpus if row[2] == lang]
    model = brute_force.KneserNey(
        [text for _, text in lang_docs if hash_split(text) != half], rules.order
    )
    perplexities = {
        text: model.perplexity(text)
        for _, text in lang_docs
        if hash_split(text) == half
    }
    entropies = [
        math.log(p)
        for text, p in perplexities.items()
        if not brute_force.text_quality_metrics(text)[-1]
    ]
    median_abs_deviation = median(
        abs(entropy - median(entropies)) for entropy in entropies
    )
    margin = max(rules.deviations * median_abs_deviation, math.log(rules.min_ratio))
    bounds = [math.exp(median(entropies) + sign * margin) for sign in (-1, 1)]
    for verdict, text in (
        (verdicts[doc_id], text) for doc_id, text in lang_docs if text in perplexities
    ):
        assert verdict.perplexity == pytest.approx(perplexities[text], 1e-5)
        assert [verdict.lower, verdict.upper] == pytest.approx(bounds, 0.01)


def test_handles_edge_cases_and_long_text(spark):
    rows = [
        (*row, lang) for row, lang in zip(EDGE_CASE_DOCS, ["north", None, ""] * 4)
    ] + [
        (
            1,
            "a b c a b c d\r\n\n \n \nx | <y>\nx | <y>\nX | <y>\x1c\x85 a a a a",
            "north",
        ),
        (
            2,
            " ".join(map(str, range(26))) + " " + "p q r s t u v w x y z a b " * 2,
            "edge",
        ),
        (3, random_text(random.Random(3), 500_000), None),
    ]
    docs = labelled(spark, rows)
    metrics = assess_quality(docs).select("doc_id", *TEXT_METRICS, "base_failed")
    assert row_multiset(metrics) == row_multiset(
        (n, *brute_force.text_quality_metrics(text)) for n, text, _ in rows
    )
    filtered = drop_junk(docs)
    assert filtered.dtypes == docs.dtypes and row_multiset(
        filtered.select("doc_id")
    ) == row_multiset([(2,), (3,)])


def test_empty_input_without_languages_and_invalid_order(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="order"):
        assess_quality(documents(spark, []), QualityRules(order=7))
