"""Segmentation lattice likelihoods and language identification, using synthetic languages."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridsnap.llm.corpus import tokenizer_file
from gridsnap.llm.language import fit_languages, identify_languages
from gridsnap.llm.lattice import (
    Lattice,
    LongLattice,
    PieceFinder,
    PieceTrie,
    read_tiktoken_vocabulary,
)
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
WORDS = [b"a", b"abab", b"bbb", b"babbbbbaba"]
SYLLABLES = {
    "north": "ka lo mi ne su ta ri",
    "south": "ak ol im ne su at ir",
    "east": "ча жи ло ня ру",
}


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def labelled(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string")


def fit(docs, **options):
    return fit_languages(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), **options)


@pytest.mark.parametrize("kind", [Lattice, LongLattice])
def test_lattice_matches_exhaustive_segmentation(kind):
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = kind(PieceFinder(PieceTrie(PIECES)), pa.array(WORDS))
    word_counts = np.array([1, 2, 3, 4])
    expected_counts = np.zeros(len(PIECES))
    likelihoods = []
    for word, count in zip(WORDS, word_counts):
        paths = [
            (path, probabilities[path].prod(axis=0)) for path in segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(
                expected_counts, path, count * probability[0] / likelihoods[-1][0]
            )
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities[:, 0], word_counts) == pytest.approx(
        expected_counts
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=400)
    return [
        (n, random_text(rng, 12, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    edge_cases = [
        (1, None, "north"),
        (None, "", "south"),
        (2, "no label", None),
        rows[0],
    ]
    return fit(labelled(spark, rows[:300] + edge_cases))


def test_identifies_languages_of_held_out_documents(spark, rows, model):
    predictions = identify_languages(documents(spark, rows[300:]), model)
    assert row_multiset(predictions.select("doc_id", "lang_pred")) == row_multiset(
        row[::2] for row in rows[300:]
    )


def test_more_training_rounds_increase_likelihood(spark, rows, model):
    texts = pa.array([text for _, text, lang in rows[300:] if lang == "north"])
    initial_log_likelihood, final_log_likelihood = (
        fitted.log_likelihoods(PieceFinder(fitted.trie), texts)[
            :, fitted.languages.index("north")
        ].sum()
        for fitted in (fit(labelled(spark, rows[:300]), rounds=1), model)
    )
    assert initial_log_likelihood < final_log_likelihood and model.probabilities.sum(
        axis=0
    ) == pytest.approx(1)


def test_scores_match_forward_algorithm_including_long_words_and_unspaced_text(
    spark, model
):
    single_bytes = {
        bytes([byte]) for byte in (*b" abcdefghijklmnopqrstuvwxyz", *range(128, 256))
    }
    vocabulary = read_tiktoken_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pieces = sorted(
        {p for p in vocabulary if re.fullmatch(rb" ?[a-z\x80-\xff]+", p)} | single_bytes
    )
    log_probs = dict(zip(pieces, np.log(model.probabilities), strict=True))

    def run_forward_pass(text):
        data = "".join(f" {word}" for word in re.findall(r"\w+", text.lower())).encode()
        log_alpha = [0]
        for end in range(1, len(data) + 1):
            starts = [start for start in range(end) if data[start:end] in log_probs]
            log_alpha.append(
                np.logaddexp.reduce(
                    [log_alpha[start] + log_probs[data[start:end]] for start in starts]
                )
            )
        return log_alpha[-1]

    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitän",
        "Ne su, ne!",
        "kalomine" * 90 + " ak ol",
    ]
    texts += [
        "这是一个没有空格的句子" * 20,
        "a" * 31,
        "a" * 32,
        "чажилоня" * 5 + " ka " + "ру" * 9,
    ]
    expected = np.array([run_forward_pass(text) for text in texts])
    actual = model.log_likelihoods(PieceFinder(model.trie), pa.array(texts))
    assert actual == pytest.approx(expected)
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        log_joint = expected[row.doc_id] + model.log_priors
        assert row.lang_pred == model.languages[log_joint.argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )


def test_learns_languages_from_unspaced_text(spark, rows):
    unspaced = [(doc_id, text.replace(" ", ""), lang) for doc_id, text, lang in rows]
    model = fit(labelled(spark, unspaced[:300]))
    predictions = identify_languages(documents(spark, unspaced[300:]), model).collect()
    assert np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions]) > 0.95


def test_handles_edge_cases_and_scores_full_text(spark, model):
    rng = random.Random(3)
    mostly_south = random_text(rng, 5000, SYLLABLES["north"]) + random_text(
        rng, 300_000, SYLLABLES["south"]
    )
    rows = [
        *EDGE_CASE_DOCS,
        (1, "12 + 3 € 😀"),
        (2, mostly_south),
        (3, "ЧАЖИ" * 100_000),
        (4, "漢"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        doc_id for doc_id, prediction in by_id.items() if prediction == ("und", 0)
    } == {-1, -2, -3, 1}
    assert (by_id[2][0], by_id[3][0]) == ("south", "east") and by_id[4][0] in SYLLABLES


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = labelled(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert row_multiset(identify_languages(docs, fit(docs, rounds=1))) == row_multiset(
        [(1, "a", 0.5), (2, "a", 0.5)]
    )
    with pytest.raises(ValueError):
        fit(docs, max_languages=1)


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_predictions = identify_languages(
        documents(spark, [(1, "text")]), fit(labelled(spark, []))
    )
    assert row_multiset(untrained_predictions) == row_multiset([(1, "und", 0)])
