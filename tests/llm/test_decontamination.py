"""Tests for benchmark contamination detection and removal."""

from __future__ import annotations

import random

import pytest

from gridsnap.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def case():
    rng = random.Random(1)
    words = random_text(rng, 30).split()
    passage = random_text(rng, 10)
    items = [
        (2, " ".join(words)),
        (10, " ".join(words[5:20])),
        (3, passage),
        (3, passage),
        (4, "Said TWICE"),
        (5, "漢字"),
        (6, "ünïcödé"),
        (7, "x x x x x x x"),
        (None, "lacks it"),
        (8, None),
        (9, "?!"),
    ]
    texts = [
        f"{random_text(rng, 20)} {'-'.join(words).upper()}. {random_text(rng, 20)}",
        " ".join(words[:9]),
        " ".join(words[9:19]),
        " ".join(words[:12] + ["other"] + words[13:]),
        " ".join(reversed(words)),
        f"{random_text(rng, 65_533)} {passage}",
        "x " * 6,
        "x " * 30,
        *[f"{passage} {random_text(rng, 5)} {passage}" for _ in range(30)],
    ]
    return EDGE_CASE_DOCS + list(enumerate(texts)), items


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window_words=4, shingle_words=1)]
)
def test_contamination_matches_brute_force(spark, case, matching):
    rows, items = case
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), matching
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force.contamination(rows, items, matching.window_words)
    )


def test_drops_contaminated_rows_and_preserves_columns(spark, case):
    rows, items = case
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    expected = [
        row
        for row, hits in zip(rows, brute_force.contamination(rows, items))
        if not hits[2]
    ]
    assert clean_df.columns == docs_df.columns and row_multiset(
        clean_df.select("doc_id", "text")
    ) == row_multiset(expected)


def test_lower_containment_threshold_allows_substitutions_at_any_position(spark):
    words = "a b c d e f".split()
    rows = [
        (mask, " ".join("z" if mask >> i & 1 else word for i, word in enumerate(words)))
        for mask in range(64)
    ]
    items_df = benchmark(spark, [(1, " ".join(words))])
    result_df = find_contamination(
        documents(spark, rows), items_df, MatchConfig(6, 1, containment=4 / 6)
    )
    contaminated_ids = {row.doc_id for row in result_df.collect() if row.hit}
    assert contaminated_ids == {mask for mask in range(64) if mask.bit_count() <= 2}


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some item")]), (EDGE_CASE_DOCS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert row_multiset(result_df) == row_multiset(
        brute_force.contamination(rows, items)
    )
