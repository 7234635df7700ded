"""Tests for the depth-limited suffix sort, anchor partitioning, and substring deduplication."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsnap.llm.anchors import find_anchor_runs
from gridsnap.llm.radix import find_repeated_suffixes
from gridsnap.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, row_multiset, documents, random_text

PARTS = st.sampled_from([b"\x00", b"\xff", b"a", b"ab", b"abcdefgh", b"aaaaaaaaa"])
TEXTS = st.lists(PARTS, max_size=40).map(b"".join)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 26))
def test_suffix_sort_returns_repeated_windows_in_order(text, depth):
    windows = [text[offset : offset + depth] for offset in range(len(text) - depth + 1)]
    offsets = find_repeated_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(windows)), depth
    )
    counts = Counter(windows)
    assert len(set(offsets)) == len(offsets)
    assert [windows[offset] for offset in offsets] == sorted(
        w for w in windows if counts[w] > 1
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 26), st.integers(0, 2))
def test_equal_windows_share_an_anchor_but_never_a_run(text, width, level):
    text += b"z" * width
    data = np.frombuffer(text, np.uint8)
    num_windows = len(text) - width + 1
    runs = find_anchor_runs(data, np.array([0]), np.array([num_windows]), width, level)
    anchors, covered = {}, []
    for _, start, count, anchor in zip(*runs):
        windows = [
            text[offset : offset + width] for offset in range(start, start + count)
        ]
        assert len(set(windows)) == count
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        covered += range(start, start + count)
    assert covered == list(range(num_windows))


def test_longer_anchors_reduce_skew_without_a_run_per_window():
    rng = random.Random(2)
    line = random_text(rng, 30)[:120]
    text = " ".join(f"{random_text(rng, 60)} {line}" for _ in range(300)).encode()
    data = np.frombuffer(text, np.uint8)
    runs = find_anchor_runs(data, np.array([0]), np.array([len(text) - 199]), 200)
    anchors, counts = np.unique(runs.anchor, return_counts=True)
    skewed_runs = runs.filter(runs.among(anchors[counts > 50]))
    refined_runs = find_anchor_runs(
        data, skewed_runs.start, skewed_runs.windows, 200, level=1
    )
    assert (
        refined_runs.windows.sum()
        == skewed_runs.windows.sum()
        > 8 * len(refined_runs.windows)
    )
    assert max(Counter(refined_runs.anchor).values()) <= 2


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passage = random_text(rng, 80)
    line = random_text(rng, 20)
    long_text = random_text(rng, 30_000)
    exact_width = random_text(rng, 60)[:200]
    too_short = random_text(rng, 60)[:199]
    texts = [f"{random_text(rng, 50)} {line} {random_text(rng, 50)}" for _ in range(40)]
    texts += [
        f"{random_text(rng, 10)} {passage[rng.randrange(300) :]} {line}"
        for _ in range(20)
    ]
    texts += [
        f"1{exact_width}2",
        f"3{exact_width}4",
        f"5{too_short}6",
        f"7{too_short}8",
        long_text,
        long_text[65_400:65_900],
    ]
    texts += [
        "a" * 201,
        "b" * 200,
        "xy" * 700,
        f"é{passage[::-1]}é",
        f"©{passage[::-1]}è",
    ]
    texts += [random_text(rng, 70)] * 30 + [
        2 * random_text(rng, 45),
        long_text[:150],
        long_text[150:300],
    ]
    return EDGE_CASE_DOCS + list(enumerate(texts)) + [(900, random_text(rng, 60))] * 2


@pytest.mark.parametrize("width, crowded_anchor", [(200, 10_000), (200, 3), (13, 50)])
def test_deduplication_matches_brute_force(spark, rows, width, crowded_anchor):
    result = remove_duplicate_substrings(documents(spark, rows), width, crowded_anchor)
    assert row_multiset(result) == row_multiset(
        brute_force.find_repeated_spans(rows, width)
    )


def test_handles_empty_table_and_documents_shorter_than_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    expected = brute_force.find_repeated_spans(EDGE_CASE_DOCS, 200)
    assert row_multiset(
        remove_duplicate_substrings(documents(spark, EDGE_CASE_DOCS))
    ) == row_multiset(expected)
