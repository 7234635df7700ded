"""Tests for token alignment between two tokenizers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsnap.llm.alignment import align_tokens, count_pairs, groups_digest, score_links
from gridsnap.llm.corpus import tokenizer_file
from gridsnap.llm.diagonals import (
    compute_alignment_path,
    diagonal_run_length,
    get_linked_token_positions,
)
from gridsnap.llm.queries import ALIGNED_TOKENIZERS
from gridsnap.llm.token_bytes import ByteTokenizer
from gridsnap.session import stored
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, row_multiset, documents, random_text

TOKENIZER_PATHS = [tokenizer_file(name) for name in ALIGNED_TOKENIZERS]
TOKEN_END_OFFSETS = st.sets(st.integers(1, 39)).map(lambda ends: sorted(ends | {40}))
TOKENIZER_EDGE_CASES = [
    (1, "<|endoftext|> and <s></s><unk> are plain text, and so is <0x41>"),
    (2, "a piece's own mark ▁ comes back as a space"),
    (3, "  blanks   at both\r\nends \t"),
    (4, "ﬁ①̈ 12345 don't"),
]


def report(spark, rows, **options):
    aligned_df = align_tokens(
        documents(spark, rows), *map(ByteTokenizer.read, TOKENIZER_PATHS)
    )
    aligned_df = stored(aligned_df, "aligned")
    pairs_df = stored(count_pairs(aligned_df), "pairs")
    scored_df = score_links(
        aligned_df.withColumn("digest", groups_digest()), pairs_df, **options
    )
    return scored_df.select(*scored_df.drop("digest").columns, "digest")


@settings(deadline=None, database=None)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, TOKEN_END_OFFSETS)
def test_alignment_path_has_one_step_per_end_offset(shared, a, b):
    for left, right in (
        (a, b),
        (sorted({*a, *shared}), sorted({*b[-3:], *shared})),
        (a, a),
    ):
        expected = [
            (end in left) + 2 * (end in right) for end in sorted({*left, *right})
        ]
        assert compute_alignment_path(left, right).tolist() == expected
        views = (memoryview(np.array(ends)) for ends in (left, right))
        assert compute_alignment_path(*views).tolist() == expected


def test_two_to_two_alignment_breaks_diagonal_run_despite_constant_shift():
    path = compute_alignment_path([1, 2, 3, 5, 6, 7], [1, 2, 4, 5, 6, 7])
    links = list(zip(*get_linked_token_positions(path)))
    assert links == [(0, 0), (1, 1), (2, 2), (3, 2), (3, 3), (4, 4), (5, 5)]


def test_long_diagonal_run_requires_few_lookups():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    a = ReadCountingList(range(10, 100_000, 2))
    b = [3, *range(10, 80_010, 2), 80_011]
    assert diagonal_run_length(a, b, 0, shift=1) == 40_000 and a.reads < 35


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 10**6])
def test_matches_brute_force_with_edge_cases_ties_and_skew(spark, broadcast_pairs):
    rng = random.Random(1)
    rows = (
        EDGE_CASE_DOCS
        + TOKENIZER_EDGE_CASES
        + [(n, random_text(rng, 30)) for n in range(10, 60)]
    )
    rows += [(n, "one text under very many ids") for n in range(100, 140)]
    expected = brute_force.alignments(rows, *TOKENIZER_PATHS)
    assert {row[0] for row in expected if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        -1,
        -2,
        2,
    }
    assert row_multiset(
        report(spark, rows, broadcast_pairs=broadcast_pairs)
    ) == row_multiset(expected)


def test_aligns_long_text_without_truncation(spark):
    rows = [
        (1, random_text(random.Random(2), 200_000)),
        (2, "x" * 30_000 + " " * 30_000),
        (3, "ka lo"),
    ]
    assert row_multiset(report(spark, rows)) == row_multiset(
        brute_force.alignments(rows, *TOKENIZER_PATHS)
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.read(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    assert row_multiset(report(spark, rows)) == row_multiset(
        (n, 0, 0, 0, 0, 0, 0, "") for n, _ in rows
    )
