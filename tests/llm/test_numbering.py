"""Consecutive global row numbers, with block counts within and above the broadcast limit."""

from __future__ import annotations

import random

import pytest

from gridsnap.llm.numbering import assign_global_ranks
from gridsnap.session import stored
from tests.llm.builders import row_multiset

RANKED_SCHEMA = "length int, task int, rank long"


@pytest.mark.parametrize("broadcast_blocks", [1, 4, 60])
def test_global_ranks_are_independent_of_broadcast_limit(spark, broadcast_blocks):
    rng = random.Random(3)
    blocks = [(length, task) for length in (1, 2, 16) for task in range(0, 60, 3)]
    rows = [(*block, rank) for block in blocks for rank in range(rng.randint(1, 9))]
    local_ranks = stored(
        spark.createDataFrame(rng.sample(rows, len(rows)), RANKED_SCHEMA), "ranked"
    )
    global_ranks, row_count = assign_global_ranks(
        local_ranks, ["length", "task"], broadcast_blocks
    )
    assert row_count == len(rows)
    assert row_multiset(global_ranks) == row_multiset(
        (*row[:2], rank) for rank, row in enumerate(rows)
    )


def test_empty_input(spark):
    global_ranks, row_count = assign_global_ranks(
        spark.createDataFrame([], RANKED_SCHEMA), ["length", "task"], 1
    )
    assert (global_ranks.collect(), row_count) == ([], 0)
