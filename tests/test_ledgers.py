"""Tests for compacting the ledgers of expired days into bitmaps."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridsnap.operators.id_sets import (
    block_cardinality,
    join_id_blocks,
    encode_id_blocks,
)
from gridsnap.plans import loads, triage
from gridsnap.schemas import LONG, schema
from tests.builders import (
    at,
    capture,
    make_frame,
    values,
)

JOBS = [
    loads.load_history,
    triage.log_captures,
    triage.log_errors,
    triage.queue_alerts,
    triage.quarantine_rows,
]


def test_dense_and_sparse_blocks_encode_ids_losslessly(spark):
    def make_ids_df(ids):
        return make_frame(
            spark, [{"capture_id": i} for i in ids], schema(capture_id=LONG)
        )

    rng = random.Random(1)
    boundary_ids = [2**63 - 1, 1 - 2**63, 0, 32_768, 32_769, -32_768]
    candidates = {
        *range(-900, 900),
        *range(32_000, 33_500),
        *range(10**12, 10**12 + 50),
        *boundary_ids,
    }
    member_ids = {i for i in candidates if rng.random() < 0.5} | set(boundary_ids)
    blocks = encode_id_blocks(make_ids_df([*member_ids, *boundary_ids]), [])
    assert set(values(blocks, F.isnull("bitmap"))) == {True, False}
    assert sum(values(blocks, block_cardinality())) == len(member_ids)
    assert sorted(
        values(join_id_blocks(make_ids_df(candidates), blocks, {}), "capture_id")
    ) == sorted(member_ids)
