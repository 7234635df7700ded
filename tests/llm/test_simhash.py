"""Golay code blocking keys and SimHash near-duplicate grouping."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridsnap.functions.forests import build_star_edges
from gridsnap.llm.golay import GolayCode, bit_masks, generate_fuzzy_keys
from gridsnap.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

GOLAY_CODE = GolayCode()


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    assert set(np.bincount(GOLAY_CODE.decode(np.arange(1 << 23)))) == {2048}


def test_nearby_indices_match_decoded_word_and_neighbours():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    decoded = GOLAY_CODE.decode(words[:, None] ^ np.array(bit_masks(23, 1)))
    assert list(map(set, GOLAY_CODE.nearby_indices(words))) == list(map(set, decoded))
    assert {len(set(row)) for row in decoded} == {1, 6}


@pytest.mark.parametrize("distance, centres", [(2, 40), (3, 2)])
def test_fingerprints_within_hamming_distance_share_a_key(distance, centres):
    flip_masks = to_signed_int64(bit_masks(64, distance))
    for centre in np.random.default_rng(2).integers(-(2**63), 2**63 - 1, centres):
        fingerprints, keys = generate_fuzzy_keys(
            GOLAY_CODE, centre ^ flip_masks, distance
        )
        assert len(
            set(fingerprints[np.isin(keys, keys[fingerprints == centre])])
        ) == len(flip_masks)


@pytest.mark.parametrize(
    "distance, crowded_key", [(2, 1000), (2, 6), (1, 6), (3, 25), (0, 1)]
)
def test_connected_components_match_brute_force(spark, distance, crowded_key):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(250):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    df = table(spark, zip(to_signed_int64(set(fingerprints))), "fingerprint long")
    edges = find_near_duplicate_edges(df, distance, crowded_key)
    roots = dict(
        zip(
            *build_star_edges(
                *(
                    column.to_numpy().view(np.uint64)
                    for column in edges.toArrow().columns
                )
            )
        )
    )
    assert {f: roots.get(f, f) for f in fingerprints} == brute_force.close_groups(
        set(fingerprints), distance
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [random_text(rng, rng.choice([1, 2, 3, 50])) for _ in range(30)] + [
        random_text(rng, 40_000)
    ]
    words = random_text(rng, 600).split()
    for _ in range(40):
        words[rng.randrange(600)] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += ["A Copy\tof\nthis  TEXT"] * 40 + ["a copy of this text", "a b a b"]
    return EDGE_CASE_DOCS + list(enumerate(texts))


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = list(map(brute_force.close_groups(set(fingerprints), 2).get, fingerprints))
    memberships = [
        (group, row[0]) for group, row in zip(groups, rows) if row[0] is not None
    ]
    min_id_by_group = dict(sorted(memberships, reverse=True))
    return [
        (row[0], f, min_id_by_group.get(g))
        for row, f, g in zip(rows, to_signed_int64(fingerprints), groups)
    ], groups


def test_groups_match_brute_force(spark, rows):
    expected, groups = expected_groups(rows)
    assert len(set(groups)) < len({fingerprint for _, fingerprint, _ in expected})
    assert row_multiset(
        near_duplicate_groups(documents(spark, rows), crowded_key=4)
    ) == row_multiset(expected)


def test_near_dedup_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    expected, groups = expected_groups(rows)
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    doc_ids = [row.doc_id for row in deduped.collect()]
    assert deduped.columns == docs.columns and len(doc_ids) == len(set(groups))
    assert set(doc_ids) == {group_id for *_, group_id in expected}


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
