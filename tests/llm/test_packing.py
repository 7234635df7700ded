"""Tokenization and packing of token ids into chunks with power-of-two lengths."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsnap.llm.corpus import tokenizer_file
from gridsnap.llm.packing import (
    TOKEN_ID_DTYPE,
    batch_key,
    pack_documents,
    compute_chunk_lengths,
)
from gridsnap.llm.tokens import TokenizerSpec
from tests.llm.builders import EDGE_CASE_DOCS, row_multiset, documents, random_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "\x1c", "'s", "'LL", "<|endoftext|>", "12"]
)


@pytest.fixture(scope="module")
def encoders():
    spec = TokenizerSpec.read(tokenizer_file(BYTE_LEVEL))
    assert spec.ranks is not None
    return spec.encoder(), spec.general_encoder()


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(parts=st.lists(st.text(max_size=8) | EDGE_CASE_FRAGMENTS))
def test_fast_encoder_matches_general_encoder(encoders, parts):
    fast_encoder, general_encoder = encoders
    assert (
        fast_encoder("".join(parts)).tolist()
        == general_encoder("".join(parts)).tolist()
    )


def test_fast_encoder_handles_long_whitespace_run(encoders):
    fast_encoder, general_encoder = encoders
    text = "\n" * 1_100_000 + "x"
    assert np.array_equal(fast_encoder(text), general_encoder(text))


@pytest.mark.parametrize(
    "tokens, lengths",
    [(1, [1]), (7, [4, 2, 1]), (8, [8]), (9, [8, 1]), (30, [8, 8, 8, 4, 2])],
)
def test_chunk_lengths_follow_binary_decomposition(tokens, lengths):
    assert compute_chunk_lengths(tokens, 8) == lengths


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_packs_each_token_into_exactly_one_sequence(spark, tmp_path, name):
    rng = random.Random(1)
    rows = EDGE_CASE_DOCS + list(
        enumerate(random_text(rng, num_words) for num_words in (*range(40), 20_000))
    )
    packed = pack_documents(
        documents(spark, rows), tokenizer_file(name), 64, 5, f"{tmp_path}/out"
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        token_ids, start = (
            tokenizer.encode(text or "", add_special_tokens=False).ids + [5],
            0,
        )
        while start < len(token_ids):
            length = max(
                n for n in (1, 2, 4, 8, 16, 32, 64) if start + n <= len(token_ids)
            )
            chunk_bytes = np.array(
                token_ids[start : start + length], TOKEN_ID_DTYPE
            ).tobytes()
            expected.append((doc_id, start, length, len(token_ids), chunk_bytes))
            start += length
    assert row_multiset(packed.drop("sequence_id")) == row_multiset(expected)

    sequence_ids, lengths = zip(
        *sorted(packed.select("sequence_id", "length").collect())
    )
    assert list(sequence_ids) == list(range(len(expected))) and list(lengths) == sorted(
        lengths
    )
    assert {p.name for p in tmp_path.glob("out/length=*")} == {
        f"length={n}" for n in lengths
    }
    batches = (
        packed.groupBy(batch_key(128)).agg(F.sum("length").alias("tokens")).collect()
    )
    assert max(batch.tokens for batch in batches) == 128
    assert sum(batch.tokens < 128 for batch in batches) <= 2 * len(set(lengths))


def test_empty_input_and_invalid_max_length(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_file(BYTE_LEVEL)).collect() == []
    )
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, []), tokenizer_file(BYTE_LEVEL), max_length=1000
        )
