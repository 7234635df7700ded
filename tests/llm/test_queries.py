"""Corpus queries on a full sample dataset, checked against brute force, SQL or held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridsnap.llm import queries, sql
from gridsnap.llm.corpus import tokenizer_file
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.builders import row_multiset


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return read(folder, "documents", "doc_id", "text")


def read(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_conversation_audits(spark, folder):
    conversations, expected = {}, []
    rows = read(folder, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, *turn in sorted(rows):
        conversations.setdefault(conv_id, []).append(turn)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert row_multiset(
        queries.conversation_audits(spark, folder).drop("formatted_chars")
    ) == row_multiset(expected)


def test_toxicity_scores(spark, sample_dir):
    labels = dict(read(sample_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    confusion_matrix = row_multiset(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_predicted_languages(spark, folder):
    languages = dict(read(folder, "documents", "doc_id", "lang"))
    held_out_rows = [
        row
        for row in queries.predicted_languages(spark, folder).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out_rows} == set(filter(is_held_out, languages))
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_secret_spans(spark, sample_dir):
    expected = []
    for doc_id, text in read(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force.pattern_spans(text, whole=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert any(row[1] for row in expected)
    assert row_multiset(
        queries.secret_spans(spark, sample_dir).drop("spans")
    ) == row_multiset(expected)


def test_simhash_groups(spark, folder, docs):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    groups = brute_force.close_groups(set(fingerprints.values()), 2)
    min_id_by_group = {
        groups[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_group[groups[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert row_multiset(queries.simhash_groups(spark, folder)) == row_multiset(expected)


def test_packed_pieces(spark, folder, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in docs
    }
    next_start = dict.fromkeys(tokens_by_doc, 0)
    for chunk in sorted(queries.packed_pieces(spark, folder).collect()):
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            next_start[chunk.doc_id],
            len(token_ids),
            0,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        next_start[chunk.doc_id] += chunk.length
    assert next_start == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_nearest_vectors(spark, folder):
    embeddings = read(folder, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force.top_k_dot_products(
        [v for v in vectors if v[0] % 50 == 0], vectors, 5
    )
    assert row_multiset(queries.nearest_vectors(spark, folder)) == row_multiset(
        expected
    )


def test_benchmark_overlap(spark, folder, docs):
    overlaps = brute_force.contamination(
        docs, read(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            sum(end - start for start, end in spans),
            len(items),
            sha256(",".join(items)),
            bool(spans),
        )
        for doc_id, num_words, spans, items in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(queries.benchmark_overlap(spark, folder)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.nearest_vectors, sql.NEAREST_VECTORS_SQL, id="vectors"),
        pytest.param(
            queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL, id="benchmark"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert (
        assert_matches_sql(query(spark, sample_dir).toArrow(), statement, sample_dir)
        > 0
    )


def test_repeated_passages(spark, folder, docs):
    expected = [
        (
            doc_id,
            size,
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            sha256(deduped_text),
        )
        for doc_id, size, removed_spans, deduped_text in brute_force.find_repeated_spans(
            docs, 200
        )
    ]
    assert any(row[2] for row in expected)
    assert row_multiset(queries.repeated_passages(spark, folder)) == row_multiset(
        expected
    )


def test_shuffled_shards(spark, folder, docs):
    assignments = queries.shuffled_shards(spark, folder)
    payloads = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload), "rows", None)
        for doc_id, payload in payloads
    ]
    assert row_multiset(assignments.drop("shard", "slot")) == row_multiset(expected)
    assert row_multiset(assignments.select("slot", "shard")) == row_multiset(
        divmod(n, 40) for n in range(len(docs))
    )


def test_token_alignments(spark, folder, docs):
    expected = brute_force.alignments(
        docs, *map(tokenizer_file, queries.ALIGNED_TOKENIZERS)
    )
    assert row_multiset(queries.token_alignments(spark, folder)) == row_multiset(
        expected
    )


def test_importance_ranks(spark, folder, docs):
    target_texts = [text for (text,) in read(folder, "benchmark", "text")]
    expected = brute_force.importance_ranks(docs, target_texts)
    assert any(row[-1] for row in expected)
    assert row_multiset(queries.importance_ranks(spark, folder)) == row_multiset(
        expected
    )


def test_quality_verdicts(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    texts = read(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.text_quality_metrics(text)) for doc_id, text in texts
    ]
    assert row_multiset(row[:7] for row in verdicts) == row_multiset(expected)
    assert not any(row.kept for row in verdicts if row.base_failed)
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    low_quality_pass_rate, high_quality_pass_rate = (
        np.mean(
            [
                row.kept
                for row in verdicts
                if labels.get(row.doc_id) == label and not row[6]
            ]
        )
        for label in (0, 1)
    )
    assert (
        high_quality_pass_rate > 0.95
        and low_quality_pass_rate < high_quality_pass_rate - 0.1
    )
