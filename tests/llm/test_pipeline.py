"""Pipeline tests on a synthetic corpus with known cases. Toxic terms and credentials are fake."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from gridsnap.llm.corpus import tokenizer_file
from gridsnap.llm.packing import TOKEN_ID_DTYPE
from gridsnap.llm.queries import PACKING_TOKENIZER
from gridsnap.session import shared_folder
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    random_text,
    table,
)

RNG = random.Random(1)
BENCHMARK_ITEM = random_text(RNG, 25)
CLEAN_DOCS = [(doc_id, random_text(RNG, 300)) for doc_id in range(80)]
TOXIC_DOCS = [
    (doc_id, f"{random_text(RNG, 50)} grumf {random_text(RNG, 50)}")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].upper())]
CONTAMINATED_DOC = (300, f"{random_text(RNG, 100)} {BENCHMARK_ITEM}")
DOC_WITH_SECRET = (400, f'{random_text(RNG, 30)} pwd = "n0t!real"')


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, DOC_WITH_SECRET],
    )
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:15]
    ]
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text")),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_packed_sequences_decode_to_cleaned_corpus(spark, folder):
    tokens_by_doc = {}
    for chunk in sorted(run(spark, folder).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = dict(
        [
            *CLEAN_DOCS,
            (DOC_WITH_SECRET[0], DOC_WITH_SECRET[1].replace("n0t!real", "[SECRET]")),
        ]
    )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    assert shared_dir.is_dir() and not list(shared_dir.glob("gridsnap-secret_scans-*"))


def test_rejects_existing_output_path(spark, folder):
    with pytest.raises(FileExistsError):
        run(spark, folder, output=folder)


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, folder, name, stage):
    docs = documents(spark, EDGE_CASE_DOCS)
    expected = EDGE_CASE_DOCS
    if name == "simhash_near_dedup":
        expected = set(EDGE_CASE_DOCS) - {(-1, None), (-2, "")}
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes and row_multiset(
        result.select("doc_id", "text")
    ) == row_multiset(expected)


def test_stages_process_long_text_without_truncation(spark, folder):
    long_text = random_text(random.Random(2), 250_000, "ka lo mi")
    suffixes = ["", " grumf" * 40, " ", f" {BENCHMARK_ITEM}", ' pwd = "n0t!real"']
    docs = documents(
        spark, [(1000 + n, long_text + suffix) for n, suffix in enumerate(suffixes)]
    )
    training_docs = documents(spark, CLEAN_DOCS + TOXIC_DOCS)
    stages = dict(STAGES)

    def get_output_suffixes(stage_name, df=docs):
        result = (
            stages[stage_name](spark, df, folder)
            .where("doc_id >= 1000")
            .orderBy("doc_id")
        )
        return [row.text.removeprefix(long_text) for row in result.collect()]

    assert (
        get_output_suffixes("toxicity", docs.union(training_docs))
        == suffixes[:1] + suffixes[2:]
    )
    assert get_output_suffixes("simhash_near_dedup") == [""]
    assert (
        get_output_suffixes("benchmark_decontamination") == suffixes[:3] + suffixes[4:]
    )
    assert get_output_suffixes("secret_scans") == [*suffixes[:4], ' pwd = "[SECRET]"']
    chunks = sorted(
        stages["packing"](spark, docs.where("doc_id = 1000"), folder).collect()
    )
    token_ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks), TOKEN_ID_DTYPE
    ).tolist()
    assert (
        Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).decode(token_ids[:-1])
        == long_text
    )


def test_final_stage_packs_all_edge_case_rows(spark, folder):
    chunks = STAGES[-1][1](spark, documents(spark, EDGE_CASE_DOCS), folder)
    assert row_multiset(chunks.where("start = 0").select("doc_id")) == row_multiset(
        row[:1] for row in EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
