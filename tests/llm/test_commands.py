"""Tests for the corpus CLI. All texts, chat turns, insults and credentials are synthetic."""

from __future__ import annotations

import random
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridsnap.llm.cli import main
from gridsnap.llm.corpus import tokenizer_file
from gridsnap.llm.queries import (
    ALIGNED_TOKENIZERS,
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
)
from tests.llm.builders import random_text


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / f"table-{i}") for i in count())


@pytest.fixture
def saved(paths):
    def write_parquet(**columns) -> str:
        pq.write_table(pa.table(columns), path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, paths):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main([command, input_path, output_path := next(paths), *options])
        return output_path

    return run_command


def read(path: str, *columns: str) -> list[tuple]:
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_cleaning_commands_can_be_chained(saved, run):
    texts = [
        "one of two copies",
        "One of two copies",
        "the leaked answer",
        'pwd = "n0t!real"',
    ]
    docs = run(
        "near-dedup", saved(doc_id=[1, 2, 3, 4], text=texts, source=list("abcd"))
    )
    docs = run(
        "decontaminate", docs, "--benchmark", saved(item_id=[1], text=["leaked answer"])
    )
    expected = [(1, texts[0], "a"), (4, 'pwd = "[SECRET]"', "d")]
    assert read(run("secrets", docs), "doc_id", "text", "source") == expected
    report = read(run("secrets", docs, "--report"), "doc_id", "findings")
    assert [len(findings) for _, findings in report] == [0, 1]


def test_toxicity_drops_toxic_documents(saved, run):
    rng, ids = random.Random(1), list(range(60))
    docs = saved(
        doc_id=ids, text=[random_text(rng, 30) + " grumf" * (n % 4 == 0) for n in ids]
    )
    labels = saved(doc_id=ids[:50], toxic=[int(n % 4 == 0) for n in ids[:50]])
    assert read(run("toxicity", docs, "--labels", labels), "doc_id") == [
        (n,) for n in ids if n % 4
    ]


def test_sequences_are_packed_and_sharded(saved, run):
    docs = saved(doc_id=[1], text=["a b c d e f"])
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    sequences = run("pack", docs, "--tokenizer", tokenizer)
    shards = run("shard", sequences, "--shards", "2", "--order", "doc_id", "start")
    assert read(shards, "start", "length") == [(0, 4), (4, 2), (6, 1)]
    assert read(shards, "shard", "slot") == [(0, 0), (0, 1), (1, 0)]


def test_chat_renders_template_file(saved, run, tmp_path):
    template_path = tmp_path / "template.txt"
    template_path.write_text("{% for m in messages %}{{ m.text }}{{ end }}{% endfor %}")
    turns = saved(
        conv_id=[1, 1], turn=[1, 0], role=["assistant", "user"], text=["b", "a<e>"]
    )
    options = [
        "--template",
        str(template_path),
        "--controls",
        "<e>",
        "--constant",
        "end=<e>",
    ]
    assert read(run("chat", turns, *options), "text") == [(r"a<\e><e>b<e>",)]


def test_repeats_removes_duplicate_substrings(saved, run):
    docs = saved(doc_id=[1, 2], text=["1 shared 2", "3 shared 4"])
    assert read(run("repeats", docs, "--width", "5"), "kept") == [(b"12",), (b"34",)]


def test_language_predicts_document_language(saved, run):
    docs = saved(
        doc_id=[1, 2, 3],
        text=["the house", "das Haus", "Haus"],
        lang=["en", "de", None],
    )
    predictions = run(
        "language", docs, "--vocabulary", tokenizer_file(LANGUAGE_VOCABULARY)
    )
    assert read(predictions, "doc_id", "lang_pred") == [(1, "en"), (2, "de"), (3, "de")]


def test_quality_drops_short_documents(saved, run):
    docs = saved(doc_id=[1, 2], text=[random_text(random.Random(1), 80), "too short"])
    assert read(run("quality", docs), "doc_id") == [(1,)]


def test_resample_selects_documents_similar_to_target(saved, run):
    texts = ["stars and moons " * 9000] + [
        f"pots and pans {n} " * 9000 for n in range(3)
    ]
    docs = saved(doc_id=[1, 2, 3, 4], text=texts)
    target = saved(text=["stars and moons " * 9000])
    assert read(run("resample", docs, "--target", target), "doc_id") == [(1,)]


def test_align_counts_links_and_reports_token_pairs(saved, run):
    docs = saved(doc_id=[1, 2], text=["the the", "the"])
    options = ["--tokenizers", *map(tokenizer_file, ALIGNED_TOKENIZERS)]
    assert read(run("align", docs, *options), "doc_id", "n_links") == [(1, 2), (2, 1)]
    assert read(run("align", docs, *options, "--report"), "documents", "is_best") == [
        (2, True)
    ]


def test_search_returns_nearest_neighbor(saved, run):
    vectors = saved(vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 1.0]])
    queries = saved(vec_id=[2], embedding=[[0.25, 0.5]])
    neighbors = run("search", vectors, "--queries", queries, "-k", "1")
    assert read(neighbors, "query_id", "vec_id", "score") == [(2, 2, 128 * 256)]


def test_rejects_existing_output_and_missing_input(spark, saved, paths):
    docs = saved(doc_id=[1], text=["stays"])
    for input_path, output_path in ((docs, docs), (next(paths), next(paths))):
        with pytest.raises(SystemExit, match="already exists|Not found"):
            main(["secrets", input_path, output_path])
    assert read(docs, "text") == [("stays",)]
