"""Apply one corpus operator to a Parquet table, and write the result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from gridsnap.files import path_exists
from gridsnap.llm.alignment import align_tokens, count_pairs
from gridsnap.llm.chat import format_conversations
from gridsnap.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from gridsnap.llm.instruct_format import INSTRUCT
from gridsnap.llm.language import fit_languages, identify_languages
from gridsnap.llm.packing import pack_documents
from gridsnap.llm.quality import QualityRules, assess_quality, drop_junk
from gridsnap.llm.resampling import (
    SamplingConfig,
    fit_importance_model,
    rank_by_importance,
    resample,
)
from gridsnap.llm.secret_scan import redact_secrets, scan_secrets
from gridsnap.llm.sharding import assign_shards, write_shards
from gridsnap.llm.simhash import drop_near_duplicates, near_duplicate_groups
from gridsnap.llm.suffix_dedup import remove_duplicate_substrings
from gridsnap.llm.template_compiler import ChatTemplate
from gridsnap.llm.token_bytes import ByteTokenizer
from gridsnap.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from gridsnap.llm.vector_search import quantise, top_inner_products
from gridsnap.session import build_session, scratch_scope, ensure_parallelism

Operator = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session(settings=dict(arguments.conf))
    if not path_exists(spark, arguments.input):
        raise SystemExit(f"Not found: {arguments.input}")
    if path_exists(spark, arguments.output):
        raise SystemExit(f"{arguments.output} already exists; name a new folder.")
    with scratch_scope(spark):
        result = arguments.operator(
            ensure_parallelism(spark.read.parquet(arguments.input)), arguments
        )
        arguments.write(result, arguments.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridsnap.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    key_value_opts = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, operator: Operator, report_help: str | None = None
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        sub.set_defaults(operator=operator, write=_write_table)
        sub.add_argument("input")
        sub.add_argument("output")
        sub.add_argument("--conf", **key_value_opts, help="a Spark setting")
        if report_help:
            sub.add_argument(
                "--report", action="store_true", help=f"write {report_help} instead"
            )
        return sub

    sub = add_command("chat", _format_chat)
    sub.add_argument(
        "--template", type=Path, help="a file to use instead of the built-in format"
    )
    sub.add_argument(
        "--controls", nargs="+", default=[], help="its strings to escape in texts"
    )
    sub.add_argument("--constant", **key_value_opts, help="a name that it uses")

    sub = add_command(
        "toxicity", _filter_toxicity, "each document's score and evidence"
    )
    sub.add_argument("--labels", required=True, help="a table of doc_id and toxic")
    sub.add_argument("--threshold", type=float, default=TOXICITY_THRESHOLD)

    sub = add_command("secrets", _mask_secrets, "each document's findings")
    sub.add_argument("--min-score", type=float, default=0.5)

    sub = add_command(
        "near-dedup", _near_dedup, "each document's fingerprint and group"
    )
    sub.add_argument("--shingle-words", type=int, default=3)
    sub.add_argument("--max-distance", type=int, default=2)

    sub = add_command("decontaminate", _decontaminate, "each document's hits")
    sub.add_argument("--benchmark", required=True, help="a table of item_id and text")
    sub.add_argument("--window-words", type=int, default=MatchConfig.window_words)
    sub.add_argument("--containment", type=float, default=MatchConfig.containment)

    add_command("repeats", _find_repeats).add_argument("--width", type=int, default=200)

    sub = add_command("language", _identify_language)
    sub.add_argument("--vocabulary", required=True, help="a tiktoken rank file")
    sub.add_argument(
        "--labelled", help="a table of text and lang to learn from (the input)"
    )

    sub = add_command(
        "quality", _filter_quality, "each document's measures and verdict"
    )
    sub.add_argument("--min-words", type=int, default=QualityRules.min_words)
    sub.add_argument("--deviations", type=float, default=QualityRules.deviations)

    sub = add_command("resample", _resample, "each document's weight, score and rank")
    sub.add_argument("--target", required=True, help="a table of the texts to resemble")
    sub.add_argument("--percent", type=int, default=SamplingConfig.percent)
    sub.add_argument("--min-words", type=int, default=SamplingConfig.min_words)
    sub.add_argument("--seed", type=int, default=SamplingConfig.seed)

    sub = add_command(
        "align", _align, "each linked pair of ids with its number of documents"
    )
    sub.add_argument(
        "--tokenizers", nargs=2, required=True, help="byte-level BPE or SentencePiece"
    )

    sub = add_command("search", _search)
    sub.add_argument("--queries", required=True, help="a table of vec_id and embedding")
    sub.add_argument(
        "--exclude-self", action="store_true", help="never find a query's own id"
    )
    sub.add_argument("-k", type=int, default=5)

    sub = add_command("pack", _pack)
    sub.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    sub.add_argument("--max-length", type=int, default=1024)
    sub.add_argument("--end-id", type=int, default=0)

    sub = add_command("shard", _shard)
    sub.set_defaults(write=write_shards)
    sub.add_argument("--shards", type=int, required=True)
    sub.add_argument(
        "--order", nargs="+", default=["doc_id"], help="columns that identify a row"
    )
    sub.add_argument("--seed", type=int, default=0)
    return parser


def _format_chat(turns: DataFrame, arguments: Namespace) -> DataFrame:
    """Apply a chat template to conversations and compute their loss spans."""
    template = INSTRUCT
    if arguments.template:
        source = arguments.template.read_text(encoding="utf-8")
        template = ChatTemplate(source, arguments.controls, dict(arguments.constant))
    return format_conversations(turns, template)


def _filter_toxicity(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones."""
    model = fit_toxicity_model(docs, docs.sparkSession.read.parquet(arguments.labels))
    if arguments.report:
        return score_toxicity(docs, model)
    return drop_toxic(docs, model, arguments.threshold)


def _mask_secrets(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Mask the credentials in all documents."""
    if arguments.report:
        return scan_secrets(docs, arguments.min_score)
    return redact_secrets(docs, arguments.min_score, length_column="n_chars")


def _near_dedup(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    operator = near_duplicate_groups if arguments.report else drop_near_duplicates
    return operator(docs, arguments.shingle_words, arguments.max_distance)


def _decontaminate(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    operator = find_contamination if arguments.report else drop_contaminated
    config = MatchConfig(arguments.window_words, containment=arguments.containment)
    return operator(docs, docs.sparkSession.read.parquet(arguments.benchmark), config)


def _find_repeats(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """List each document's duplicate byte ranges and its deduplicated content."""
    return remove_duplicate_substrings(docs, arguments.width)


def _identify_language(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Identify each document's language."""
    labelled = (
        docs.sparkSession.read.parquet(arguments.labelled)
        if arguments.labelled
        else docs
    )
    return identify_languages(docs, fit_languages(labelled, arguments.vocabulary))


def _filter_quality(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Drop documents that are short, repetitive or perplexity outliers."""
    rules = QualityRules(arguments.min_words, deviations=arguments.deviations)
    return (assess_quality if arguments.report else drop_junk)(docs, rules)


def _resample(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Sample a fraction of the documents, weighted by similarity to a target corpus."""
    model = fit_importance_model(docs, docs.sparkSession.read.parquet(arguments.target))
    config = SamplingConfig(arguments.percent, arguments.min_words, arguments.seed)
    return (rank_by_importance if arguments.report else resample)(docs, model, config)


def _align(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Align the tokens that two tokenizers produce for each document."""
    aligned = align_tokens(docs, *map(ByteTokenizer.read, arguments.tokenizers))
    return count_pairs(aligned) if arguments.report else aligned


def _search(embeddings: DataFrame, arguments: Namespace) -> DataFrame:
    """Find each query's top-k embeddings by inner product."""
    queries, vectors = (
        df.select("vec_id", quantise("embedding").alias("vector"))
        for df in (embeddings.sparkSession.read.parquet(arguments.queries), embeddings)
    )
    return top_inner_products(queries, vectors, arguments.k, arguments.exclude_self)


def _pack(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Tokenize documents and pack them into sequences of token ids."""
    return pack_documents(
        docs, arguments.tokenizer, arguments.max_length, arguments.end_id
    )


def _shard(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Shuffle any table deterministically into one directory per shard."""
    return assign_shards(rows, arguments.shards, arguments.order, arguments.seed)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression="zstd")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
