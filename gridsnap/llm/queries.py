"""Queries that run each operator on a corpus directory and reduce large outputs to digests.

A corpus directory contains `documents.parquet` and, where needed, `labels.parquet`,
`benchmark.parquet`, `embeddings.parquet` and `conversations.parquet`. The results are small enough
to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsnap.llm.alignment import align_tokens, count_pairs, groups_digest, score_links
from gridsnap.llm.chat import format_conversations
from gridsnap.llm.corpus import (
    total_span_length,
    held_out,
    read_corpus_table,
    read_documents,
    tokenizer_file,
)
from gridsnap.llm.decontamination import find_contamination
from gridsnap.llm.instruct_format import INSTRUCT, audit_formatted
from gridsnap.llm.language import fit_languages, identify_languages
from gridsnap.llm.packing import pack_documents
from gridsnap.llm.quality import assess_quality
from gridsnap.llm.resampling import fit_importance_model, rank_by_importance
from gridsnap.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from gridsnap.llm.sharding import assign_shards
from gridsnap.llm.simhash import near_duplicate_groups
from gridsnap.llm.suffix_dedup import remove_duplicate_substrings
from gridsnap.llm.text_shape import TEXT_METRICS
from gridsnap.llm.token_bytes import ByteTokenizer
from gridsnap.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from gridsnap.llm.vector_search import quantise, top_inner_products
from gridsnap.session import stored

PACKING_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
RECORD_OVERHEAD = 16


def conversation_audits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation in the instruction format and report what can be parsed back."""
    return audit_conversations(read_corpus_table(spark, sf_dir, "conversations"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Run the same audit as `conversation_audits` on any DataFrame of turns."""
    return audit_formatted(format_conversations(turns, INSTRUCT))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training labels and return each document's toxicity score and evidence."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "evidence"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise secrets per document: counts and a digest of pattern matches, plus all `spans`.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """

    def to_span(finding: Column) -> Column:
        start = (finding.start - finding.lead).alias("start")
        rank = F.array_position(F.lit(list(KINDS)), finding.kind).alias("rank")
        return F.struct(
            start, rank, finding.end.alias("end"), finding.kind.alias("kind")
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    scanned = scan_secrets(read_documents(spark, sf_dir))
    return scanned.withColumn(
        "findings", F.sort_array(F.transform("findings", to_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids, one chunk per sequence."""
    chunks = pack_documents(
        read_documents(spark, sf_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with the CRC-32 of their token ids and their sequence offset."""
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each id divisible by 50, find the top 5 other quantised embeddings by inner product."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("hit").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, sf_dir), width=200).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shuffled shards whose row counts differ by at most one.

    Changing the shard count reassigns nearly all rows, so `grown_shard` is null.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, 40, order=records.columns).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training documents and predict each document's language."""
    docs = read_documents(spark, sf_dir)
    model = fit_languages(docs.where(~held_out()), tokenizer_file(LANGUAGE_VOCABULARY))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    a, b = (ByteTokenizer.read(tokenizer_file(name)) for name in ALIGNED_TOKENIZERS)
    aligned = stored(align_tokens(read_documents(spark, sf_dir), a, b), "aligned")
    pair_counts = stored(count_pairs(aligned), "pairs")
    scored = score_links(
        aligned.withColumn("groups_sha256", groups_digest()), pair_counts
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and rank the sampled 25%."""
    docs = read_documents(spark, sf_dir)
    model = fit_importance_model(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return rank_by_importance(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity bounds."""
    results = assess_quality(read_documents(spark, sf_dir))
    return results.select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        "reason",
        "perplexity",
        "lower",
        "upper",
    )
