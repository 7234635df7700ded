"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains the `labels` and `benchmark` tables. All stages but the last preserve the input columns.

Null text is treated as empty, and rows with null ids get no special handling. Duplicate rows are
removed by the second stage, extra columns pass through unchanged regardless of their names, and
empty input produces empty output. No stage truncates long texts, so content at the very end of a
document is still processed.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gridsnap.files import path_exists
from gridsnap.llm.corpus import held_out, read_corpus_table, tokenizer_file
from gridsnap.llm.decontamination import drop_contaminated
from gridsnap.llm.packing import pack_documents
from gridsnap.llm.queries import PACKING_TOKENIZER, with_checksums
from gridsnap.llm.secret_scan import redact_secrets
from gridsnap.llm.simhash import drop_near_duplicates
from gridsnap.llm.toxicity import drop_toxic, fit_toxicity_model
from gridsnap.session import (
    build_session,
    scratch_scope,
    ensure_parallelism,
    stored,
    work_folder,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours; keep empty ones."""
    docs = ensure_parallelism(docs)
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=2
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty documents are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` for the affected documents. No rows are dropped."""
    return redact_secrets(ensure_parallelism(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of token ids. An empty document yields only its end token."""
    return with_checksums(
        pack_documents(ensure_parallelism(docs), tokenizer_file(PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    The sequences are written to and read back from `output`, which must not exist yet and defaults
    to a path in the shared directory. Intermediate tables are deleted at the end.
    """
    output = output or work_folder(spark, "sequences")
    if path_exists(spark, output):
        raise FileExistsError(output)
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_scope(spark):
        docs = read_corpus_table(spark, sf_dir, "documents")
        for name, stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir), name)
        sequences = packing_stage(spark, docs, sf_dir)
        sequences.write.parquet(output, compression="zstd")
    return spark.read.schema(sequences.schema).parquet(output)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus folder into training sequences.")
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
