"""Sequence packing by power-of-two decomposition.

Each document is split into maximum-length chunks, plus one chunk per set bit of the remaining
length. Each chunk is a separate training sequence, and sequences are bucketed by length, so none
crosses a document boundary or needs padding (Pouransari et al., "Dataset Decomposition", 2024).
Texts are tokenized once, and neither texts nor token ids are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridsnap.llm.corpus import iter_text_batches, sanitize_text
from gridsnap.llm.numbering import assign_global_ranks
from gridsnap.llm.tokens import TokenizerSpec
from gridsnap.session import work_folder

TOKEN_ID_DTYPE = np.dtype("<u4")

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "rank")
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    end_id: int = 0,
    output_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two-length sequences of up to `max_length`.

    Returns one row per sequence: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id` and `ids` (little-endian unsigned 32-bit integers). Sequence ids are
    consecutive from 0, ordered by ascending length and then by input order. Buckets are written as
    `length=<n>` partitions under `output_path`, which must not already exist and defaults to a new
    directory in the shared work folder. The returned DataFrame reads from that location.

    `end_id` is appended to every document, so a null or empty text yields one single-token sequence.
    Every input row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output. Very long texts are tokenized without truncation
    and span multiple sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = docs_df.sparkSession
    output_path = output_path or work_folder(spark, "buckets")
    chunk_partition = partial(
        _tokenize_and_chunk, TokenizerSpec.read(tokenizer_path), max_length, end_id
    )
    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
    chunks_df = texts_df.mapInArrow(chunk_partition, from_arrow_schema(_CHUNK_SCHEMA))
    chunks_df = chunks_df.withColumn("task", F.spark_partition_id())
    chunks_df.write.partitionBy("length").parquet(output_path, compression="zstd")
    numbered_df, _ = assign_global_ranks(
        spark.read.schema(chunks_df.schema).parquet(output_path), ["length", "task"]
    )
    return numbered_df.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.col("number").alias("sequence_id"),
        "ids",
    )


def batch_key(tokens_per_batch: int) -> Column:
    """Return a key that groups a bucket's consecutive sequences into `tokens_per_batch`-token batches.

    Only the first and last batch of a bucket may contain fewer tokens.
    """
    token_offset = F.col("sequence_id") * F.col("length")
    return F.struct(
        "length",
        F.call_function("div", token_offset, F.lit(tokens_per_batch)).alias("no"),
    )


def compute_chunk_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Return the chunk lengths for a document of `n_tokens` tokens, longest first."""
    n_full_chunks, remainder = divmod(n_tokens, max_length)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full_chunks + tail_lengths


def _tokenize_and_chunk(
    tokenizer: TokenizerSpec,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    bucket_counts = Counter()
    for batch in iter_text_batches(batches):
        chunks = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = np.append(encode(text), end_id).astype(TOKEN_ID_DTYPE)
            start = 0
            for length in compute_chunk_lengths(len(token_ids), max_length):
                chunk_bytes = token_ids[start : start + length].tobytes()
                chunks.append(
                    (
                        doc_id,
                        start,
                        length,
                        len(token_ids),
                        bucket_counts[length],
                        chunk_bytes,
                    )
                )
                bucket_counts[length] += 1
                start += length
        yield pa.record_batch(
            [list(column) for column in zip(*chunks)], schema=_CHUNK_SCHEMA
        )
