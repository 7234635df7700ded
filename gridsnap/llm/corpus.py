"""Shared helpers for corpus operators: table readers, document keys, text UDFs and spans."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridsnap.llm.arrays import SLICE_BYTES, text_slices
from gridsnap.session import ensure_parallelism
from gridsnap.sources.inputs import table_path

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

BatchFunction = Callable[[pa.Array], pa.Array]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a corpus directory, without repartitioning it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents table, with enough partitions to use all cores."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """Return a file's path in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def document_key() -> Column:
    """Build a non-null `key` that distinguishes different texts with the same `doc_id`.

    The digest is 64 bits because any number of rows may share an id, especially a null id.
    """
    return F.struct(*_key_parts()).cast(KEY_TYPE).alias("key")


def _key_parts() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long"), F.xxhash64("text")


def held_out() -> Column:
    """Flag rows in the holdout set, the 25% of ids excluded from model fitting."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is in `keys`, preserving all columns."""
    return docs.join(*_build_key_join_condition(docs, keys), "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `keys`, preserving all columns."""
    return docs.join(*_build_key_join_condition(docs, keys), "left_anti")


def _build_key_join_condition(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the aliased keys and the condition for joining them to `docs`.

    Key fields are compared separately because sorting by the whole struct would hash both texts in
    every comparison.
    """
    key_alias = unique_column_name(docs, "key")
    (doc_id, digest), right_key = _key_parts(), F.col(key_alias)
    condition = doc_id.eqNullSafe(right_key.doc_id) & (digest == right_key.digest)
    return keys.select(F.col("key").alias(key_alias)), condition


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def make_text_udf(
    make_batch_fn: Callable[[], BatchFunction],
    result_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null text column.

    `make_batch_fn` runs once per task and returns a function that maps a size-limited slice of
    texts to one result per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield batch_fn(texts[row_slice])

    return F.arrow_udf(process_batches, result_type)


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the `text` column in each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def merge_spans(ranges: DataFrame, key: Sequence[str] = ("key",)) -> DataFrame:
    """Merge each key's overlapping or adjacent [`start`, `end`) ranges into sorted `spans`."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.select(
        *key, "start", "end", (F.col("start") > prev_max_end).alias("opens")
    )
    span_id = F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    extent = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "extent"
    )
    spans = flagged.withColumn("span", span_id).groupBy(*key, "span").agg(extent)
    return spans.groupBy(*key).agg(
        F.sort_array(F.collect_list("extent")).alias("spans")
    )


def spans_or_empty(spans_col: str) -> Column:
    """Replace null span arrays, such as those from an outer join, with empty arrays."""
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
