"""Format conversations for fine-tuning, with a loss mask over the text.

A template is compiled once (see `template_compiler`), and tasks run the resulting closures. Turns
are shuffled once, by conversation. A conversation that exceeds the turn or byte limit is instead
numbered by a range sort and rendered in parts, so that it need not fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridsnap.llm.corpus import sanitize_text
from gridsnap.llm.numbering import assign_row_numbers
from gridsnap.llm.template_compiler import ChatTemplate, Turn
from gridsnap.operators.joins import lookup
from gridsnap.session import stored

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    turns_per_part: int = 4096,
    bytes_per_part: int = 8 << 20,
) -> DataFrame:
    """Render each conversation from its (`conv_id`, `turn`, `role`, `text`) rows in `turn` order.

    Returns `conv_id`, `part`, `n_parts`, the formatted `text` and `loss_spans`, the code point
    ranges that the template marks as generated. A conversation with at most `turns_per_part` turns
    and `bytes_per_part` bytes of roles and texts produces one row; a longer one is split into parts
    that concatenate to its full text. Turns are never split, so the last turn of a part may push it
    over the byte limit.

    Null roles and texts are treated as empty, null turns sort last, and rows with a null `conv_id`
    form one conversation. Ties on `turn` are broken by role and text, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(messages: pa.Array, offsets: pa.Array, totals: pa.Array) -> pa.Array:
        parts = zip(messages, offsets.to_pylist(), totals.to_pylist())
        rendered = [
            template.render(
                Turn(message["role"], message["text"], position, total)
                for position, message in enumerate(part.as_py(), offset)
            )
            for part, offset, total in parts
        ]
        return pa.array(rendered, _RENDERED_TYPE)

    parts = _group_turns_into_parts(turns, turns_per_part, bytes_per_part)
    parts = parts.withColumn("rendered", render("messages", "skipped", "total"))
    return parts.select("conv_id", "part", "n_parts", "rendered.*")


def _group_turns_into_parts(
    turns: DataFrame, turns_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Return one row per conversation `part`, with its sorted `messages`.

    `skipped` is the offset of the part's first turn, and `total` is the conversation's turn count.
    """
    turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    ).withColumn("size", F.octet_length("role").cast("long") + F.octet_length("text"))
    messages = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("messages")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("conv_id").agg(F.count("*").alias("total"), messages)
        return grouped.selectExpr("*", "0L AS skipped", "0L AS part", "1L AS n_parts")

    is_long = (F.count("*") > turns_per_part) | (F.sum("size") > bytes_per_part)
    long_convs = turns.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long")
    long_convs = stored(long_convs.select("conv_id"), "long-conversations")
    if long_convs.isEmpty():
        return group_as_single_part(turns)

    indexed_turns = _with_position_and_total(
        lookup(turns, long_convs, ["conv_id"]), _TURN_ORDER, "position", "total"
    )
    offsets = _compute_part_offsets(indexed_turns, turns_per_part, bytes_per_part)
    part_starts = offsets.where(F.col("position") == F.col("skipped")).drop("position")
    split_convs = lookup(indexed_turns, offsets, ["conv_id", "position"]).groupBy(
        "conv_id", "skipped", "total"
    )
    parts = _with_position_and_total(part_starts, ["skipped"], "part", "n_parts")
    split_convs = lookup(split_convs.agg(messages), parts, ["conv_id", "skipped"])
    return group_as_single_part(
        lookup(turns, long_convs, ["conv_id"], "left_anti")
    ).unionByName(split_convs)


def _with_position_and_total(
    df: DataFrame, order_by: Sequence[str], position_col: str, total_col: str
) -> DataFrame:
    """Add each row's zero-based position in its conversation, and the conversation's row count."""
    numbered = assign_row_numbers(df, ["conv_id", *order_by])[0].select(
        "row.*", "number"
    )
    aggregates = (F.min("number").alias("first"), F.count("*").alias(total_col))
    joined = lookup(numbered, numbered.groupBy("conv_id").agg(*aggregates), ["conv_id"])
    return joined.withColumn(position_col, F.col("number") - F.col("first")).drop(
        "number", "first"
    )


def _compute_part_offsets(
    indexed_turns: DataFrame, turns_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Map each turn's `position` to its part's start offset (`skipped`), without reading any text.

    Conversations are chunked by turn count, and each chunk is then split by cumulative byte size.
    """
    chunks = indexed_turns.withColumn(
        "stretch", F.floor(F.col("position") / turns_per_part)
    )
    running_bytes = F.sum("size").over(
        Window.partitionBy("conv_id", "stretch").orderBy("position")
    )
    parts = chunks.withColumn(
        "piece", F.floor((running_bytes - F.col("size")) / bytes_per_part)
    )
    offset = F.min("position").over(Window.partitionBy("conv_id", "stretch", "piece"))
    return stored(
        parts.select("conv_id", "position", offset.alias("skipped")), "part-starts"
    )
