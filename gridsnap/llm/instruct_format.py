"""A losslessly parseable instruction format, with an audit for formatted conversations."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from gridsnap.llm.template_compiler import ChatTemplate

CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[/ROLE]",
    "[ANS]",
)

TEMPLATE_SOURCE = """
{{- bos }}
{%- for message in messages %}
    {%- if message.role == 'system' %}
        {{- '[SYS]' + message.text + '[/SYS]' }}
    {%- elif message.role == 'user' %}
        {{- '[INST]' + message.text + '[/INST]' }}
    {%- elif message.role == 'assistant' -%}
        [ANS]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
    {%- else %}
        {{- '[ROLE]' + message.role + '[/ROLE]' + message.text + eos }}
    {%- endif %}
{%- endfor -%}
"""

INSTRUCT = ChatTemplate(TEMPLATE_SOURCE, CONTROL_TOKENS, {"bos": "<s>", "eos": "</s>"})

_ROLES = {"[SYS]": "system", "[INST]": "user", "[ANS]": "assistant"}
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered by `INSTRUCT`, yielding a (role, text) pair for each turn."""
    segments = _CONTROL_TOKEN_PATTERN.split(text)
    role = None
    for control_token, content in zip(
        segments[1::2], map(INSTRUCT.escaper.unescape, segments[2::2])
    ):
        if control_token == "[ROLE]":
            role = content
        elif control_token in _ROLES or control_token == "[/ROLE]":
            yield _ROLES.get(control_token, role), content


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation audit metrics using only the output of `format_conversations`.

    `turns_sha256` hashes the role and text of all `n_turns` turns, with a newline after each value.
    `loss_chars` and `loss_sha256` are the length and hash of the unescaped text in the loss spans.
    Hashing is sequential, so the parts of a multi-part conversation are streamed in order through
    a single task. Single-part conversations are audited without a shuffle.
    """
    schema = pa.schema(
        {
            "conv_id": to_arrow_type(formatted_df.schema["conv_id"].dataType),
            **_AUDIT_FIELDS,
        }
    )
    single_part_df = formatted_df.where(F.col("n_parts") == 1)
    multi_part_df = formatted_df.where(F.col("n_parts") > 1)
    sorted_parts_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    single_part_audit_df, multi_part_audit_df = (
        parts_df.mapInArrow(partial(_audit_batches, schema), from_arrow_schema(schema))
        for parts_df in (single_part_df, sorted_parts_df)
    )
    return single_part_audit_df.union(multi_part_audit_df)


def _audit_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
    audits = (
        _audit_conversation(*conversation)
        for conversation in groupby(parts, lambda p: p["conv_id"])
    )
    while rows := list(islice(audits, 4096)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _audit_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCT.escaper.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return {"conv_id": conv_id, **dict(zip(_AUDIT_FIELDS, values))}
