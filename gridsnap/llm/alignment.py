"""Token alignment between two tokenizers, and corpus statistics for the aligned token ID pairs.

Both tokenizers segment the same bytes. Their shared token boundaries split a text into groups,
and two tokens are linked if their byte spans overlap. Cross-model distillation needs the groups,
and transferring embeddings to another vocabulary needs each ID's most frequent counterpart.

Alignment is a single scan with no shuffle (see `diagonals`). Only the per-task counts of ID pairs
are shuffled (see `key_sums`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    struct_array,
)
from gridsnap.llm.corpus import BatchFunction, make_text_udf, sanitize_text
from gridsnap.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    compute_alignment_path,
    get_linked_token_positions,
)
from gridsnap.llm.key_sums import (
    MAX_BROADCAST_KEYS,
    KeyBags,
    count_keys,
    make_sliced_udf,
    sum_values,
)
from gridsnap.llm.token_bytes import ByteTokenizer
from gridsnap.llm.tokens import Encode

_ID_DTYPE = np.dtype("<u4")
_ID_BITS = 8 * _ID_DTYPE.itemsize
_ALIGNED_TYPE = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, "
    "a_ids: binary, b_ids: binary, path: binary>"
)
_TOKEN_COLUMNS = ("a_ids", "b_ids", "path")

# Lists are faster to iterate over, but use several times the memory of an array.
_MAX_LIST_LENGTH = 1 << 18

# A text's token IDs and the end byte offset of each token.
_Tokenization = tuple[np.ndarray, np.ndarray]


def align_tokens(docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Tokenize each full text with `a` and `b`, returning its `doc_id`, tokens and alignment.

    `a_ids` and `b_ids` hold little-endian 32-bit IDs. `path` has one byte per link, in order: 1 if
    only the A token ends there, 2 if only the B token does, and 3 if both do, which ends a group.
    `n_a`, `n_b`, `n_groups` and `n_links` are the corresponding counts.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Very long texts are not chunked, so time and memory grow with text length. Each input
    row produces one output row, including duplicates and rows with a null ID. Other columns are
    ignored, and empty input produces an empty DataFrame.
    """

    def make_batch_function() -> BatchFunction:
        return partial(
            _align_texts,
            [(tokenizer.encoder(), tokenizer.pieces) for tokenizer in (a, b)],
        )

    aligned_col = make_text_udf(make_batch_function, _ALIGNED_TYPE)(
        sanitize_text()
    ).alias("aligned")
    return docs.select("doc_id", aligned_col).select("doc_id", "aligned.*")


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the `documents` in which each (`a_id`, `b_id`) pair is linked.

    `is_best` flags the pairs with the highest document count for their A ID, including ties.
    Duplicate rows are counted separately. The number of pairs per A ID is bounded by B's
    vocabulary size, so there are no hot keys.
    """
    counts_df = count_keys(
        aligned_df.select(*_TOKEN_COLUMNS), _extract_distinct_links
    ).select(
        F.shiftright("key", _ID_BITS).alias("a_id"),
        (F.col("key") % (1 << _ID_BITS)).alias("b_id"),
        F.col("uses").alias("documents"),
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("documents") == max_documents)


def score_links(
    aligned_df: DataFrame,
    pairs_df: DataFrame,
    broadcast_pairs: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace each row's token columns with link frequency scores from the stored `pairs_df` table.

    `n_best` counts the links whose pair is flagged `is_best`, and `count_sum` sums the pair
    document counts over all links. `broadcast_pairs` limits the broadcast size and never affects
    the result.
    """
    lookup_df = pairs_df.select(
        (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("key"),
        F.col("documents").alias("uses"),
        F.col("is_best").cast("long").alias("n_best"),
        F.col("documents").alias("count_sum"),
    )
    return sum_values(
        aligned_df, _TOKEN_COLUMNS, _extract_links, lookup_df, broadcast_pairs
    )


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned row's groups, serialized as `a1,a2|b1;a3|b2,b3`.

    Rows without tokens get an empty string.
    """

    def compute_digests(*tokens: pa.Array) -> pa.Array:
        data, offsets = byte_view(_serialize_groups(*tokens))
        ranges = zip(offsets, offsets[1:])
        digests = [
            hashlib.sha256(data[i : j - 1]).hexdigest() if i < j else ""
            for i, j in ranges
        ]
        return pa.array(digests, pa.string())

    return make_sliced_udf(compute_digests, "string")(*_TOKEN_COLUMNS)


def _align_texts(sides: Sequence[tuple[Encode, pa.Array]], texts: pa.Array) -> pa.Array:
    text_list = texts.to_pylist()
    a_ids, b_ids, paths = zip(
        *map(_align, *(_tokenize(text_list, *side) for side in sides))
    )

    def get_lengths(arrays: Sequence[np.ndarray]) -> pa.Array:
        return pa.array(map(len, arrays), pa.int64())

    def to_binary(arrays: Sequence[np.ndarray]) -> pa.Array:
        return pa.array([array.tobytes() for array in arrays], pa.binary())

    return struct_array(
        n_a=get_lengths(a_ids),
        n_b=get_lengths(b_ids),
        n_groups=pa.array(
            [np.count_nonzero(path == BOTH_END) for path in paths], pa.int64()
        ),
        n_links=get_lengths(paths),
        a_ids=to_binary(a_ids),
        b_ids=to_binary(b_ids),
        path=to_binary(paths),
    )


def _tokenize(
    texts: Sequence[str], encode: Encode, pieces: pa.Array
) -> Iterator[_Tokenization | None]:
    """Yield each text's tokenization, or None if the tokens do not cover the text exactly."""
    ids = [np.asarray(encode(text) if text else [], _ID_DTYPE) for text in texts]
    token_bytes, offsets = byte_view(pieces.take(np.concatenate(ids)))
    for text, text_ids, first_idx in zip(
        texts, ids, lengths_to_offsets(list(map(len, ids)))
    ):
        start = offsets[first_idx]
        ends = offsets[first_idx + 1 : first_idx + len(text_ids) + 1]
        is_lossless = (
            len(text_ids)
            and token_bytes[start : ends[-1]].tobytes() == f" {text}".encode()
        )
        yield (text_ids, ends - start) if is_lossless else None


def _align(a: _Tokenization | None, b: _Tokenization | None) -> Sequence[np.ndarray]:
    """Return both ID arrays and the alignment path, all empty if either tokenization is None."""
    if not (a and b):
        return [np.zeros(0, np.uint8)] * 3
    ids, ends = zip(a, b)
    to_sequence = (
        np.ndarray.tolist if max(map(len, ids)) <= _MAX_LIST_LENGTH else memoryview
    )
    return *ids, compute_alignment_path(*map(to_sequence, ends))


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(ids)
    return data.view(_ID_DTYPE).astype(np.int64), offsets // _ID_DTYPE.itemsize


def _extract_links(a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array) -> KeyBags:
    """Return each row's links as packed ID pair keys.

    Every path ends at a shared token boundary, so concatenated paths form one valid path.
    """
    path, offsets = byte_view(paths)
    a_positions, b_positions = get_linked_token_positions(path)
    keys = (_unpack_ids(a_ids)[0] << _ID_BITS)[a_positions] | _unpack_ids(b_ids)[0][
        b_positions
    ]
    return KeyBags(keys, np.diff(offsets))


def _extract_distinct_links(*tokens: pa.Array) -> KeyBags:
    links = _extract_links(*tokens)
    offsets = lengths_to_offsets(links.sizes)
    for start, end in zip(offsets, offsets[1:]):
        links.keys[start:end].sort()
    is_first = np.diff(links.keys, prepend=-1) != 0
    is_first[offsets[:-1][links.sizes > 0]] = True
    return KeyBags(links.keys[is_first], np.diff(lengths_to_offsets(is_first)[offsets]))


def _serialize_groups(a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array) -> pa.Array:
    """Serialize each row's groups as text, terminating every group with a semicolon."""
    (a, a_offsets), (b, b_offsets), path = (
        _unpack_ids(a_ids),
        _unpack_ids(b_ids),
        byte_view(paths)[0],
    )
    a_ends_group, b_ends_group = (
        path[path != other] == BOTH_END for other in (B_ENDS, A_ENDS)
    )
    sizes = [
        np.diff(np.flatnonzero(mask), prepend=-1)
        for mask in (a_ends_group, b_ends_group)
    ]
    from_a = np.repeat(
        np.tile([True, False], len(sizes[0])), np.column_stack(sizes).ravel()
    )

    # Each code packs an ID with its trailing delimiter; each distinct code is formatted only once.
    delimiters = pa.array([",", "|", ";"])
    codes = np.empty(len(from_a), np.int64)
    codes[from_a], codes[~from_a] = 3 * a + a_ends_group, 3 * b + 2 * b_ends_group
    encoded = pa.array(codes).dictionary_encode()
    ids, delimiter_idx = np.divmod(encoded.dictionary.to_numpy(), 3)
    formatted = pc.binary_join_element_wise(
        pa.array(ids).cast("string"), delimiters.take(delimiter_idx), ""
    )
    data, offsets = byte_view(formatted.cast(pa.large_binary()).take(encoded.indices))
    return binary_array(data, offsets[a_offsets + b_offsets])
