"""Vectorized grid parsing for batches of short HTML pages, using arrays of tags.

When table, row and cell tags are properly nested, a row's cells and a cell's text nodes are index
ranges between two tags, so no per-page or per-cell loop is needed. Pages with malformed nesting, or
with a tag no browser would serialize before the end of the grid, fall back to `irregular_grid`.

This runs on executors. Both modules are pickled by value, so the package need not be installed.
"""

from __future__ import annotations

import re
import sys
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridsnap.functions.cells import WHITE_SPACE
from gridsnap.functions.irregular_grid import read_grid

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "rows": pa.list_(pa.list_(pa.string()))}
)
_BATCH_BYTES = 1 << 20

_LETTER, _VALUE = "[-a-z0-9_:.]", '="[^"<]*"'
_TAG_END = f"(?: [a-z]{_LETTER}*{_VALUE})*>"
_TAG = rf"\A(?:</?(?P<name>[a-z][a-z0-9]*){_TAG_END}|<!DOCTYPE[^>]*>)\z"
_NO_ID = (
    f"(?: (?:[a-hj-z]{_LETTER}*|i(?:[-a-ce-z0-9_:.]{_LETTER}*|d{_LETTER}+)?){_VALUE})*"
)
_TABLE_ID = rf'\A<table{_NO_ID} id="(?P<id>[^"]*)"{_NO_ID}>'
_COMMENT = "<!--(?:-?[^->](?:-?[^-])*)?-->"
_RAW_TEXT_TEMPLATE = r"<{0}{1}(?:[^<]|<+(?:[^</]|/[^<\s\vsS]|/[sS][^<{2}]))*<*</{0}>"
_HIDDEN = "|".join(
    [
        _COMMENT,
        _RAW_TEXT_TEMPLATE.format("script", _TAG_END, "cC"),
        _RAW_TEXT_TEMPLATE.format("style", _TAG_END, "tT"),
    ]
)
# Replaces comments, scripts and styles, and separates one page's last tag from the next page.
_PLACEHOLDER_TAG = "<x>"
# Spark decodes an encoded surrogate to one replacement character; Python emits one per byte.
_SURROGATE = re.compile(rb"\xed[\xa0-\xbf][\x80-\xbf]?")

# Tag kinds are negative for end tags and zero for tags that do not affect table structure.
_TABLE, _ROW, _CELL, _LABEL, _ODD = range(1, 6)
_TAG_KINDS = {
    "table": _TABLE,
    "tr": _ROW,
    "td": _CELL,
    "th": _LABEL,
    "script": _ODD,
    "style": _ODD,
}


@F.arrow_udf(from_arrow_type(_GRID_TYPE))
def batched_grid(html: pa.Array, grid_id: pa.Array) -> pa.Array:
    """Return the header and rows of each page's grid, or null if the grid is not found."""
    batch_ids = (
        np.cumsum(pc.binary_length(html).fill_null(0).to_numpy()) // _BATCH_BYTES
    )
    starts = np.unique(batch_ids, return_index=True)[1].tolist()
    grids = [pa.array([], _GRID_TYPE)]
    for start, end in zip(starts, [*starts[1:], len(html)]):
        pages = _sanitize_utf8(html[start:end].cast(pa.string()))
        ids = grid_id[start:end]
        parsed_indices, parsed_grids = parse_well_formed_grids(pages, ids)
        fallback_indices = np.setdiff1d(np.arange(len(pages)), parsed_indices)
        fallback_grids = map(
            read_grid,
            pages.take(fallback_indices).to_pylist(),
            ids.take(fallback_indices).to_pylist(),
        )
        combined = pa.concat_arrays(
            [parsed_grids, pa.array(list(fallback_grids), _GRID_TYPE)]
        )
        grids.append(
            combined.take(
                np.argsort(np.concatenate([parsed_indices, fallback_indices]))
            )
        )
    return pa.concat_arrays(grids)


def parse_well_formed_grids(
    pages: pa.Array, grid_ids: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of pages with a properly nested grid, and the parsed grids."""
    tokens, page_offsets = _tokenize_html(pages)
    tags = tokens.take(np.arange(0, len(tokens), 2)).dictionary_encode()
    kinds = _classify_tags(tags.dictionary)[tags.indices.to_numpy()]
    page_indices, grid_starts, grid_ends = _find_grid_spans(
        tags, kinds, page_offsets, grid_ids
    )
    is_well_formed, end_tags = _match_end_tags(kinds, grid_starts, grid_ends)
    page_indices = page_indices[is_well_formed]
    grid_starts = grid_starts[is_well_formed]
    grid_ends = grid_ends[is_well_formed]

    def extract_cell_texts(kind: int, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets, cells = _expand_masked_ranges(kinds == kind, starts, ends)
        text_offsets, tag_indices = _expand_ranges(cells, end_tags[cells])
        text_nodes = pa.ListArray.from_arrays(
            text_offsets, _unescape_entities(tokens.take(2 * tag_indices + 1))
        )
        stripped = pc.utf8_trim(pc.binary_join(text_nodes, ""), WHITE_SPACE)
        return pa.ListArray.from_arrays(offsets, stripped)

    offsets, rows = _expand_masked_ranges(kinds == _ROW, grid_starts, grid_ends)
    header_rows = np.where(
        np.diff(offsets) > 0, np.append(rows, 0)[offsets[:-1]], grid_ends
    )
    body = pa.ListArray.from_arrays(
        offsets, extract_cell_texts(_CELL, rows, end_tags[rows])
    )
    return page_indices, pa.StructArray.from_arrays(
        [extract_cell_texts(_LABEL, header_rows, end_tags[header_rows]), body],
        fields=_GRID_TYPE,
    )


def _sanitize_utf8(pages: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with U+FFFD, matching Spark's decoding."""
    try:
        pages.validate(full=True)
    except pa.ArrowInvalid:
        texts = (
            (
                None
                if page is None
                else _SURROGATE.sub(b"\xff", page).decode(errors="replace")
            )
            for page in pages.cast(pa.binary()).to_pylist()
        )
        return pa.array(texts, pa.string())
    return pages


def _tokenize_html(pages: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return alternating tag and text tokens, and per-page tag offsets ending with the total count.

    A tag ends at the first unquoted ">". A tag interrupted by another "<" yields an empty token.
    """
    visible_html = pc.replace_substring_regex(
        pages.fill_null(""), _HIDDEN, _PLACEHOLDER_TAG
    )
    offsets, data = _get_string_buffers(
        pc.binary_join_element_wise(_PLACEHOLDER_TAG, visible_html, "")
    )
    delimiter_indices = np.flatnonzero(
        (data == ord("<")) | (data == ord(">")) | (data == ord('"'))
    )
    delimiters = data[delimiter_indices]
    is_quote = delimiters == ord('"')
    open_indices = np.flatnonzero(delimiters == ord("<"))
    in_quotes = np.logical_xor.accumulate(is_quote)
    in_quotes ^= np.repeat(
        in_quotes[open_indices], np.diff(open_indices, append=len(delimiters))
    )
    brackets = np.append(delimiter_indices.compress(~(in_quotes | is_quote)), 0)
    is_opening = data[brackets] == ord("<")
    open_indices = np.flatnonzero(is_opening[:-1])
    token_offsets = np.full(2 * len(open_indices) + 1, len(data), np.int32)
    token_offsets[:-1:2] = tag_starts = brackets[open_indices]
    token_offsets[1::2] = np.where(
        is_opening[open_indices + 1], tag_starts, brackets[open_indices + 1] + 1
    )
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return tokens, np.searchsorted(tag_starts, offsets)


def _classify_tags(tags: pa.Array) -> np.ndarray:
    names = pc.struct_field(pc.extract_regex(tags, _TAG), "name")
    kind_indices = (
        pc.index_in(names, pa.array([*_TAG_KINDS, None])).fill_null(-1).to_numpy()
    )
    kinds = np.array([*_TAG_KINDS.values(), _ODD, 0], np.int8)[kind_indices]
    return np.where(_to_bool_mask(pc.starts_with(tags, "</")), -kinds, kinds)


def _find_grid_spans(
    tags: pa.DictionaryArray,
    kinds: np.ndarray,
    page_offsets: np.ndarray,
    grid_ids: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return page, start tag and end tag indices for grids that close before any unsupported tag."""
    table_tags = np.flatnonzero(np.abs(kinds) == _TABLE)
    page = np.searchsorted(page_offsets, table_tags, "right") - 1
    depth = np.cumsum(np.sign(kinds[table_tags]))
    ids = pc.struct_field(pc.extract_regex(tags.dictionary, _TABLE_ID), "id")
    is_grid = _to_bool_mask(
        pc.equal(ids.take(tags.indices.take(table_tags)), grid_ids.take(page))
    )
    indices = np.arange(len(table_tags))
    starts, ends = np.full((2, len(grid_ids)), len(table_tags))
    np.minimum.at(starts, page[is_grid], indices[is_grid])
    is_end_candidate = (indices > starts[page]) & (
        depth < np.append(depth, 0)[starts[page]]
    )
    np.minimum.at(ends, page[is_end_candidate], indices[is_end_candidate])
    candidate_pages = np.flatnonzero(ends < len(table_tags))
    unsupported_offsets, _ = _expand_masked_ranges(
        np.abs(kinds) == _ODD,
        page_offsets[candidate_pages],
        table_tags[ends[candidate_pages]],
    )
    page_indices = candidate_pages[np.diff(unsupported_offsets) == 0]
    return (
        page_indices,
        table_tags[starts[page_indices]],
        table_tags[ends[page_indices]],
    )


def _match_end_tags(
    kinds: np.ndarray, grid_starts: np.ndarray, grid_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of well-formed grids and each tag's end tag index (its own if unmatched).

    After a stable sort by depth, a well-formed grid's tags form adjacent pairs of the same kind.
    """
    offsets, tags = _expand_masked_ranges(kinds != 0, grid_starts, grid_ends + 1)
    grid_kinds = kinds[tags]
    end_tags = np.arange(len(kinds))
    depth = np.cumsum(np.sign(grid_kinds), dtype=np.int32) + (grid_kinds < 0)
    depth -= depth.min(initial=0)
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    sorted_kinds = grid_kinds[order]
    sorted_tags = tags[order]
    is_pair = (sorted_kinds[:-1] > 0) & (sorted_kinds[:-1] == -sorted_kinds[1:])
    pairs = np.flatnonzero(is_pair & (np.diff(depth[order]) == 0))
    end_tags[sorted_tags[pairs]] = sorted_tags[pairs + 1]
    unclosed = np.flatnonzero((grid_kinds > 0) & (end_tags[tags] == tags))
    return (end_tags[grid_starts] == grid_ends) & (
        np.diff(np.searchsorted(unclosed, offsets)) == 0
    ), end_tags


def _unescape_entities(texts: pa.Array) -> pa.Array:
    offsets, data = _get_string_buffers(texts)
    escaped_indices = np.unique(
        np.searchsorted(offsets, np.flatnonzero(data == ord("&")), "right") - 1
    )
    escaped = texts.take(escaped_indices).dictionary_encode()
    take_indices = np.arange(len(texts))
    take_indices[escaped_indices] = len(texts) + escaped.indices.to_numpy()
    unescaped = pa.array(map(unescape, escaped.dictionary.to_pylist()), pa.string())
    return pa.concat_arrays([texts, unescaped]).take(take_indices)


def _expand_masked_ranges(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges like `_expand_ranges`, keeping only indices where `mask` is true."""
    selected = np.flatnonzero(mask)
    offsets, indices = _expand_ranges(
        np.searchsorted(selected, starts), np.searchsorted(selected, ends)
    )
    return offsets, selected[indices]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, end)` ranges into list offsets and flattened indices."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], ends - starts
    )


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a string array, which must not be a slice."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _to_bool_mask(conditions: pa.Array) -> np.ndarray:
    return conditions.fill_null(False).to_numpy(zero_copy_only=False)
