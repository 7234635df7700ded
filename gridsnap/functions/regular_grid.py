"""Regex-based grid parser for large regular pages that runs inside the JVM.

Nearly every page is regular, meaning it was serialized by a browser: tags are lowercase and closed,
attributes are double-quoted, only four entities occur, and tables inside the grid, such as a pager,
are nested only one level deep. The patterns accept exactly these pages, with no error recovery:
anything that does not match in full falls back to `irregular_grid`. Groups use possessive
quantifiers, so matching takes linear time and constant stack space regardless of page size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.functions.cells import strip_text

# HTML entities that browsers emit in text. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&nbsp;": "\N{NO-BREAK SPACE}", "&lt;": "<", "&gt;": ">", "&amp;": "&"}

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_ATTRIBUTE = ' [a-z][-a-z0-9_:.]*="[^"<]*"'
_TAG_END = f"(?:{_ATTRIBUTE})*+>"

# Markup that can follow a "<" and contributes no text.
_COMMENT = "!--(?!-?>)(?:[^-]+|-(?!-))*+-->"
_SCRIPT = rf"script{_TAG_END}(?:[^<]+|<(?!/\s*(?i:script)))*+</script>"
_STYLE = rf"style{_TAG_END}(?:[^<]+|<(?!/\s*(?i:style)))*+</style>"
_OTHER_TAG = f"/?(?!(?:script|style)[ >])[a-z][a-z0-9]*{_TAG_END}"
_MARKUP = f"(?:{_OTHER_TAG}|{_COMMENT}|{_SCRIPT}|{_STYLE})"

# Markup that does not affect table structure, and text interspersed with it.
_INLINE = f"<(?!/?t(?:[rdh]|able)[ >]){_MARKUP}"
_FLOW_CONTENT = f"(?:[^<&]+|(?!</?t[rdh][ >])(?:{_INLINE}|{'|'.join(_ENTITIES)}))*+"

# Capture content in a lookahead so that matching continues into nested tables.
_INNER_TABLE = "<table(?:[^<]+|<(?!/table>))*+</table>"
_ROW = f"<tr{_TAG_END}(?=((?:[^<]+|{_INNER_TABLE}|<(?!/tr>))*+))"


def extract_grid_markup(html: Column, grid_id: str) -> Column:
    """Extract the grid's text and its table, row and cell tags; empty if the page is irregular."""
    other_attributes = f"(?:(?! id=){_ATTRIBUTE})*+"
    start_tag = f'table{other_attributes} id="{re.escape(grid_id)}"{other_attributes}>'
    preamble = f"(?:[^<]+|<(?!{start_tag}){_MARKUP}|<!DOCTYPE[^>]*>)*+"
    body = _build_table_body_pattern(
        f"{_FLOW_CONTENT}(?:<table{_TAG_END}{_build_table_body_pattern(_FLOW_CONTENT)}{_FLOW_CONTENT})*+"
    )
    grid = F.regexp_extract(html, rf"\A{preamble}<{start_tag}({body})", 1)
    return F.regexp_replace(grid, _INLINE, "")


def extract_grid_rows(markup: Column) -> Column:
    """Extract the cell texts of each row, including rows of nested tables."""
    fragments = F.filter(
        F.split(markup, "</tr>"), lambda fragment: ~fragment.endswith("</table>")
    )
    rows = F.when(markup.rlike("<table"), F.regexp_extract_all(markup, F.lit(_ROW), 1))
    return F.transform(
        rows.otherwise(fragments), lambda row: _extract_cell_texts(row, "td")
    )


def extract_grid_header(markup: Column) -> Column:
    """Extract the header cell texts from the first row."""
    return _extract_cell_texts(F.regexp_extract(markup, _ROW, 1), "th")


def _build_table_body_pattern(cell_content: str) -> str:
    cell_pattern = f"<td{_TAG_END}{cell_content}</td>|<th{_TAG_END}{_FLOW_CONTENT}</th>"
    row_pattern = f"<tr{_TAG_END}(?:{cell_pattern}|[^<&]+)*+</tr>"
    return f"(?:{_FLOW_CONTENT}{row_pattern})*+{_FLOW_CONTENT}</table>"


def _extract_cell_texts(row: Column, tag: str) -> Column:
    trimmed = f"(?:[^<]*(?:(?:{_INNER_TABLE}[^<]*)++|(?<!{_SPACE})))?"
    cells = F.regexp_extract_all(
        row, F.lit(f"<{tag}{_TAG_END}{_SPACE}*(?=({trimmed}))"), 1
    )
    return F.transform(cells, _clean_cell_text)


def _clean_cell_text(content: Column) -> Column:
    text = F.regexp_replace(content, f"</?[a-z]+{_TAG_END}", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    is_plain = ~content.contains("&") & ~content.contains("<")
    return F.when(is_plain, content).otherwise(strip_text(text))
