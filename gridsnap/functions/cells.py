"""Cleaning and type casting for cell text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.functions.times import to_utc
from gridsnap.specs import CELL_TYPES, CellSpec, ReportSpec

# All Unicode whitespace characters, including the no-break space. The highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Defect code for a row whose cells are known to be misaligned, even if they would parse.
UNKNOWN_LAYOUT = "layout"

ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp, or return null if invalid. Defaults to strict `yyyy-MM-dd HH:mm:ss`."""
    if pattern is None:
        return F.when(text.rlike(rf"\A{ISO_TIME}\z"), text.try_cast("timestamp_ntz"))
    # Parse at a fixed offset so the result does not depend on the session time zone.
    return to_utc(F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X")))


def to_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def coerce_cell(text: Column, cell_spec: CellSpec) -> Column:
    """Convert cell text to its declared type. Empty or invalid times and numbers become null."""
    if cell_spec.type == "time":
        return parse_timestamp(text, cell_spec.format)
    return to_number(text) if cell_spec.type == "number" else text


def coerce_cells(cells: Column, spec: ReportSpec) -> list[Column]:
    """Map the cells of a valid row to the report's typed columns by position.

    `detect_row_defect` has already validated the time and number formats, so a cast is enough.
    """

    def cast_cell(text: Column, cell_spec: CellSpec) -> Column:
        if cell_spec.type == "text" or cell_spec.format is not None:
            return coerce_cell(text, cell_spec)
        return F.when(text != "", text.try_cast(CELL_TYPES[cell_spec.type]))

    return [
        cast_cell(F.get(cells, position), cell_spec).alias(cell_spec.name)
        for position, cell_spec in enumerate(spec.columns)
    ]


def detect_row_defect(cells: Column, spec: ReportSpec) -> Column:
    """Return the row's defect code (`width` or `type`), or null if it is valid or has no cells."""
    parse_failures = [
        (F.get(cells, position) != "")
        & coerce_cell(F.get(cells, position), cell_spec).isNull()
        for position, cell_spec in enumerate(spec.columns)
        if cell_spec.type != "text"
    ]
    wrong_width = ~F.size(cells).isin(0, len(spec.columns))
    return F.when(wrong_width, "width").when(
        reduce(or_, parse_failures, F.lit(False)), "type"
    )
