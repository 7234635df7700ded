"""Strict timestamp formats that only parse exact matches.

Spark's parser also accepts signed and overlong years, and applies a time zone conversion.
Format detection needs stricter parsing, so these formats match fields by position.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.functions.cells import parse_timestamp

ISO = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy HH:mm:ss"
DEFAULT_FORMATS = (ISO, DAY_FIRST, MONTH_FIRST)

_FIELDS = {
    "yyyy": F.year,
    "MM": F.month,
    "dd": F.day,
    "HH": F.hour,
    "mm": F.minute,
    "ss": F.second,
}
_FIELD_PATTERN = re.compile("|".join(_FIELDS))


@dataclass(frozen=True)
class TimeFormat:
    """A `pattern` of `yyyy`, `MM`, `dd` and optional `HH`, `mm`, `ss`, with separators or `T`."""

    pattern: str

    def __post_init__(self) -> None:
        fields = _FIELD_PATTERN.findall(self.pattern)
        separators = _FIELD_PATTERN.sub("", self.pattern)
        has_date = set(fields) >= {"yyyy", "MM", "dd"}
        if (
            not has_date
            or len(set(fields)) < len(fields)
            or re.search(r"[^-./:,_ T]", separators)
        ):
            raise ValueError(
                f"{self.pattern!r} is no time format made of {', '.join(_FIELDS)}"
            )

    def read(self, text: Column) -> Column:
        """Parse a timestamp in this format, or return null if it is invalid."""
        regex = _FIELD_PATTERN.sub(lambda m: r"\d" * len(m[0]), re.escape(self.pattern))
        field_values = {
            m[0]: text.substr(m.start() + 1, len(m[0]))
            for m in _FIELD_PATTERN.finditer(self.pattern)
        }
        fields = [field_values.get(name, F.lit("00")) for name in _FIELDS]
        iso_text = F.concat_ws(
            " ", F.concat_ws("-", *fields[:3]), F.concat_ws(":", *fields[3:])
        )
        return F.when(text.rlike(rf"\A{regex}\z"), parse_timestamp(iso_text))

    def write(self, timestamp: Column) -> Column:
        """Format a timestamp with this pattern, preserving nulls."""
        template = _FIELD_PATTERN.sub(lambda m: f"%0{len(m[0])}d", self.pattern)
        fields = (
            _FIELDS[name](timestamp) for name in _FIELD_PATTERN.findall(self.pattern)
        )
        return F.when(timestamp.isNotNull(), F.format_string(template, *fields))
