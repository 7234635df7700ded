"""Report specs: the grid schema, error policy and replace key of each report."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, TimestampNTZType

CELL_TYPES = {"text": StringType(), "time": TimestampNTZType(), "number": LongType()}
ERROR_POLICIES = ("row", "page")
REPLACE_KEY_PARTS = ("portal", "feed", "cut_off", "day")

# Metadata columns that the loader adds alongside a record's cells.
RESERVED_NAMES = frozenset(
    "capture_id portal_id report page_feed cut_off captured_at loaded_at slot_ts "
    "row_no cells reason day".split()
)

# Feed names and status values as they appear in the portals.
SYNC_FEEDS = ("MTRAN", "MSTRAN")
INVENTORY_FEED = "STOCKOL"
FEEDS = (*SYNC_FEEDS, INVENTORY_FEED)
STATUS_OK = "OK"
STATUS_BEHIND = "NOK"
STATUS_OUTDATED = "TIDAK OK"


class SpecError(ValueError):
    """Raised when a report spec is invalid."""


@dataclass(frozen=True)
class CellSpec:
    """A grid column. `format` is a Spark datetime pattern for non-ISO timestamps."""

    name: str
    type: str = "text"
    format: str | None = None

    def __post_init__(self) -> None:
        _require_name(self.name, "column")
        if self.name in RESERVED_NAMES:
            raise SpecError(f"column name {self.name!r} is reserved")
        if self.type not in CELL_TYPES:
            raise SpecError(
                f"unknown type {self.type!r}; expected one of {list(CELL_TYPES)}"
            )
        if self.format is not None and self.type != "time":
            raise SpecError(f"column {self.name!r} has a format but is not a time")


@dataclass(frozen=True)
class ReportSpec:
    """A report's grid schema and load rules.

    With error policy `row`, a malformed row is rejected and the others load; with `page`, its whole
    page is rejected. A load replaces the rows of earlier loads with the same `replace_key`.
    """

    report: str
    grid_id: str
    columns: tuple[CellSpec, ...]
    error_policy: str
    replace_key: tuple[str, ...]

    def __post_init__(self) -> None:
        _require_name(self.report, "report")
        if not isinstance(self.grid_id, str) or not re.fullmatch(
            r"[^\s\"&<>]+", self.grid_id
        ):
            raise SpecError(f"grid id {self.grid_id!r} is not a usable element id")
        if not self.columns or len(set(self.names)) < len(self.columns):
            raise SpecError("columns must be present and have distinct names")
        if self.error_policy not in ERROR_POLICIES:
            raise SpecError(
                f"unknown error policy {self.error_policy!r}; expected one of {ERROR_POLICIES}"
            )
        if not self.replace_key or not set(self.replace_key) <= set(REPLACE_KEY_PARTS):
            raise SpecError(
                f"replace key {self.replace_key} must be made of {REPLACE_KEY_PARTS}"
            )

    @classmethod
    def from_dict(cls, data: Mapping) -> ReportSpec:
        """Build a spec from a mapping such as parsed JSON, rejecting unknown keys."""
        try:
            columns = tuple(CellSpec(**column) for column in data["columns"])
            return cls(
                **{
                    **data,
                    "columns": columns,
                    "replace_key": tuple(data["replace_key"]),
                }
            )
        except (KeyError, TypeError) as error:
            raise SpecError(f"malformed spec: {error}") from error

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def time_positions(self) -> list[int]:
        return [
            index for index, column in enumerate(self.columns) if column.type == "time"
        ]

    @property
    def fields(self) -> list[StructField]:
        return [
            StructField(column.name, CELL_TYPES[column.type]) for column in self.columns
        ]


def _require_name(name: object, kind: str) -> None:
    if not isinstance(name, str) or not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise SpecError(f"{kind} name {name!r} must be a lower-case identifier")


_LAG_COLUMNS = (
    CellSpec("store_code"),
    CellSpec("warehouse_code"),
    CellSpec("feed"),
    CellSpec("trx_ts", "time"),
    CellSpec("server_ts", "time"),
    CellSpec("lag_minutes", "number"),
    CellSpec("status"),
)
_POS_COLUMNS = (
    CellSpec("store_code"),
    CellSpec("store_name"),
    CellSpec("store_ip"),
    CellSpec("branch_code"),
    CellSpec("program"),
    CellSpec("version"),
    CellSpec("build_ts", "time"),
    CellSpec("status"),
    CellSpec("description"),
    CellSpec("company"),
    CellSpec("reported_ts", "time"),
    CellSpec("remark"),
)
_KIOSK_COLUMNS = (
    CellSpec("program"),
    CellSpec("version"),
    CellSpec("build_ts", "time"),
    CellSpec("store_code"),
    CellSpec("status"),
    CellSpec("remark"),
    CellSpec("updated_ts", "time"),
    CellSpec("updated_by"),
    CellSpec("link_type"),
    CellSpec("warehouse_code"),
    CellSpec("company"),
    CellSpec("description"),
)

# The four built-in reports, with the HTML element IDs of their grids in the portals.
SYNC = ReportSpec("sync", "GridView35", _LAG_COLUMNS, "row", ("portal", "feed"))
INVENTORY = ReportSpec(
    "inventory",
    "ContentPlaceHolder2_GridView35",
    _LAG_COLUMNS,
    "row",
    ("portal", "feed"),
)
POS = ReportSpec("pos", "GridView13", _POS_COLUMNS, "page", ("portal", "day"))
KIOSK = ReportSpec("kiosk", "GridView13", _KIOSK_COLUMNS, "page", ("portal", "day"))

LAG_REPORTS = (SYNC, INVENTORY)
VERSION_REPORTS = (POS, KIOSK)
ALL_REPORTS = (*LAG_REPORTS, *VERSION_REPORTS)
