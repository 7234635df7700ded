"""Infer a portal's unknown timestamp format by eliminating candidate formats.

A single cell rarely distinguishes day-first from month-first, but a portal uses one format per
report on a given day. A candidate is therefore kept only if it parses every cell of that day that
any candidate can parse, so one date on the 13th disambiguates the rest. Values are never guessed:
a cell gets a timestamp only if all remaining formats agree on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import case_when
from gridsnap.functions.time_formats import DEFAULT_FORMATS, TimeFormat
from gridsnap.functions.times import day_of
from gridsnap.operators.joins import lookup
from gridsnap.operators.pages import is_load
from gridsnap.operators.records import explode_grid_rows
from gridsnap.specs import ALL_REPORTS, ReportSpec


def extract_time_cells(
    cells: Column, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> Column:
    """Return a row's raw timestamp strings in order, or null if it has the wrong column count."""

    def extract_for_report(spec: ReportSpec) -> Column:
        raw_values = [F.get(cells, position) for position in spec.time_positions]
        return F.when(
            F.size(cells) == len(spec.columns),
            F.array(raw_values).cast("array<string>"),
        )

    return case_when(
        F.col("report"), {spec.report: extract_for_report(spec) for spec in specs}
    )


def extract_time_rows(
    pages: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
) -> DataFrame:
    """Return the loads' rows that have the expected column count, with their raw `time_cells`."""
    rows = explode_grid_rows(pages.where(is_load()).drop("defects"))
    metadata_cols = ("capture_id", "row_no", "portal_id", "report", "captured_at")
    time_rows = rows.select(
        *metadata_cols, extract_time_cells(F.col("cells"), specs).alias("time_cells")
    )
    return time_rows.dropna(subset="time_cells")


def eliminate_formats(
    rows: DataFrame, candidates: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Return the `formats` matching all parseable `time_cells` per portal, report and capture day.

    `counterexamples` holds, for each candidate, the minimum cell value that rules it out, or null.
    The aggregation state is one cell per candidate, regardless of group size.
    """

    def find_counterexample(index: int) -> Column:
        failed_cells = F.filter(
            "readings", lambda cell: _is_parsed(cell) & cell.times[index].isNull()
        )
        return F.min(F.array_min(failed_cells.text))

    counterexamples = F.array(
        [find_counterexample(index) for index in range(len(candidates))]
    )
    remaining_formats = F.filter(
        F.lit(list(candidates)), lambda _, i: F.get(counterexamples, i).isNull()
    )
    daily_groups = (
        _with_candidate_times(rows, candidates).withColumns(_day()).groupBy(*_day())
    )
    return daily_groups.agg(
        remaining_formats.alias("formats"), counterexamples.alias("counterexamples")
    )


def infer_times(
    rows: DataFrame, candidates: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Add the day's `eliminate_formats` result, the parsed `times` and a `verdict` to each row.

    A timestamp is null unless at least one format remains and all remaining formats agree. The
    verdict is the first match among `conflict` (no format remains), `unreadable` (no candidate
    parses a non-empty cell), `ambiguous` (remaining formats disagree on a cell) and `typed`.
    `rows` is read twice, so an expensive input should be materialised first.
    """

    def get_distinct_times(cell: Column) -> Column:
        counterexamples = F.col("counterexamples")
        return F.array_distinct(
            F.filter(cell.times, lambda _, i: F.get(counterexamples, i).isNull())
        )

    def get_unambiguous_time(cell: Column) -> Column:
        return F.when(
            F.size(get_distinct_times(cell)) == 1, F.get(get_distinct_times(cell), 0)
        )

    verdict = (
        F.when(F.size("formats") == 0, "conflict")
        .when(
            F.exists("readings", lambda cell: (cell.text != "") & ~_is_parsed(cell)),
            "unreadable",
        )
        .when(
            F.exists("readings", lambda cell: F.size(get_distinct_times(cell)) > 1),
            "ambiguous",
        )
        .otherwise("typed")
    )
    rows_with_candidates = _with_candidate_times(
        lookup(rows, eliminate_formats(rows, candidates), _day()), candidates
    )
    parsed_rows = rows_with_candidates.withColumns(
        {"times": F.transform("readings", get_unambiguous_time), "verdict": verdict}
    )
    return parsed_rows.drop("readings")


def typed_time_rows(
    rows: DataFrame, candidates: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Run `infer_times` on built-in reports, returning their times as `first_ts` and `second_ts`."""
    first_ts, second_ts = (F.get("times", i) for i in (0, 1))
    metadata_cols = ("capture_id", "row_no", "portal_id", "report", "formats")
    parsed_rows = infer_times(rows, candidates)
    return parsed_rows.select(
        *metadata_cols,
        first_ts.alias("first_ts"),
        second_ts.alias("second_ts"),
        "verdict",
    )


def summarise_formats(
    rows: DataFrame, candidates: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Return the formats, counterexamples and row counts by verdict per portal, report and day."""
    verdicts = ("typed", "ambiguous", "unreadable", "conflict")
    counts = [
        F.count_if(F.col("verdict") == name).alias(f"{name}_rows") for name in verdicts
    ]
    parsed_rows = infer_times(rows, candidates).withColumns(_day())
    return parsed_rows.groupBy(*_day(), "formats", "counterexamples").agg(*counts)


def _day() -> dict[str, Column]:
    return dict(
        portal_id=F.col("portal_id"), report=F.col("report"), day=day_of("captured_at")
    )


def _with_candidate_times(rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Add `readings`: each time cell's raw `text` and its parsed `times`, one per candidate."""
    if not candidates:
        raise ValueError("name at least one candidate format")
    formats = [TimeFormat(pattern) for pattern in candidates]

    def parse_cell(text: Column) -> Column:
        times = F.array([time_format.read(text) for time_format in formats])
        return F.struct(text.alias("text"), times.alias("times"))

    return rows.withColumn("readings", F.transform("time_cells", parse_cell))


def _is_parsed(cell: Column) -> Column:
    return F.exists(cell.times, F.isnotnull)
