"""Recover records from pages with schema drift: renamed, reordered, dropped or added columns.

Each page is scored on its cell values (see `column_looks`), regardless of its header, and its
columns are assigned to the expected layout by maximum likelihood. A likelihood ratio test follows:
columns count as moved only if the best assignment is far more likely than the observed order, and
are realigned only if it also clearly outscores every other assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.assignment import best_matching
from gridsnap.functions.cells import UNKNOWN_LAYOUT, detect_row_defect
from gridsnap.functions.choices import case_when
from gridsnap.models.column_looks import ColumnProfiles
from gridsnap.operators.pages import count_defects
from gridsnap.session import stored
from gridsnap.specs import ALL_REPORTS, ReportSpec

# Log-likelihood ratio thresholds: versus the observed order, and versus the second-best assignment.
MIN_GAIN = 5.0
MIN_MARGIN = 1.0

# The columns needed for training and matching. Materialising only these skips row validation.
PAGE_COLUMNS = (
    "capture_id",
    "portal_id",
    "report",
    "captured_at",
    "outcome",
    "header",
    "rows",
)


def infer_layouts(
    pages: DataFrame, looks: ColumnProfiles, in_sample: bool = False
) -> DataFrame:
    """Infer `source_columns`, the position of each report column, for every page with cells.

    `layout` is `usual`, or `relabelled` if only the header differs. It is `moved` if the cells can
    be realigned, `incomplete` if a column is missing, and `ambiguous` if two orders score about
    equally. `gain` and `margin` are the two log-likelihood ratios, set only where they were needed.
    """
    layout_columns = ["width", "layout", "source_columns", "gain", "margin"]
    pages = _with_layouts(pages, looks, in_sample)
    return pages.select("capture_id", "portal_id", "report", *layout_columns)


def _with_layouts(
    pages: DataFrame,
    looks: ColumnProfiles,
    in_sample: bool,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Like `infer_layouts`, but pass `extra_columns` through to avoid joining the grids back."""
    scores, width = F.col("scores"), F.col("width")
    baseline = _array_sum(
        F.transform(scores, lambda row, position: F.get(row, position))
    )
    baseline = F.when(width == looks.layout_width(), baseline)
    # The sum of per-column maxima is an upper bound on any assignment, so most pages skip matching.
    can_improve = baseline.isNull() | (
        _array_sum(F.transform(scores, F.array_max)) - baseline > MIN_GAIN
    )
    best_match = best_matching(F.when(can_improve, scores))
    matched = looks.score(pages, in_sample, extra_columns).withColumn(
        "best", _evaluate_once(best_match)
    )
    gain = F.col("best.total") - baseline
    sources = F.col("best.sources")
    is_aligned = F.isnull("best") | (gain <= MIN_GAIN)
    is_relabelled = (F.size("header") > 0) & (F.col("header") != F.col("usual_header"))
    layout = (
        F.when(is_aligned, F.when(is_relabelled, "relabelled").otherwise("usual"))
        .when(F.exists(sources, F.isnull), "incomplete")
        .when(F.col("best.margin") < MIN_MARGIN, "ambiguous")
        .otherwise("moved")
    )
    layout_struct = F.struct(
        layout.alias("layout"),
        F.when(is_aligned, F.sequence(F.lit(0), width - 1))
        .otherwise(sources)
        .alias("source_columns"),
        F.round(gain, 3).alias("gain"),
        F.round("best.margin", 3).alias("margin"),
    )
    return matched.withColumn("found", _evaluate_once(layout_struct)).select(
        "*", "found.*"
    )


def realign_pages(
    pages: DataFrame,
    specs: Sequence[ReportSpec] = ALL_REPORTS,
    looks: ColumnProfiles | None = None,
) -> DataFrame:
    """Return each non-empty row of the drifted pages, recovered or with a rejection `reason`.

    Recovered rows have their `cells` in the report's column order. Rejected rows keep the original
    order; the reason is the row's `width`, a page-level `missing_column` or `ambiguous` order, or
    a cell's `type`. `source_columns` gives each column's position on the page. If `looks` is
    omitted, the column profiles are learned from `pages`.
    """
    pages = stored(
        pages.where(F.col("outcome") == "data").select(*PAGE_COLUMNS), "pages"
    )
    model = looks or ColumnProfiles.learn(pages, specs)
    drifted = _with_layouts(pages, model, looks is None, ["rows"]).where(
        F.col("layout") != "usual"
    )
    rows = drifted.select("*", F.posexplode("rows").alias("row_no", "cells"))
    reason = (
        F.when(F.size("cells") != F.col("width"), "width")
        .when(F.col("layout") == "incomplete", "missing_column")
        .when(F.col("layout") == "ambiguous", "ambiguous")
        .otherwise(_find_row_defect(F.col("moved"), specs))
    )
    cells = (
        F.when(F.isnull("reason"), F.col("moved"))
        .otherwise(F.col("cells"))
        .alias("cells")
    )
    return (
        rows.where(F.size("cells") > 0)
        .withColumn("moved", _reorder_cells(F.col("cells")))
        .withColumn("reason", reason)
        .select(
            "capture_id",
            "row_no",
            "portal_id",
            "report",
            cells,
            "source_columns",
            "reason",
        )
    )


def restore_column_order(
    pages: DataFrame, looks: ColumnProfiles | None = None
) -> DataFrame:
    """Return the validated pages with moved columns realigned, ready for any load.

    Rows of a misaligned page that cannot be realigned get a layout defect, even if they would pass
    positional validation. If `looks` is omitted, the column profiles are learned from `pages`.
    """
    pages = stored(pages, "pages")
    model = looks or ColumnProfiles.learn(pages)
    is_aligned = F.col("layout").isin("usual", "relabelled")

    def can_realign(cells: Column) -> Column:
        return (F.col("layout") == "moved") & (F.size(cells) == F.col("width"))

    def realign_row(cells: Column) -> Column:
        return F.when(can_realign(cells), _reorder_cells(cells)).otherwise(cells)

    def detect_defect(cells: Column, row_no: Column) -> Column:
        defect = F.when(
            can_realign(cells), _find_row_defect(F.get("restored", row_no), model.specs)
        )
        return defect.when(F.size(cells) > 0, UNKNOWN_LAYOUT)

    matched = _with_layouts(pages, model, looks is None, pages.columns)
    matched = matched.withColumn("restored", F.transform("rows", realign_row))
    defects = F.when(is_aligned, F.col("defects")).otherwise(
        F.transform("rows", detect_defect)
    )
    realigned = matched.withColumns({"rows": F.col("restored"), "defects": defects})
    non_data_pages = pages.where(~F.col("outcome").eqNullSafe("data"))
    return count_defects(realigned).select(pages.columns).unionByName(non_data_pages)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark does not re-evaluate it at every reference."""
    return F.explode_outer(F.array(expr))


def _reorder_cells(cells: Column) -> Column:
    return F.transform("source_columns", lambda source_idx: F.get(cells, source_idx))


def _find_row_defect(cells: Column, specs: Sequence[ReportSpec]) -> Column:
    return case_when(
        F.col("report"), {spec.report: detect_row_defect(cells, spec) for spec in specs}
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
