"""Profile each report's columns and score how well a page's columns match those profiles.

Profiles are learned from pages with the most common header. The features are a cell's value, shape,
prefix and, for timestamps, lag behind the capture time and the latest timestamp in the row. A page's
columns get a naive Bayes style score, plus a bonus for the expected label. Content outweighs labels,
so scoring is robust to incorrect headers and to headers with a stale column order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.analytics.collectors import get_loads_with_header, get_most_common_headers
from gridsnap.functions.cell_traits import (
    FEATURE_BUCKETS,
    batch_by_report,
    extract_cell_features,
    compute_column_log_odds,
)
from gridsnap.functions.choices import case_when
from gridsnap.operators.joins import lookup
from gridsnap.session import stored
from gridsnap.specs import ALL_REPORTS, ReportSpec

_LABEL_BONUS = 2.0


@dataclass(frozen=True)
class ColumnProfiles:
    """Per-column feature counts (`seen`) and the most common header of each report."""

    traits: DataFrame
    headers: DataFrame
    specs: Sequence[ReportSpec] = ALL_REPORTS

    @classmethod
    def learn(
        cls, pages: DataFrame, specs: Sequence[ReportSpec] = ALL_REPORTS
    ) -> ColumnProfiles:
        """Count features in all complete rows of pages with the usual header. Reads `pages` twice."""
        headers = get_most_common_headers(get_loads_with_header(pages))
        training_pages = lookup(pages, headers, ["report"]).where(_has_usual_header())
        position_counts = [
            F.when(F.col("position") == position, F.col("cells"))
            for position in _column_positions(specs)
        ]
        totals = F.array([F.zeroifnull(F.sum(count)) for count in position_counts])
        feature_counts = (
            _count_cell_features(training_pages)
            .groupBy("report", "trait")
            .agg(totals.alias("seen"))
        )
        return cls(stored(feature_counts, "column-looks"), headers, specs)

    def layout_width(self) -> Column:
        """Return the expected number of columns for a page's report."""
        return case_when(
            F.col("report"), {spec.report: len(spec.columns) for spec in self.specs}
        )

    def score(
        self,
        pages: DataFrame,
        were_learned: bool = False,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return each data page with its `width`, its report's `usual_header` and a `scores` matrix.

        The matrix has one row per page column, with its log odds of matching each layout column
        relative to chance. Set `were_learned` for training pages, so that a page's own counts are
        left out of its score. `extra_columns` names additional columns to pass through.
        """
        pages = lookup(
            pages.where(F.col("outcome") == "data"), self.headers, ["report"], "left"
        )
        page_columns = ["capture_id", "portal_id", "report", "header", "usual_header"]
        scored = self._with_content(
            pages, list(dict.fromkeys([*page_columns, *extra_columns])), were_learned
        )

        def score_position(position: Column) -> Column:
            def score_target(target: Column) -> Column:
                label = F.get("header", position)
                expected_label = F.get("usual_header", target)
                bonus = F.when(
                    F.upper(label) == F.upper(expected_label), _LABEL_BONUS
                ).otherwise(0)
                return F.zeroifnull(F.get(F.get("content", position), target)) + bonus

            return F.transform(
                F.sequence(F.lit(0), self.layout_width() - 1), score_target
            )

        scores = F.transform(F.sequence(F.lit(0), F.col("width") - 1), score_position)
        return scored.withColumn("scores", scores).drop("content")

    def _with_content(
        self, pages: DataFrame, page_columns: list[str], were_learned: bool
    ) -> DataFrame:
        """Return `page_columns`, `width` and `content`, the log odds by position and layout column.

        The model is of bounded size, so it is broadcast to avoid shuffling the cells.
        """
        counts = {spec.report: self._counts(spec) for spec in self.specs}
        broadcast_counts = pages.sparkSession.sparkContext.broadcast(counts)
        output_columns = [*page_columns, "width"]
        empty_counts = np.zeros(0, int), np.zeros((0, 1), int)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for report, batch in batch_by_report(batches):
                content = compute_column_log_odds(
                    batch, *broadcast_counts.value.get(report, empty_counts)
                )
                yield batch.select(output_columns).append_column("content", content)

        is_training_page = (F.lit(were_learned) & _has_usual_header()).alias("counted")
        grids = pages.select(*_with_grid_columns(*page_columns), is_training_page)
        content = F.lit(None).cast("array<array<double>>").alias("content")
        return grids.mapInArrow(
            score_batches, grids.select(*output_columns, content).schema
        )

    def _counts(self, spec: ReportSpec) -> tuple[np.ndarray, np.ndarray]:
        """Collect a report's features (at most `FEATURE_BUCKETS`) and their per-column counts."""
        report_features = (
            self.traits.where(F.col("report") == spec.report)
            .select("trait", "seen")
            .toArrow()
        )
        counts = report_features["seen"].combine_chunks().flatten().to_numpy()
        counts = counts.reshape(-1, len(_column_positions(self.specs)))[
            :, : len(spec.columns)
        ]
        return report_features["trait"].to_numpy(), counts.astype(
            np.min_scalar_type(counts.max(initial=0))
        )


def page_width() -> Column:
    """Return a page's column count: the header length, or else the median non-empty row length."""
    widths = F.sort_array(F.array_remove(F.transform("rows", F.size), 0))
    median = F.get(widths, F.shiftright(F.size(widths), 1))
    return F.when(F.size("header") > 0, F.size("header")).otherwise(median)


def _has_usual_header() -> Column:
    return F.col("header") == F.col("usual_header")


def _column_positions(specs: Sequence[ReportSpec]) -> range:
    return range(max(len(spec.columns) for spec in specs))


def _with_grid_columns(*names: str) -> list[Column | str]:
    return [
        *dict.fromkeys([*names, "rows", "captured_at"]),
        page_width().alias("width"),
    ]


def _count_cell_features(pages: DataFrame) -> DataFrame:
    """Count `cells` by `report`, `position` and `trait`. The counts are partial and must be summed."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in batch_by_report(batches):
            _, position, features = extract_cell_features(batch)
            keys, counts = np.unique(
                position * FEATURE_BUCKETS + features, return_counts=True
            )
            columns = [
                pa.repeat(batch["report"][0], len(keys)),
                *np.divmod(keys, FEATURE_BUCKETS),
            ]
            yield pa.record_batch(
                [*columns, counts], ["report", "position", "trait", "cells"]
            )

    grids = pages.select(_with_grid_columns("report"))
    return grids.mapInArrow(
        count_features, "report string, position long, trait long, cells long"
    )
