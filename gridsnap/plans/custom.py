"""Load a custom report from a user-defined spec."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsnap.functions.times import day_of
from gridsnap.operators.pages import is_load
from gridsnap.operators.records import explode_grid_rows, extract_report_records
from gridsnap.operators.replacement import drop_superseded
from gridsnap.plans.batch import Batch, LoadStep, apply_reports, is_load_of
from gridsnap.schemas import TEXT, TIME, loaded_schema, schema
from gridsnap.sources.catalog import LAYOUTS, ROW_KEY, ROW_LINEAGE, TableRoot, by_day
from gridsnap.sources.table import Layout, Table
from gridsnap.specs import ReportSpec


def load_report(
    tables: TableRoot, captures: DataFrame, spec: ReportSpec | Mapping
) -> Table:
    """Load one report into `<report>_records` and return that table.

    Malformed rows are written to `<report>_quarantine` with the rejection reason. A spec passed as
    a mapping is validated before anything is written.
    """
    if not isinstance(spec, ReportSpec):
        spec = ReportSpec.from_dict(spec)
    lineage = StructType([*ROW_LINEAGE, *schema(page_feed=TEXT, cut_off=TIME)])
    layout = Layout(loaded_schema(spec), (by_day("loaded_at"),), ROW_KEY, lineage)
    replace_records = partial(_replace_records, spec=spec)
    records_step = LoadStep(
        f"{spec.report}_records", replace_records, is_load, layout=layout
    )
    quarantine_step = LoadStep(
        f"{spec.report}_quarantine", _quarantine, is_load, layout=LAYOUTS["quarantine"]
    )
    apply_reports(tables, captures, [spec], [records_step, quarantine_step])
    return tables.table(records_step.target, layout)


def _replace_records(table: Table, batch: Batch, spec: ReportSpec) -> None:
    seen = batch.seen(all_portals="portal" not in spec.replace_key)
    loads = seen.where(is_load_of(spec)).withColumnRenamed("feed", "page_feed")
    keep_latest = partial(drop_superseded, clearing=loads, key=_replace_key(spec))
    latest_pages = keep_latest(batch.pages.withColumnRenamed("feed", "page_feed"))
    partitions = batch.by_capture if "day" in spec.replace_key else None
    table.merge(extract_report_records(latest_pages, spec), keep_latest, partitions)


def _quarantine(table: Table, batch: Batch) -> None:
    malformed = explode_grid_rows(
        batch.pages.where(F.col("malformed_rows") > 0)
    ).dropna(subset="reason")
    table.merge(malformed, within=batch.by_capture)


def _replace_key(spec: ReportSpec) -> dict[str, Column]:
    key_columns = {
        "portal": F.col("portal_id"),
        "feed": F.upper("page_feed"),
        "cut_off": F.col("cut_off"),
        "day": day_of("captured_at"),
    }
    return {name: key_columns[name] for name in spec.replace_key}
