"""Streaming versions of the load jobs. Each micro-batch runs the same code as a batch load."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from gridsnap.operators.copies import with_delivery
from gridsnap.plans import loads
from gridsnap.plans.transfer import accepted_json_lines
from gridsnap.schemas import CAPTURES, TEXT, schema
from gridsnap.sources.catalog import TableRoot
from gridsnap.streaming.landing import StreamJob


def as_stream(
    load: Callable[[TableRoot, DataFrame], None], json_lines: bool = False
) -> StreamJob:
    """Wrap a load job as a streaming job over captures arriving as Parquet or JSON Lines."""

    def process_batch(tables: TableRoot, batch_df: DataFrame) -> None:
        with (
            accepted_json_lines(tables, batch_df)
            if json_lines
            else nullcontext(batch_df)
        ) as captures_df:
            load(tables, captures_df)

    if json_lines:
        return StreamJob(schema(value=TEXT), process_batch, file_format="text")
    return StreamJob(CAPTURES, process_batch, with_delivery)


FULL_CYCLE = as_stream(loads.run_cycle)
SYNC_HISTORY = as_stream(loads.load_history)
DAILY_VERSIONS = as_stream(loads.load_version_days)
