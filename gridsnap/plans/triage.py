"""Jobs that record capture errors and data quality issues without loading the captures.

Jobs skip parsing captures they have already processed. Each job tracks these in its own ledger,
because a table allows only one writer at a time and the jobs may run concurrently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridsnap.functions.choices import is_report
from gridsnap.operators.pages import check_pages
from gridsnap.plans import steps
from gridsnap.plans.batch import apply_captures
from gridsnap.sources.catalog import TableRoot
from gridsnap.specs import LAG_REPORTS


def log_captures(tables: TableRoot, captures: DataFrame) -> None:
    """Write each capture and its outcome to `capture_log`."""
    apply_captures(tables, captures, [steps.log_outcomes], ledger_name="outcome_ledger")


def log_errors(tables: TableRoot, captures: DataFrame) -> None:
    """Write all errors found in the captures to `error_log`."""
    apply_captures(tables, captures, [steps.log_errors], ledger_name="error_ledger")


def queue_alerts(tables: TableRoot, captures: DataFrame) -> None:
    """Queue errors that match a route in the `alerts` outbox. Its consumer handles delivery."""
    apply_captures(tables, captures, [steps.queue_alerts], ledger_name="alert_ledger")


def quarantine_rows(tables: TableRoot, captures: DataFrame) -> None:
    """Split the rows of lag pages into `accepted_rows` and `quarantine`."""
    load_steps = [steps.keep_accepted_rows, steps.quarantine_rejects]
    lag_captures = captures.where(is_report(LAG_REPORTS))
    parse_fn = partial(check_pages, specs=LAG_REPORTS)
    apply_captures(
        tables, lag_captures, load_steps, parse_fn, ledger_name="quarantine_ledger"
    )
