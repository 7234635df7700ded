"""Message formatting for error logs and alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsnap.functions.choices import case_when
from gridsnap.functions.times import format_log_time

# Message prefix for each kind of entry in the collectors' logs.
LOG_PREFIXES = {
    "failed": "An error occurred",
    "rejected": "Database error",
    "alert": "Alert found",
    "no_grid": "Element not found",
}
_ALERT_PREFIXES = {**LOG_PREFIXES, "alert": "Alert"}


def format_log_message(kind: Column, detail: Column) -> Column:
    """Format the log message for an error of the given kind."""
    return _format_message(kind, detail, LOG_PREFIXES)


def format_log_line(logged_at: Column, message: Column) -> Column:
    """Format a timestamp and message as a text log line."""
    return F.concat(format_log_time(logged_at), F.lit(": "), message)


def alert_text(title: Column, kind: Column, detail: Column) -> Column:
    """Format an alert as its title followed by the message on a new line."""
    return F.concat(title, F.lit("\n"), _format_message(kind, detail, _ALERT_PREFIXES))


def classify_message(message: Column) -> Column:
    """Return the error kind that matches a log message's prefix, or `other`."""
    kinds = [
        F.when(message.startswith(prefix), kind)
        for kind, prefix in LOG_PREFIXES.items()
    ]
    return F.coalesce(*kinds, F.lit("other"))


def _format_message(
    kind: Column, detail: Column, prefixes: Mapping[str, str]
) -> Column:
    prefix = case_when(kind, prefixes).otherwise(prefixes["rejected"])
    return F.concat(prefix, F.lit(": "), detail)
