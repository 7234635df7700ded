"""Registry of all named queries, for the CLI and other callers that look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridsnap.queries import collectors, exceptions, lag, loads, models, pages, versions

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (pages, loads, exceptions, collectors, lag, versions, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
