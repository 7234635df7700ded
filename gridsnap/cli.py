"""Load captured report pages into a table root, maintain it, and report on it."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import TypeVar, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsnap.files import path_exists
from gridsnap.operators.exceptions import FilterValues
from gridsnap.operators.history import RETENTION_DAYS
from gridsnap.operators.rejects import WiderRules
from gridsnap.plans import (
    backfill,
    custom,
    loads,
    mirror,
    repair,
    transfer,
    triage,
    upkeep,
)
from gridsnap.plans.batch import TableWriteError
from gridsnap.plans.carrying import read_staging_as_of
from gridsnap.plans.dead_letters import delivery_status
from gridsnap.plans.landing import LandingJob
from gridsnap.queries.registry import QUERIES
from gridsnap.schemas import LONG, TIME, schema
from gridsnap.session import build_session, scratch_scope
from gridsnap.sources import database
from gridsnap.sources.captures import CAPTURE_FORMATS
from gridsnap.sources.catalog import LAYOUTS, LIVE_GRANULARITY, Granularity, TableRoot
from gridsnap.sources.log_files import write_log_files
from gridsnap.sources.partitions import between_days
from gridsnap.specs import INVENTORY, SYNC, ReportSpec, SpecError
from gridsnap.streaming import bursts, readings, runs
from gridsnap.streaming.loads import as_stream

Built = TypeVar("Built")

LOADS = {
    "cycle": loads.run_cycle,
    "carried-cycle": partial(loads.run_cycle, carry_forward=True),
    "realigned-cycle": loads.run_realigned_cycle,
    "sync": loads.load_sync,
    "inventory": loads.load_inventory,
    "pos": loads.load_pos_versions,
    "kiosk": loads.load_kiosk_versions,
    "sync-with-retention": loads.load_sync_with_retention,
    "sync-by-timetable": partial(loads.load_by_timetable, reports=[SYNC]),
    "inventory-by-timetable": partial(loads.load_by_timetable, reports=[INVENTORY]),
    "history": loads.load_history,
    "carry-forward": partial(loads.load_lag, carry_forward=True),
    "database": lambda tables, captures: _refresh_database(
        tables, captures, resend=False
    ),
    "resend-database": lambda tables, captures: _refresh_database(
        tables, captures, resend=True
    ),
    "version-days": loads.load_version_days,
    "refresh-staging": loads.refresh_staging,
    "replace-staging": loads.replace_staging,
    "replay-failed": loads.replay_failed_runs,
    "merge-recaptured": loads.merge_recaptured,
    "backfill": backfill.backfill_history,
    "restore-days": upkeep.restore_version_days,
    "all-clear": upkeep.mark_all_clear,
    "classify": triage.log_captures,
    "log-errors": triage.log_errors,
    "alerts": triage.queue_alerts,
    "quarantine": triage.quarantine_rows,
}
MONITORS = {
    "failure-bursts": bursts.FAILURE_BURSTS,
    "run-pairs": runs.RUN_PAIRS,
    "hourly-lag": readings.HOURLY_LAG,
    "store-state": readings.STORE_STATE,
}
IMPORTS = {
    "json": transfer.import_json_lines,
    "html": transfer.import_saved_pages,
    "logs": transfer.import_log_files,
}

_PARAMETER_PARSERS = {
    int: int,
    str: str,
    str | None: lambda text: text or None,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    FilterValues: lambda text: text.split(",") if text else None,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except FileNotFoundError as error:
        raise SystemExit(f"Not found: {error}") from error
    except TableWriteError as error:
        raise SystemExit(f"Not written, so run the load again: {error}") from error
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise SystemExit(error.getMessage()) from error
        raise


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridsnap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    key_value_options = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable[[Namespace], None], /, **positional
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--conf", **key_value_options, help="a Spark setting")
        for argument, choices in positional.items():
            subparser.add_argument(argument, choices=choices)
        return subparser

    subparser = add_command("init", _init, root=None)
    subparser.add_argument("--adopt", metavar="DATA_DIR")
    subparser.add_argument(
        "--buckets",
        type=int,
        help=f"portal buckets, for good ({LIVE_GRANULARITY.buckets})",
    )

    for subparser in (
        add_command("load", _load, job=LOADS, captures=None, root=None),
        add_command("load-spec", _load_spec, spec=None, captures=None, root=None),
    ):
        subparser.add_argument("--format", choices=CAPTURE_FORMATS, default="parquet")

    subparser = add_command("ingest", _ingest, job=LOADS, landing=None, root=None)
    subparser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    subparser.add_argument(
        "--max-files", type=int, default=LandingJob.max_files, help="files at a time"
    )

    add_command("repair", _repair, rules=None, root=None)

    jobs = [*LOADS, *MONITORS]
    subparser = add_command(
        "stream", _stream, job=jobs, landing=None, root=None, checkpoint=None
    )
    subparser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    subparser.add_argument(
        "--interval", help="keep polling at this interval, such as '5 minutes'"
    )
    subparser.add_argument("--max-files", type=int, help="files per batch")

    subparser = add_command("snapshot", _snapshot, root=None)
    subparser.add_argument("--run-time", type=_parse_local_time, required=True)

    subparser = add_command("staging", _show_staging, root=None)
    subparser.add_argument("--as-of", type=_parse_local_time, required=True)
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    subparser = add_command("spool", _show_spool, root=None)
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    subparser = add_command("rollback", _rollback, root=None)
    subparser.add_argument("--portal", type=int, nargs="+", required=True)
    subparser.add_argument("--cut-off", type=_parse_local_time, required=True)

    subparser = add_command("expire", _expire, root=None)
    subparser.add_argument("--as-of", type=_parse_local_time, required=True)
    subparser.add_argument("--days", type=int, default=RETENTION_DAYS)

    subparser = add_command("merge-files", _merge_files, root=None)
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="leave earlier days alone"
    )

    add_command("compact", _compact, root=None)
    add_command("import", _import, kind=IMPORTS, folder=None, root=None)
    add_command("export", _export, root=None).add_argument(
        "tables", choices=LAYOUTS, nargs="+"
    )
    add_command("export-log", _export_log, root=None, folder=None)
    add_command("queries", _list_queries)

    subparser = add_command("query", _query, name=None, data_dir=None)
    subparser.add_argument(
        "--set", **key_value_options, help="a parameter of the query"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _init(arguments: Namespace) -> None:
    """Initialize a table root, optionally by copying existing tables."""
    tables = TableRoot(_create_session(arguments), arguments.root)
    try:
        granularity = (
            None
            if arguments.buckets is None
            else Granularity(arguments.buckets, hourly=True)
        )
        transfer.initialise(tables, arguments.adopt, granularity)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _load(arguments: Namespace) -> None:
    """Load a directory of captures into a table root."""
    with _read_captures(arguments) as captures:
        LOADS[arguments.job](_open_table_root(arguments), captures)


def _load_spec(arguments: Namespace) -> None:
    """Load a report defined by a JSON spec file."""
    spec = _from_json(arguments.spec, ReportSpec.from_dict)
    with _read_captures(arguments) as captures:
        custom.load_report(_open_table_root(arguments), captures, spec)


def _ingest(arguments: Namespace) -> None:
    """Incrementally load new and modified files from a landing directory into a table root."""
    tables = _open_table_root(arguments)
    job = LandingJob(
        arguments.job, LOADS[arguments.job], arguments.format, arguments.max_files
    )
    with scratch_scope(tables.spark):
        aggregates = [F.sum(name).alias(name) for name in ("rows_read", "new_captures")]
        files_by_state = job.run(tables, arguments.landing).groupBy("state")
        files_by_state.agg(F.count("*").alias("files"), *aggregates).show()


def _repair(arguments: Namespace) -> None:
    """Reprocess rejected rows using relaxed validation rules from a JSON file."""
    rules = _from_json(arguments.rules, WiderRules.from_dict)
    tables = _open_table_root(arguments)
    repair.reprocess_rejects(tables, rules)
    repair.repair_report(tables).groupBy("report", "released").count().show()


def _stream(arguments: Namespace) -> None:
    """Stream files from a landing directory into a table root."""
    is_json = arguments.format == "json"
    if arguments.job in MONITORS and is_json:
        raise SystemExit(f"{arguments.job} reads Parquet files only.")
    job = MONITORS.get(arguments.job) or as_stream(LOADS[arguments.job], is_json)
    tables = _open_table_root(arguments)
    paths = (arguments.landing, tables.path, arguments.checkpoint)
    job.start(
        tables.spark, *paths, interval=arguments.interval, max_files=arguments.max_files
    ).awaitTermination()


def _snapshot(arguments: Namespace) -> None:
    """Snapshot all staged rows into the history."""
    upkeep.snapshot_staging(_open_table_root(arguments), arguments.run_time)


def _show_staging(arguments: Namespace) -> None:
    """Show the staged rows as of a given timestamp."""
    _write_or_show(
        read_staging_as_of(_open_table_root(arguments), arguments.as_of),
        arguments.output,
    )


def _show_spool(arguments: Namespace) -> None:
    """Show log entries and alerts awaiting redelivery after a failed table write."""
    _write_or_show(
        delivery_status(_open_table_root(arguments)).where("waiting > 0"),
        arguments.output,
    )


def _rollback(arguments: Namespace) -> None:
    """Delete history rows for the given portals and cut-off."""
    tables = _open_table_root(arguments)
    run_keys = [(portal, arguments.cut_off) for portal in arguments.portal]
    rollback_df = tables.spark.createDataFrame(
        run_keys, schema(portal_id=LONG, cut_off=TIME)
    )
    upkeep.rollback_runs(tables, rollback_df)


def _expire(arguments: Namespace) -> None:
    """Delete history older than the retention period."""
    upkeep.expire_history(_open_table_root(arguments), arguments.as_of, arguments.days)


def _merge_files(arguments: Namespace) -> None:
    """Compact small files from batch appends in place."""
    tables = _open_table_root(arguments)
    monitor_tables = [
        get_table(tables) for job in MONITORS.values() for get_table in job.keeps
    ]
    upkeep.merge_small_files(
        tables, arguments.since and between_days(arguments.since), monitor_tables
    )


def _compact(arguments: Namespace) -> None:
    """Write a deduplicated version of the history with one row per store and snapshot."""
    tables = _open_table_root(arguments)
    upkeep.compact_history(tables, tables["sync_history"].read())


def _import(arguments: Namespace) -> None:
    """Import JSON Lines, saved pages or text logs into a table root."""
    IMPORTS[arguments.kind](_open_table_root(arguments), arguments.folder)


def _export(arguments: Namespace) -> None:
    """Append tables to the database configured in the Spark session."""
    tables = _open_table_root(arguments)
    connection = _get_connection(tables.spark)
    transfer.export_tables(
        {name: tables[name].read() for name in arguments.tables}, connection
    )


def _export_log(arguments: Namespace) -> None:
    """Write the error log as text files to a new directory."""
    write_log_files(_open_table_root(arguments)["error_log"].read(), arguments.folder)


def _list_queries(_: Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in sorted(QUERIES.items()):
        parameters = "".join(
            f" [{parameter}=...]" for parameter in _get_parameter_parsers(query)
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: Namespace) -> None:
    """Run a named, read-only query against a data directory or table root."""
    if arguments.name not in QUERIES:
        raise SystemExit(
            f"There is no query {arguments.name!r}; 'gridsnap queries' lists them."
        )
    query, parameters = QUERIES[arguments.name], {}
    parsers = _get_parameter_parsers(query)
    for name, text in arguments.set:
        if name not in parsers:
            raise SystemExit(
                f"{arguments.name} has no parameter {name!r}, only {list(parsers)}."
            )
        try:
            parameters[name] = parsers[name](text)
        except ValueError as error:
            raise SystemExit(f"{name}: {error}") from error
    _write_or_show(
        query(_create_session(arguments), arguments.data_dir, **parameters),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _get_parameter_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each supported query parameter, based on its type hint."""
    hints = get_type_hints(query)
    return {
        name: _PARAMETER_PARSERS[hints[name]]
        for name in query.__kwdefaults__ or {}
        if hints[name] in _PARAMETER_PARSERS
    }


def _from_json(path: str, from_dict: Callable[[dict], Built]) -> Built:
    try:
        return from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, json.JSONDecodeError, SpecError) as error:
        raise SystemExit(f"{path}: {error}") from error


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_local_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ValueError("times are local and carry no zone")
    return timestamp


def _create_session(arguments: Namespace) -> SparkSession:
    return build_session(settings=dict(arguments.conf))


def _open_table_root(arguments: Namespace) -> TableRoot:
    tables = TableRoot(_create_session(arguments), arguments.root)
    if not tables["alert_routes"].exists():
        raise SystemExit(
            f"{arguments.root} is not a table root; 'gridsnap init' sets one up."
        )
    return tables


def _read_captures(arguments: Namespace) -> AbstractContextManager[DataFrame]:
    tables = _open_table_root(arguments)
    if not path_exists(tables.spark, arguments.captures):
        raise FileNotFoundError(arguments.captures)
    return transfer.accepted_captures(tables, arguments.captures, arguments.format)


def _refresh_database(tables: TableRoot, captures: DataFrame, resend: bool) -> None:
    mirror.refresh_database(tables, captures, _get_connection(tables.spark), resend)


def _get_connection(spark: SparkSession) -> database.Connection:
    connection = database.configured_connection(spark)
    if connection is None:
        raise SystemExit(
            f"Set {database.SETTING_PREFIX}url to the database to write to."
        )
    return connection
