"""Read landed captures from Parquet, JSON Lines or a directory of saved HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsnap.functions.times import to_utc
from gridsnap.operators.copies import DELIVERY, with_delivery
from gridsnap.schemas import CAPTURES, TEXT, schema
from gridsnap.session import listing_in_few_tasks, ensure_parallelism
from gridsnap.sources.inputs import table_path
from gridsnap.sources.whole_files import read_whole_files
from gridsnap.specs import LAG_REPORTS

CAPTURE_FORMATS = ("parquet", "json", "html")
REQUIRED_FIELDS = ("capture_id", "portal_id", "report", "captured_at", "landed_at")

_LAG_REPORT_NAMES = [spec.report for spec in LAG_REPORTS]


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the captures at `path`, ready for parsing.

    This is read-only, so malformed JSON lines and misnamed files are dropped. To quarantine them
    in a table root, use `plans.transfer.accepted_captures`.
    """
    if fmt == "parquet":
        return read_parquet_captures(spark, path)
    if fmt == "json":
        return ensure_parallelism(
            valid_json_captures(parse_json_lines(spark.read.text(path)))
        )
    if fmt == "html":
        return ensure_parallelism(valid_saved_captures(read_saved_files(spark, path)))
    raise ValueError(
        f"unknown capture format {fmt!r}; expected one of {CAPTURE_FORMATS}"
    )


def read_parquet_captures(spark: SparkSession, *paths: str) -> DataFrame:
    """Read captures from Parquet files or directories and add the delivery column."""
    scan_df = spark.read.schema(CAPTURES).parquet(*paths)
    return with_delivery(scan_df).select(*CAPTURES.names, DELIVERY)


def read_data_dir_captures(
    spark: SparkSession, data_dir: str, name: str = "captures"
) -> DataFrame:
    """Read the captures table in a data directory, ready for parsing."""
    return read_captures(spark, table_path(data_dir, name))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively without opening them. Spark skips empty and hidden files.

    `file` is the file's URI and `path` is the form that readers accept. `modified_at` is in UTC.
    """
    with listing_in_few_tasks(spark):
        files_df = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        to_utc("_metadata.file_modification_time").alias("modified_at"),
        "path",
    ).coalesce(spark.sparkContext.defaultParallelism)


def parse_json_lines(text_df: DataFrame) -> DataFrame:
    """Parse each line as a capture, keeping malformed lines in `broken_line`.

    A line is malformed if it is not JSON matching the capture schema or lacks a required field.
    Timestamps are ISO 8601 without a time zone. The first column must hold the line; any other
    columns are passed through.
    """
    permissive_schema = StructType([*CAPTURES, *schema(_unreadable=TEXT)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}
    parsed = F.from_json(
        _if_single_json_value(F.col("line")), permissive_schema, options
    )
    passthrough_cols = text_df.columns[1:]
    # Expand the struct with a generator so that downstream filters do not re-parse each line.
    lines_df = text_df.toDF("line", *passthrough_cols).select(
        "*", F.inline_outer(F.array(parsed))
    )
    is_valid = F.col("_unreadable").isNull()
    for name in REQUIRED_FIELDS:
        is_valid &= F.col(name).isNotNull()
    broken_line = F.when(~is_valid, F.col("line")).alias("broken_line")
    return lines_df.select(*CAPTURES.names, *passthrough_cols, broken_line)


def valid_json_captures(lines_df: DataFrame) -> DataFrame:
    """Return the valid captures from parsed JSON lines, dropping malformed lines."""
    return lines_df.where(F.isnull("broken_line")).drop("broken_line")


def read_saved_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as a capture, with additional `path` and `problem` columns.

    Files are UTF-8 and named `report=<name>/portal_id=<number>/<capture id>.html`. The ID may be
    preceded by `feed=<name>`, `cut_off=<time>` and `captured_at=<time>`, in that order, each
    followed by a slash or a comma. Feeds are URL-encoded and timestamps are formatted like
    `20240301T070200`, with optional fractional seconds. `captured_at` defaults to the file's
    modification time in the session time zone. `alert_text` and `fetch_error` are always null.

    `problem` is `misnamed` if the path does not identify a valid capture, or `no_feed` for a lag
    report without a feed, which cannot add rows to the history. Empty and hidden files are skipped.
    """
    ts_pattern = r"(\d{8}T\d{6}(?:\.\d{1,6})?)"
    path_pattern = (
        r"/report=([^/]+)/portal_id=(-?\d+)/(?:feed=([^/,]+)[/,])?"
        rf"(?:cut_off={ts_pattern}[/,])?(?:captured_at={ts_pattern}[/,])?(-?\d+)\.html\z"
    )
    report, portal_id, feed, cut_off, captured_at, capture_id = (
        F.nullif(F.regexp_extract("path", path_pattern, group), F.lit(""))
        for group in range(1, 7)
    )

    def parse_timestamp(raw_ts: Column) -> Column:
        formatted_ts = F.regexp_replace(
            raw_ts, r"\A(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
        )
        return formatted_ts.try_cast("timestamp_ntz")

    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    columns = {
        "report": report,
        "portal_id": portal_id.try_cast("long"),
        "feed": F.coalesce(F.try_url_decode(feed), feed),
        "capture_id": capture_id.try_cast("long"),
        "cut_off": parse_timestamp(cut_off),
        "captured_at": F.coalesce(parse_timestamp(captured_at), modified_at),
        "landed_at": modified_at,
        "html": F.col("content"),
    }
    is_misnamed = columns["portal_id"].isNull() | columns["capture_id"].isNull()
    for raw_ts in (cut_off, captured_at):
        is_misnamed |= raw_ts.isNotNull() & parse_timestamp(raw_ts).isNull()
    problem = F.when(is_misnamed, "misnamed").when(
        report.isin(_LAG_REPORT_NAMES) & feed.isNull(), "no_feed"
    )
    return read_whole_files(spark, path).select(
        *[
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CAPTURES
        ],
        "path",
        problem.alias("problem"),
    )


def valid_saved_captures(files_df: DataFrame) -> DataFrame:
    """Return the valid captures from saved files, dropping misnamed files."""
    return files_df.where(~F.col("problem").eqNullSafe("misnamed")).select(
        CAPTURES.names
    )


def _if_single_json_value(line: Column) -> Column:
    """Return `line` if it contains exactly one JSON value, otherwise null.

    `from_json` stops after the first value and would silently drop a concatenated capture.
    """
    return F.when(
        F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, line
    )
