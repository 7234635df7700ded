"""Read and write relational tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsnap.files import resolve_hadoop_path
from gridsnap.schemas import TIME
from gridsnap.session import is_local, materialised, work_folder

SETTING_PREFIX = "spark.gridsnap.jdbc."

_SEND_ATTEMPTS = 3


@dataclass(frozen=True)
class Connection:
    """A JDBC URL and its options, such as `user` and `password`. Both are excluded from `repr`.

    `max_connections` limits how many tasks connect to the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 5000


def configured_connection(spark: SparkSession) -> Connection | None:
    """Build a connection from `spark.gridsnap.jdbc.url`, or return None if it is unset.

    Other config keys with the same prefix become connection options.
    """
    options = {
        key.removeprefix(SETTING_PREFIX): spark.conf.get(key)
        for key in spark.conf.getAll
        if key.startswith(SETTING_PREFIX)
    }
    return Connection(options.pop("url"), options) if "url" in options else None


def embedded_connection(spark: SparkSession) -> Connection:
    """Return a connection to a new embedded Derby database, to test exports without a server.

    Requires local mode, because no other process can access the database.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, work_folder(spark, "database"))
    if not is_local(spark) or fs.getScheme() != "file":
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach."
        )
    db_path = hadoop_path.toUri().getPath()
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return Connection(f"jdbc:derby:{db_path};create=true")


def write_jdbc(rows: DataFrame, connection: Connection, table: str) -> None:
    """Append `rows` to a table, creating it if it does not exist.

    Each task writes in one transaction, so a failed task leaves no partial data. Delivery is still
    at-least-once: if an executor is lost just after committing, the retried task writes duplicates.
    `replace_rows` builds exactly-once delivery on top of this.
    """
    rows = _convert_time_zone(
        rows, _jdbc_time_zone(rows.sparkSession, connection), "UTC"
    )
    rows.write.format("jdbc").mode("append").save(
        **_options(connection, table), batchsize=connection.batch_size
    )


def replace_rows(
    rows: DataFrame,
    connection: Connection,
    table: str,
    slices: DataFrame | None = None,
    delete_condition: str = "1 = 1",
) -> None:
    """Atomically delete the rows matching `slices` and insert `rows`, with exactly-once semantics.

    A target row is deleted if a row in `slices` has the same `portal_id` and satisfies
    `delete_condition`, an SQL template with placeholders for `{table}`, `{slices}` and column
    names. Without `slices`, this is an append. Both DataFrames are written to scratch tables, then
    applied in a single database transaction. The target table is created if it does not exist.
    Timestamps that exceed the target column's precision raise `ValueError`.
    """
    spark = rows.sparkSession
    quote = _dialect(spark, connection).quoteIdentifier
    with ExitStack() as stack:
        link = stack.enter_context(closing(_connect(spark, connection)))
        if not _has_table(link, table):
            _execute_transaction(
                link, build_create_table_sql(spark, connection, table, rows.schema)
            )
        rows = stack.enter_context(materialised(rows))
        validate_timestamp_precision(
            rows, _jdbc_reader(spark, connection, table).load().schema
        )
        source_table = stack.enter_context(_scratch_table(link, rows, connection))
        columns = ", ".join(map(quote, rows.columns))
        statements = [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source_table}"
        ]
        if slices is not None:
            slices = stack.enter_context(materialised(slices))
            keys_table = stack.enter_context(_scratch_table(link, slices, connection))
            quoted_cols = {
                name: quote(name) for name in (*rows.columns, *slices.columns)
            }
            _execute_transaction(
                link,
                f"CREATE INDEX {keys_table}_i ON {keys_table} ({quoted_cols['portal_id']})",
            )
            predicate = (
                "{table}.{portal_id} = {slices}.{portal_id} AND " + delete_condition
            )
            subquery = f"SELECT 1 FROM {keys_table} WHERE {predicate.format(table=table, slices=keys_table, **quoted_cols)}"
            statements.insert(0, f"DELETE FROM {table} WHERE EXISTS ({subquery})")
        _execute_transaction(link, *statements)


def build_create_table_sql(
    spark: SparkSession, connection: Connection, table: str, schema: StructType
) -> str:
    """Build CREATE TABLE DDL using Spark's type mapping, but with microsecond timestamps."""
    dialect = _dialect(spark, connection)
    jvm_sql = spark._jvm.org.apache.spark.sql
    timestamp_type = (
        "DATETIME2" if connection.url.startswith("jdbc:sqlserver") else "DATETIME(6)"
    )
    column_defs = []
    for column in schema:
        data_type = jvm_sql.types.DataType.fromJson(column.dataType.json())
        jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, dialect
        )
        sql_type = jdbc_type.databaseTypeDefinition()
        sql_type = timestamp_type if sql_type == "DATETIME" else sql_type
        column_defs.append(f"{dialect.quoteIdentifier(column.name)} {sql_type}")
    return f"CREATE TABLE {table} ({', '.join(column_defs)})"


def validate_timestamp_precision(rows: DataFrame, target_schema: StructType) -> None:
    """Raise `ValueError` if a timestamp exceeds its JDBC column's fractional-second precision."""
    for column in target_schema:
        scale = column.metadata.get("scale", 6)
        if column.dataType == TIME and scale < 6 and column.name in rows.columns:
            exceeds_precision = (
                F.col(column.name).cast("string").rlike(rf"\.\d{{{scale + 1}}}")
            )
            if not rows.where(exceeds_precision).isEmpty():
                raise ValueError(f"{column.name} keeps only {scale} digits of a second")


def read_jdbc(
    spark: SparkSession, connection: Connection, table: str, partition_col: str
) -> DataFrame:
    """Read a table in parallel, range-partitioned on the integer column `partition_col`."""
    df = _jdbc_reader(spark, connection, table).load()
    lower, upper = df.agg(F.min(partition_col), F.max(partition_col)).first()
    if lower is not None:
        bounds = {
            "partitionColumn": partition_col,
            "lowerBound": lower,
            "upperBound": upper,
        }
        df = _jdbc_reader(spark, connection, table).load(**bounds)
    return _convert_time_zone(df, "UTC", _jdbc_time_zone(spark, connection))


def _jdbc_reader(
    spark: SparkSession, connection: Connection, table: str
) -> DataFrameReader:
    return spark.read.format("jdbc").options(
        **_options(connection, table),
        fetchsize=connection.batch_size,
        preferTimestampNTZ=True,
    )


@contextmanager
def _scratch_table(
    link: JavaObject, rows: DataFrame, connection: Connection
) -> Iterator[str]:
    """Write materialised `rows` to a scratch table, yield its name and drop it on exit.

    If a task retry writes duplicates, the table is cleared and reloaded.
    """
    spark = rows.sparkSession
    name = f"gridsnap_{uuid.uuid4().hex[:16]}"
    _execute_transaction(
        link, build_create_table_sql(spark, connection, name, rows.schema)
    )
    try:
        for _ in range(_SEND_ATTEMPTS):
            write_jdbc(rows, connection, name)
            count_df = _jdbc_reader(
                spark, connection, f"(SELECT COUNT(*) AS n FROM {name}) sent"
            ).load()
            if count_df.first()[0] == rows.count():
                yield name
                return
            _execute_transaction(link, f"DELETE FROM {name}")
        raise RuntimeError(
            "The database kept receiving rows twice; nothing was changed."
        )
    finally:
        _execute_transaction(link, f"DROP TABLE {name}")


def _connect(spark: SparkSession, connection: Connection) -> JavaObject:
    properties = spark._jvm.java.util.Properties()
    for key, value in connection.options.items():
        properties.setProperty(key, value)
    link = spark._jvm.java.sql.DriverManager.getConnection(connection.url, properties)
    link.setAutoCommit(False)
    return link


def _execute_transaction(link: JavaObject, *statements: str) -> None:
    """Execute SQL statements in a single transaction."""
    try:
        with closing(link.createStatement()) as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)
        link.commit()
    finally:
        link.rollback()


def _has_table(link: JavaObject, table: str) -> bool:
    try:
        _execute_transaction(link, f"SELECT 1 FROM {table} WHERE 1 = 0")
    except Py4JJavaError:
        return False
    return True


def _dialect(spark: SparkSession, connection: Connection) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(connection.url)


def _jdbc_time_zone(spark: SparkSession, connection: Connection) -> str:
    """Return the time zone that `timestamp_ntz` values are shifted into on a JDBC write.

    Most Spark dialects treat these values as UTC, and JDBC then stores them in the JVM's time
    zone. Applying the inverse conversion first is exact, except for times the zone skips, such
    as those in a DST gap.
    """
    jvm = spark._jvm
    dialect = _dialect(spark, connection)
    for month in (1, 7):
        probe = jvm.java.time.LocalDateTime.parse(f"2024-{month:02}-15T12:00")
        if (
            not dialect.convertTimestampNTZToJavaTimestamp(probe)
            .toLocalDateTime()
            .equals(probe)
        ):
            return jvm.java.util.TimeZone.getDefault().getID()
    return "UTC"


def _convert_time_zone(rows: DataFrame, source_tz: str, target_tz: str) -> DataFrame:
    if source_tz == target_tz:
        return rows
    ntz_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    return rows.withColumns(
        {
            name: F.convert_timezone(F.lit(source_tz), F.lit(target_tz), name)
            for name in ntz_cols
        }
    )


def _options(connection: Connection, table: str) -> dict[str, object]:
    return {
        "numPartitions": connection.max_connections,
        **connection.options,
        "url": connection.url,
        "dbtable": table,
    }
