"""Helpers for validating query results against DuckDB on the same input files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return conn


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows, including duplicates, match `sql`; return the row count."""
    with connect(data_dir) as conn:
        conn.register("actual", result)
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.execute(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema
        columns = ", ".join(
            f'"{col}"::FLOAT' if dtype == "DOUBLE" else f'"{col}"'
            for col, dtype in expected_schema
        )
        unexpected, missing = (
            conn.execute(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert not unexpected and not missing, (
            f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
            f"{len(missing)} missing rows, such as {missing[:3]}"
        )
        return conn.execute("SELECT count(*) FROM expected").fetchall()[0][0]
