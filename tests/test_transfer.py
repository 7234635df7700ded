"""Test data round trips through JSON Lines, saved pages, text logs and a database."""

from __future__ import annotations

from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from gridsnap.defaults import build_default_tables
from gridsnap.plans import loads
from gridsnap.schemas import SYNC_STAGING, TIME
from gridsnap.sources import database
from gridsnap.sources.inputs import read_table
from tests.builders import (
    at,
    row_multiset,
    capture,
    make_frame,
    history_row,
    settings,
    values,
)


def test_failed_replace_preserves_existing_rows(spark):
    existing_df = make_frame(spark, [history_row()], SYNC_STAGING)
    connection = database.embedded_connection(spark)
    database.replace_rows(existing_df, connection, "staged")
    invalid_df = existing_df.withColumnRenamed("status", "unknown")
    with pytest.raises(Py4JJavaError, match="unknown"):
        database.replace_rows(
            invalid_df, connection, "staged", existing_df.select("portal_id")
        )
    assert row_multiset(
        database.read_jdbc(spark, connection, "staged", "portal_id")
    ) == row_multiset(existing_df)


def test_fractional_seconds_are_preserved_or_rejected(spark):
    # Dummy URL; no connection is opened.
    connection = database.Connection("jdbc:mysql://host/db")
    statement = database.build_create_table_sql(
        spark, connection, "staged", SYNC_STAGING
    )
    assert statement.count("DATETIME") == statement.count("DATETIME(6)") == 2

    df = make_frame(spark, [history_row(trx_ts=at("07:00:00.250"))], SYNC_STAGING)
    database.validate_timestamp_precision(
        df, StructType().add("trx_ts", TIME, metadata={"scale": 2})
    )
    with pytest.raises(ValueError, match="trx_ts"):
        database.validate_timestamp_precision(
            df, StructType().add("trx_ts", TIME, True, {"scale": 0})
        )


def test_database_stores_local_times_regardless_of_jvm_time_zone(spark, request):
    time_zone_cls = spark._jvm.java.util.TimeZone
    request.addfinalizer(partial(time_zone_cls.setDefault, time_zone_cls.getDefault()))
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Asia/Jakarta"))

    df = make_frame(spark, [history_row(trx_ts=at("21:00"))], SYNC_STAGING)
    connection = database.embedded_connection(spark)
    database.write_jdbc(df, connection, "staged")
    cast_query = 'SELECT CAST("trx_ts" AS VARCHAR(30)) AS stored FROM staged'
    stored_df = spark.read.load(format="jdbc", url=connection.url, query=cast_query)
    assert values(stored_df, "stored") == ["2024-03-01 21:00:00.0"]
    assert row_multiset(
        database.read_jdbc(spark, connection, "staged", "portal_id")
    ) == row_multiset(df)


def test_connection_is_read_from_config_and_redacted_in_repr(spark):
    assert database.configured_connection(spark) is None
    # The URL and password are dummy test values.
    options = {"url": "jdbc:example://host/db", "password": "made-up"}
    with settings(
        spark, {database.SETTING_PREFIX + key: value for key, value in options.items()}
    ):
        connection = database.configured_connection(spark)
    assert {"url": connection.url, **connection.options} == options
    assert "made-up" not in repr(connection) and "host" not in repr(connection)


def test_default_timetables_and_routes_match_sample_data(spark, sample_dir):
    for name, df in build_default_tables(spark).items():
        assert row_multiset(df.drop("title")) == row_multiset(
            read_table(spark, sample_dir, name).drop("title")
        )
