"""Tests that small file sizes do not trigger broadcasts of tables that grow with every load."""

from __future__ import annotations

from gridsnap import session
from gridsnap.schemas import LONG, schema
from gridsnap.sources.table import Layout, Table
from gridsnap.streaming.landing import StreamJob
from tests.builders import physical_plan


def test_merge_does_not_broadcast_stored_keys(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "ids"), Layout(schema(id=LONG), key=("id",)))
    appended = []
    table.create(spark.range(1000))
    monkeypatch.setattr(session, "SMALL_BYTES", 1000)
    monkeypatch.setattr(table, "_append", lambda df, _: appended.append(df))
    table.merge(spark.range(990, 1010))
    assert "Broadcast" not in physical_plan(appended[0]) and appended[0].count() == 10


def test_stream_accounts_for_compression_without_changing_caller_session(
    spark, tmp_path
):
    def explain_anti_join(df):
        return physical_plan(
            df.join(df.sparkSession.read.parquet(stored_ids_path), "id", "left_anti")
        )

    stored_ids_path, *stream_dirs = (
        str(tmp_path / name) for name in ("known", "landing", "root", "state")
    )
    spark.range(500_000).write.parquet(stored_ids_path)
    spark.range(3).write.parquet(stream_dirs[0])
    plans = []
    job = StreamJob(
        schema(id=LONG), lambda _, batch_df: plans.append(explain_anti_join(batch_df))
    )
    job.start(spark, *stream_dirs).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0] and "Broadcast" not in plans[0]
    assert "Broadcast" in explain_anti_join(spark.range(3))
