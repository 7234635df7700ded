"""Stream files from a landing directory and apply each micro-batch to a table root."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridsnap.sources.catalog import TableRoot
from gridsnap.sources.table import Table

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Approximate ratio of the size of rows in a broadcast hash table to their size on disk.
_SIZE_EXPANSION_FACTOR = 32


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its source schema, file format and micro-batch handler.

    `prepare` filters and projects rows inside the streaming plan, where predicate pushdown and
    column pruning still apply. `keeps` holds accessors for the tables the job owns in a table root.
    """

    schema: StructType
    apply: Callable[[TableRoot, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    file_format: str = "parquet"
    keeps: tuple[Callable[[TableRoot], Table], ...] = ()

    def start(
        self,
        spark: SparkSession,
        landing_path: str,
        root_path: str,
        checkpoint_path: str,
        *,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming files from `landing_path`, resuming from `checkpoint_path`.

        With an `interval` such as "5 minutes" the query keeps polling; without one it processes
        the available files and stops. `max_files` limits the number of files per micro-batch.
        """
        broadcast_conf = _broadcast_limits(spark)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            for setting, value in broadcast_conf.items():
                batch_df.sparkSession.conf.set(setting, value)
            self.apply(TableRoot(batch_df.sparkSession, root_path), batch_df)

        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(reader.load(landing_path))
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def _broadcast_limits(spark: SparkSession) -> dict[str, str]:
    """Derive broadcast join thresholds for the stream's own session from the caller's settings.

    Each batch joins against data stored by all earlier batches, for many tables at once. Spark
    estimates that data's size from its compressed files, so the static threshold is set lower than
    the adaptive one, which uses sizes measured at runtime.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return {
        _BROADCAST_THRESHOLD_SETTING: str(threshold // _SIZE_EXPANSION_FACTOR),
        _ADAPTIVE_BROADCAST_THRESHOLD_SETTING: spark.conf.get(
            _ADAPTIVE_BROADCAST_THRESHOLD_SETTING, str(threshold)
        ),
    }
