"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridsnap.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pages reach several hundred KB, so the default of 4096 rows makes column batches too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A load runs dozens of short queries, and streaming repeats them in every micro-batch. These
    # settings allow generated code to be reused across queries and reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Up to this total input size, processing in a single task is faster than shuffling.
SMALL_BYTES = 2 << 20
# Target on-disk bytes per task, chosen so that the rows (about 20x larger) fit in task memory.
TASK_BYTES = 4 << 20
# Up to this many partitions, Spark writes shuffle output without buffering it. Staying within
# the threshold is worth partitions of up to four times `TASK_BYTES`.
_BYPASS_MERGE_THRESHOLD = 200
# Size estimates at or above this are treated as unknown, e.g. that of a checkpointed join.
_UNKNOWN_BYTES = 1 << 40
# How long to wait for observed metrics before recomputing them.
_METRICS_TIMEOUT_SECONDS = 30

# Work directories registered with the innermost `scratch_scope`.
_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuned default config, overridden by `settings`."""
    builder = SparkSession.builder.appName("gridsnap")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    On a cluster, `spark.checkpoint.dir` must be configured. Only local mode, where all tasks share
    one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="gridsnap-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique work directory path under the shared directory."""
    folder = f"{shared_folder(spark)}/gridsnap-{label}-{uuid.uuid4().hex}"
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete the work directories this thread created in the block.

    Lazy DataFrames read from those directories, so write them out before the block exits.
    """
    folders = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            _remove_work_folder(spark, folder)


def _remove_work_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing within the block to one task per core instead of one per path."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    Pages compress so well that one small file can take minutes to parse. A large input already
    has enough splits and is returned unchanged, without a shuffle.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if num_splits <= num_cores:
        # Splits of a small input can be smaller than a row group, so count only one per file.
        num_splits = min(num_splits, len(scan_df.inputFiles()) or num_splits)
    return scan_df.repartition(num_cores) if 2 * num_splits <= num_cores else scan_df


def repartition_by_source_size(
    rows: DataFrame, keys: Iterable[Column | str], source: DataFrame
) -> DataFrame:
    """Repartition `rows` by `keys`, deriving the partition count from the input size of `source`.

    Aggregating or sorting directly after a scan holds an entire split in memory, with no benefit
    when groups are tiny. After repartitioning, each task holds only its own partition, and
    aggregations that include the keys need no further shuffle. If the source is small or its size
    is unknown, `rows` is returned unchanged.
    """
    size_bytes = _source_bytes(source)
    num_tasks = -(-size_bytes // TASK_BYTES)
    if (
        size_bytes >= _UNKNOWN_BYTES
        or num_tasks <= rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(
        min(num_tasks, max(_BYPASS_MERGE_THRESHOLD, num_tasks // 4)), *keys
    )


def is_small(frame: DataFrame) -> bool:
    """Return whether the total estimated input size of `frame` is at most `SMALL_BYTES`."""
    return _source_bytes(frame) <= SMALL_BYTES


def _source_bytes(frame: DataFrame) -> int:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def compact(frame: DataFrame) -> DataFrame:
    """Coalesce `frame` to one partition if it is small, so that grouping needs no shuffle."""
    return frame.coalesce(1) if is_small(frame) else frame


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, Parquet is compact, supports column pruning and gives Spark size
    statistics for join planning. Lazy DataFrames still depend on the files, so they are only
    deleted if written within a `scratch_scope`.
    """
    spark = frame.sparkSession
    folder = work_folder(spark, label)
    frame.write.parquet(folder, compression="zstd")
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def materialised(
    frame: DataFrame, *split_by: str, group_rows: int | None = None
) -> Iterator[DataFrame]:
    """Materialise `frame` as Parquet in the shared directory, and delete the files on exit.

    Use this for a wide, expensive DataFrame with many consumers: each benefits from column
    pruning, Spark has size statistics, and the data survives executor loss. The output is
    partitioned by `split_by` to allow partition pruning. If `frame` is sorted, limiting row groups
    to `group_rows` rows also lets filters skip most non-matching rows.
    """
    spark = frame.sparkSession
    scratch_dir = work_folder(spark, "scratch")
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    try:
        frame.write.options(**options).partitionBy(list(split_by)).parquet(scratch_dir)
        yield spark.read.schema(frame.schema).parquet(scratch_dir)
    finally:
        _remove_work_folder(spark, scratch_dir)


def with_known_size(frame: DataFrame) -> AbstractContextManager[DataFrame]:
    """Temporarily materialise `frame` to get accurate size statistics, unless its input is small.

    Spark estimates a filtered DataFrame's size from its input, so it would otherwise shuffle the
    other side of a join before finding that this side is small enough to broadcast.
    """
    return nullcontext(frame) if is_small(frame) else materialised(frame)


class Metrics:
    """Bounded-size aggregates observed during a DataFrame write, without an extra Spark job."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()

    def watch(self, frame: DataFrame) -> DataFrame:
        """Attach the observation to `frame` and return the DataFrame to write."""
        return frame.observe(self._observation, *self._aggregates)

    def of(self, written_df: DataFrame) -> dict:
        """Return the metric values by name.

        Observed metrics arrive as a listener event, which Spark may drop under load. On timeout,
        they are recomputed from `written_df`.
        """
        values = {}
        fetch_thread = Thread(
            target=lambda: values.update(self._observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(_METRICS_TIMEOUT_SECONDS)
        return dict(values) or written_df.agg(*self._aggregates).first().asDict()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def start_action(spark: SparkSession, action: Callable[[], object]) -> Future:
    """Start a Spark action in a background thread that inherits the caller's job group and tags."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_together(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion even if one fails; the first failure is then raised.
    """
    futures = [start_action(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
