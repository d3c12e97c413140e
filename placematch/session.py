"""Spark session setup, the shared scratch directory, and execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placematch.errors import PlacematchError

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance and cleanup settings for large, long-running jobs. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_SPLIT_BYTES = 128 << 20
_MAX_PLAUSIBLE_SIZE_ESTIMATE = 2**256

_scratch_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("placematch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is shared by all executors.

    It is located under ``spark.checkpoint.dir``. Only local sessions may leave that unset, in which
    case a temporary directory is created and removed on process exit.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise PlacematchError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="placematch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory so the result survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    # Checkpoints inherit the plan's size estimate and joins multiply estimates, so in iterative jobs
    # it quickly grows to millions of digits. Writing to Parquet resets it to the actual size.
    return (
        rows.checkpoint()
        if is_small(rows, _MAX_PLAUSIBLE_SIZE_ESTIMATE)
        else materialize_as_parquet(rows)
    )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet: slower to write than a checkpoint, much faster to scan."""
    path = f"{get_scratch_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def is_small(rows: DataFrame, max_bytes: int = _SPLIT_BYTES) -> bool:
    """Return whether Spark's size estimate is below ``max_bytes``. Use only as a tuning hint."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < max_bytes
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, or the number of cores if that is higher."""
    configured = (int(spark.conf.get(setting) or 0) for setting in _PARTITION_SETTINGS)
    return max(spark.sparkContext.defaultParallelism, *configured)


def task_count(rows: DataFrame) -> int:
    """Return the target task count: one per core for small inputs, else ``shuffle_partitions``."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_tasks = shuffle_partitions(spark)
    return cores if max_tasks == cores or is_small(rows) else max_tasks


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a stage that is compute-heavy relative to its input size.

    AQE would coalesce a small input into one partition. It sizes large inputs well on its own.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if task_count(rows) == cores
        else rows.repartition(*keys)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small but expensive-to-process input across all cores.

    Rows are hash-partitioned by the first (id) column. Larger inputs are returned unchanged.
    """
    if not is_small(rows):
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, rows.columns[0]
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that their stages share the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with an exact size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
