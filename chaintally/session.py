"""Spark session settings, shared scratch space and lineage truncation."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
_CACHE_MAY_REPARTITION = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_SETTING_LOCK = threading.Lock()
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single indexer micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep unbounded streaming state on disk. The default state store holds it all on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName("chaintally").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to all executors.

    It must be configured except in local mode, where it defaults to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chaintally-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/chaintally/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet so the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate. An iterative self-join would square that
    estimate on every iteration, until planning takes longer than execution.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    store_fn: Callable[[DataFrame], Result], rows: DataFrame, **aggregates: str
) -> tuple[Result, dict[str, Any]]:
    """Pass `rows` to `store_fn`, such as `checkpoint`, and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )
    return store_fn(observed), observation.get


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block.

    Unless `keep_partitioning` is set, adaptive query execution may coalesce small partitions first.
    Spark disables this for cached plans by default, which spreads a micro-batch over thousands of tasks.
    """
    conf = rows.sparkSession.conf
    with _CACHE_SETTING_LOCK:
        original_value = conf.get(_CACHE_MAY_REPARTITION)
        conf.set(_CACHE_MAY_REPARTITION, not keep_partitioning)
        try:
            rows.persist()
        finally:
            conf.set(_CACHE_MAY_REPARTITION, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. If any fails, raise its error after all have finished."""
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
