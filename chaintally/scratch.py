"""Intermediate tables for multi-step jobs, written to the shared folder and deleted when no longer needed."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chaintally.session import new_scratch_path

_WRITE_SETTINGS = {
    # Shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The library's recursive queries always terminate, so disable Spark's default limits of 100 levels and a million rows.
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}
_SETTINGS_LOCK = threading.Lock()
# Maps each session with writes in progress to its active write count and original settings.
_ACTIVE_WRITES: dict[SparkSession, tuple[int, dict[str, str]]] = {}


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_WRITE_SETTINGS` while any thread is writing a scratch table in this session."""

    def update_ref_count(delta: int) -> None:
        with _SETTINGS_LOCK:
            ref_count, original_settings = _ACTIVE_WRITES.pop(spark, None) or (
                0,
                {name: spark.conf.get(name) for name in _WRITE_SETTINGS},
            )
            if ref_count + delta:
                _ACTIVE_WRITES[spark] = ref_count + delta, original_settings
            for name, value in (
                _WRITE_SETTINGS if ref_count + delta else original_settings
            ).items():
                spark.conf.set(name, value)

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)


class ScratchTables:
    """Context manager that truncates lineage by writing Parquet tables, and deletes them on exit.

    A materialized table survives executor loss and gives the optimizer accurate size statistics.
    Joins between these tables therefore use a broadcast only if one side is small, and otherwise
    use a shuffle join in which adaptive query execution splits skewed partitions.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` for use within the `with` block."""
        path = new_scratch_path(self._spark, "table")
        with _apply_write_settings(rows.sparkSession):
            rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[table] = path
        return table

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that is retained on exit, because the job's result depends on it."""
        return self.keep(self.store(rows))

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a materialized table from cleanup on exit."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete materialized tables that will not be read again."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
