"""Replay stored tables as file streams to backfill a streaming job's state or test crash recovery."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    format_string,
    monotonically_increasing_id,
    spark_partition_id,
)

from chaintally.session import new_scratch_path
from chaintally.sources.blocks import stream_blocks
from chaintally.sources.files import Folder
from chaintally.sources.tables import Table
from chaintally.sources.warehouse import Cursor, StagedPartition, Warehouse, TableWrite


def replay_rows(rows: DataFrame, num_batches: int) -> DataFrame:
    """Stream rows round-robin across `num_batches` batches, so duplicates and retractions arrive separately."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "replay")
    rows.withColumn(
        "_pile", monotonically_increasing_id() % num_batches
    ).write.partitionBy("_pile").parquet(path)
    folder = Folder(spark, path)
    num_files = folder.file_count() - folder.exists("_SUCCESS")
    options = {
        "maxFilesPerTrigger": max(1, math.ceil(num_files / num_batches)),
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(rows.schema).options(**options).parquet(path)


def replay_blocks(blocks: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Replay deliveries in order as JSON files, yielding their stream after each batch of files is added."""
    spark = blocks.sparkSession
    files_per_batch = max(1, math.ceil(blocks.rdd.getNumPartitions() / num_batches))
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    partitioned = blocks.repartitionByRange(
        files_per_batch * num_batches, "delivery_id"
    )
    batched = partitioned.withColumn(
        "batch", format_string("%06d", floor(spark_partition_id() / files_per_batch))
    )
    batched.write.partitionBy("batch").json(folder.path("pending"))
    for batch_dir in folder.children("pending"):
        folder.move(f"pending/{batch_dir}", f"arrived/{batch_dir}")
        yield stream_blocks(spark, folder.path("arrived"))


class CrashingWarehouse(Warehouse):
    """Fault injection for recovery tests: after `good_commits` commits, writes half of a batch's tables and fails."""

    MESSAGE = "recovery drill: stopping between two table writes"

    def __init__(self, spark: SparkSession, root: str, good_commits: int):
        super().__init__(spark, root)
        self.good_commits = good_commits

    def place(self, partitions: Sequence[StagedPartition]) -> int:
        if self.commit_seq < self.good_commits:
            return super().place(partitions)
        super().place(partitions[: len(partitions) // 2])
        raise InterruptedError(self.MESSAGE)


class CrashingConsumer:
    """Fault injection for recovery tests: stores batches idempotently, but fails before acknowledging the first."""

    MESSAGE = "recovery drill: stopping before the acknowledgement"

    def __init__(self, warehouse: Warehouse, columns: Mapping[str, str]):
        self._warehouse = warehouse
        self._table = Table("block_records", columns)
        warehouse.create(self._table)

    def __call__(self, records: DataFrame, last_delivery_id: int) -> None:
        cursor = self._warehouse.cursor(self._table.name)
        if cursor is None or cursor.position < last_delivery_id:
            self._warehouse.commit(
                [TableWrite(self._table, records)],
                Cursor(self._table.name, position=last_delivery_id),
            )
        if cursor is None:
            raise InterruptedError(self.MESSAGE)

    def records(self) -> DataFrame:
        """Return the stored block records."""
        return self._warehouse.stored(self._table).select(*self._table.columns)
