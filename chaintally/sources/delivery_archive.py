"""A replayable Spark streaming source for blocks that uses delivery IDs as offsets.

Spark's file source tracks processed files, so it cannot rewind. This source derives offsets from path names:

    <root>/start_99/*.parquet
    <root>/99_250.json

A *chunk* is a folder or single file named after its delivery ID range (start exclusive, end inclusive).
Batch planning needs only these names. Executors read the files with PyArrow and return only
the deliveries, logs and columns selected by the consumer's `DeliveryFilter`.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.schemas import BLOCK_SCHEMA
from chaintally.session import store_with_metrics
from chaintally.sources.delivery_files import FileSplit, DeliveryFilter
from chaintally.sources.files import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_NAME = re.compile(r"(start|-?\d+)_(-?\d+)(\.json|\.parquet)?")
TASK_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10

# The ID of the last delivery read, or None if nothing has been read yet.
Offset = Mapping[str, int | None]


class Chunk(NamedTuple):
    """A file or folder containing the deliveries with `after < delivery_id <= last`."""

    after: float
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> Chunk:
        """Parse a chunk name. An invalid name raises an error, since its blocks would never be read."""
        if not (match := _CHUNK_NAME.fullmatch(name)):
            raise ValueError(
                f"{name} is not named like a chunk of deliveries, such as start_99 or 99_250.json"
            )
        return cls(
            -math.inf if match[1] == "start" else int(match[1]), int(match[2]), name
        )


def _offset_bound(offset: Offset) -> float:
    return -math.inf if offset["delivery_id"] is None else offset["delivery_id"]


@dataclass
class _ReadTask(InputPartition):
    """A task's file splits, each with its chunk and exclusive start ID, and their total size in bytes."""

    pieces: list[tuple[FileSplit, Chunk, float]] = field(default_factory=list)
    size: int = 0


class _DeliveryReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._files, self._root = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", options["root"])
        )
        self._schema = to_arrow_schema(schema)
        self._start = self._reached = {
            "delivery_id": int(options["after"]) if "after" in options else None
        }
        self._chunks_per_batch = int(options.get("chunks_per_batch", sys.maxsize))
        self._selection = DeliveryFilter(**json.loads(options.get("selection", "{}")))
        self._task_bytes = int(options.get("task_bytes", TASK_BYTES))
        self._parallelism = int(options.get("parallelism", 1))

    def initialOffset(self) -> Offset:
        return self._start

    def latestOffset(self) -> Offset:
        """Return the next batch's end offset. A batch stops before a missing chunk, and the following batch fails."""
        for index, chunk in enumerate(
            self._chunks_after(self._reached)[: self._chunks_per_batch]
        ):
            if chunk.after <= _offset_bound(self._reached):
                self._reached = {
                    "delivery_id": max(chunk.last, _offset_bound(self._reached))
                }
            elif not index:
                raise FileNotFoundError(
                    f"the deliveries before the chunk {chunk.name} are missing"
                )
        return self._reached

    def partitions(self, start: Offset, end: Offset) -> list[_ReadTask]:
        """Plan tasks of roughly equal size by splitting large files and bin-packing small ones."""
        if _offset_bound(end) < _offset_bound(start):
            raise ValueError(
                "the checkpoint is ahead of the start; use a new one, or deliveries would come twice"
            )
        files = list(self._files_between(start, end))
        bytes_per_core = sum(file.size for file, _, _ in files) // self._parallelism
        target_bytes = min(self._task_bytes, max(bytes_per_core, _MIN_TASK_BYTES))
        tasks = [_ReadTask()]
        for file, chunk, after in files:
            for split in FileSplit.cut(file, target_bytes):
                if (
                    tasks[-1].pieces
                    and tasks[-1].size + split.end - split.start > target_bytes
                ):
                    tasks.append(_ReadTask())
                tasks[-1].pieces.append((split, chunk, after))
                tasks[-1].size += split.end - split.start
        return tasks

    def read(self, partition: _ReadTask) -> Iterator[pa.RecordBatch]:
        pruned_cols = () if self._selection.transactions else ("transactions",)
        read_schema = pa.schema(
            column for column in self._schema if column.name not in pruned_cols
        )
        for split, chunk, after in partition.pieces:
            predicate = self._selection.deliveries()
            if after > chunk.after:
                predicate &= pc.field("delivery_id") > after
            for batch in split.read(self._files, read_schema, predicate):
                ids = batch["delivery_id"].to_numpy(zero_copy_only=False)
                if not ((ids > chunk.after) & (ids <= chunk.last)).all():
                    raise ValueError(
                        f"{split.path} holds a delivery outside the range in its chunk's name"
                    )
                yield from map(
                    self._reduced, pa.table(batch).filter(predicate).to_batches()
                )

    def _reduced(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_cols = dict(zip(batch.column_names, batch.columns, strict=True))
        null_defaults = {
            "transactions": pa.nulls(
                len(batch), self._schema.field("transactions").type
            )
        }
        return pa.record_batch(
            null_defaults
            | batch_cols
            | {"logs": self._selection.wanted_logs(batch_cols["logs"])},
            schema=self._schema,
        )

    def _files_between(
        self, start: Offset, end: Offset
    ) -> Iterator[tuple[FileInfo, Chunk, float]]:
        """Yield each file with its chunk and exclusive start ID. Where chunks overlap, the first takes precedence."""
        after = _offset_bound(start)
        for chunk in self._chunks_after(start):
            if after < chunk.last <= _offset_bound(end):
                yield from (
                    (file, chunk, after)
                    for file in self._listed(f"{self._root}/{chunk.name}")
                )
                after = chunk.last

    def _listed(self, path: str) -> list[FileInfo]:
        entry = self._files.get_file_info(path)
        entries = (
            [entry] if entry.is_file else self._files.get_file_info(FileSelector(path))
        )
        return [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]

    def _chunks_after(self, offset: Offset) -> list[Chunk]:
        chunks = (Chunk.named(entry.base_name) for entry in self._listed(self._root))
        return sorted(chunk for chunk in chunks if chunk.last > _offset_bound(offset))


class DeliverySource(DataSource):
    """The `deliveries` streaming source, configured with a `root` URI and the options of `DeliveryArchive.stream`.

    `selection` is a JSON-encoded `DeliveryFilter`, and `parallelism` is the target number of tasks per batch.
    """

    @classmethod
    def name(cls) -> str:
        return "deliveries"

    def schema(self) -> str:
        return BLOCK_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _DeliveryReader(self.options, schema)


class DeliveryArchive:
    """A folder of chunks on a file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def last_delivery(self) -> int | None:
        """Return the end ID of the last chunk, or None if the archive is empty."""
        return max(
            (Chunk.named(name).last for name in self.folder.children()), default=None
        )

    def unarchived(self, blocks: DataFrame) -> DataFrame:
        """Filter `blocks` to the deliveries after the last archived ID."""
        last_id = self.last_delivery()
        return blocks if last_id is None else blocks.where(col("delivery_id") > last_id)

    def extend(self, blocks: DataFrame, file_format: str = "parquet") -> None:
        """Atomically append deliveries as one chunk. Their IDs must be greater than all archived IDs."""
        last_id = self.last_delivery()
        with self.folder.temporary() as staging_dir:

            def write_chunk(rows: DataFrame) -> None:
                rows.write.save(self.folder.path(f"{staging_dir}/chunk"), file_format)

            _, id_range = store_with_metrics(
                write_chunk, blocks, first="min(delivery_id)", last="max(delivery_id)"
            )
            if id_range["first"] is None:
                return
            if last_id is not None and id_range["first"] <= last_id:
                raise ValueError(
                    f"delivery {id_range['first']} cannot follow {last_id}, where the archive ends"
                )
            self.folder.move(
                f"{staging_dir}/chunk",
                f"{'start' if last_id is None else last_id}_{id_range['last']}",
            )

    def stream(
        self,
        after: int | None = None,
        chunks_per_batch: int | None = None,
        selection: DeliveryFilter = DeliveryFilter(),
        task_bytes: int = TASK_BYTES,
    ) -> DataFrame:
        """Stream the selected deliveries after an ID in batches of whole chunks, with tasks of at most `task_bytes`.

        Earlier chunks are skipped, and Parquet row groups are pruned by delivery ID, block height and network.
        Run the stream with a new Spark checkpoint so that only `after` determines the starting offset.
        """
        # Spark rejects the source name if it is registered in another session that is active on this thread.
        self.spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            self.spark._jsparkSession
        )
        self.spark.dataSource.register(DeliverySource)
        options = {
            "root": self.folder.uri,
            "after": after,
            "chunks_per_batch": chunks_per_batch,
        }
        options |= {
            "task_bytes": task_bytes,
            "parallelism": self.spark.sparkContext.defaultParallelism,
        }
        options |= {"selection": json.dumps(asdict(selection))}
        non_null_options = {
            name: value for name, value in options.items() if value is not None
        }
        return self.spark.readStream.load(
            format=DeliverySource.name(), **non_null_options
        )
