"""A directory of partitioned Parquet tables with atomic multi-table commits.

    <root>/<table>/_table.json
    <root>/<table>/commit_seq=<n>/month=<yyyymm>/*.parquet
    <root>/sync_status/*.json

Each batch adds one partition to every table it writes, then appends one row to the status table. Readers
filter `commit_seq` using the latest status row, so partial writes are never visible and a cursor is never
ahead of its data. Spark handles file discovery and pruning. A warehouse supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from chaintally.functions.sqltext import ddl
from chaintally.operators.ranges import Range, compute_covering_ranges, in_ranges
from chaintally.schemas import INPUT_SCHEMAS
from chaintally.session import run_concurrently, store_with_metrics
from chaintally.sources.files import Folder
from chaintally.sources.tables import COMMIT_COLUMN, Table

STATUS_TABLE = "sync_status"
_CURSOR_SCHEMA = f"""{INPUT_SCHEMAS[STATUS_TABLE]},
    position bigint, network string, adopted boolean, rewinds bigint, highest_block bigint"""
_STATUS_SCHEMA = f"""commit_seq bigint, stream_id string, cursors map<string, struct<{_CURSOR_SCHEMA}>>,
    starts map<string, bigint>, abandoned array<bigint>"""

# Temporary views to refresh after each warehouse commit, keyed by session and view name.
_REGISTERED_VIEWS: dict[
    tuple[SparkSession, str], tuple[Warehouse, Callable[[], DataFrame]]
] = {}


@dataclass(frozen=True)
class Cursor:
    """A stream's progress checkpoint. `position` is the last delivery or batch that it applied.

    A cursor is `adopted` if it was saved by another writer, whose tables may contain rows beyond it. A saved
    cursor also records its commit, the stream's rewind count, and the highest block the stream ever reached.
    """

    stream_id: str
    block_number: int | None = None
    block_hash: str | None = None
    block_timestamp: int | None = None
    position: int | None = None
    network: str | None = None
    adopted: bool = False
    commit_seq: int = field(default=0, compare=False)
    rewinds: int = field(default=0, compare=False)
    highest_block: int = field(default=0, compare=False)

    def following(self, previous: Cursor, commit_seq: int) -> Cursor:
        """Return a copy to save in `commit_seq`, carrying forward the rewind count and highest block of `previous`."""
        max_block = max(previous.highest_block, self.block_number or 0)
        return replace(
            self,
            commit_seq=commit_seq,
            rewinds=max(self.rewinds, previous.rewinds),
            highest_block=max_block,
        )


@dataclass(frozen=True)
class CommitStatus:
    """A row of the status table: a commit, the stream that made it, and all cursors as of that commit.

    `starts` maps each table that has been written to the last commit that overwrote it, or 0 if none has.
    `abandoned` lists the commits that were started but never published.
    """

    commit_seq: int = 0
    stream_id: str | None = None
    cursors: Mapping[str, Cursor] = field(default_factory=dict)
    starts: Mapping[str, int] = field(default_factory=dict)
    abandoned: Sequence[int] = ()


class StagedPartition(NamedTuple):
    """A directory of staged files, ready to be moved into a table as a partition."""

    table: Table
    folder: str


class CommitOutput(Protocol):
    """An output that is written as part of a commit."""

    def save(self, folder: Folder, staging_dir: str) -> list[StagedPartition]:
        """Write files under the new `staging_dir` and return a staged partition for each table that receives rows."""


@dataclass(frozen=True)
class TableWrite:
    """Rows to append to one table."""

    table: Table
    rows: DataFrame

    def save(self, folder: Folder, staging_dir: str) -> list[StagedPartition]:
        def write_parquet(rows: DataFrame) -> None:
            rows.write.parquet(
                folder.path(staging_dir),
                partitionBy=self.table.partition_columns,
                compression="zstd",
            )

        _, metrics = store_with_metrics(
            write_parquet, self.table.arrange(self.rows), row_count="count(*)"
        )
        return (
            [StagedPartition(self.table, staging_dir)] if metrics["row_count"] else []
        )


class Warehouse:
    """A snapshot of the tables under `root`, loaded on open and advanced by refreshes and its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._status = self._last_status(lit(True))

    @property
    def commit_seq(self) -> int:
        """The sequence number of the latest commit, or 0 if there is none."""
        return self._status.commit_seq

    def create(self, *tables: Table) -> None:
        """Create any missing tables, and fail if one already exists with a different definition."""
        for table in tables:
            if table.name == STATUS_TABLE:
                raise ValueError(f"the name {STATUS_TABLE} is reserved")
            if not self.folder.exists(_definition_file(table.name)):
                self.folder.create_json(_definition_file(table.name), table.to_json())
            elif self.table(table.name).to_json() != table.to_json():
                raise ValueError(
                    f"table {table.name} already exists with a different definition"
                )

    def table(self, name: str) -> Table:
        """Load the definition that a table was created with."""
        if not self.folder.exists(_definition_file(name)):
            raise KeyError(f"{self.folder.root} has no table {name}")
        return Table.from_json(self.folder.read_json(_definition_file(name)))

    def tables(self) -> list[Table]:
        """Load the definitions of all tables."""
        return [
            self.table(name)
            for name in self.folder.children()
            if self.folder.exists(_definition_file(name))
        ]

    def was_written(self, table: Table) -> bool:
        """Return whether any commit has written rows to the table."""
        return table.name in self._status.starts

    def replaced_at(self, table: Table) -> int:
        """Return the last commit that overwrote the table, or 0 if none has."""
        return self._status.starts.get(table.name, 0)

    def commits(self) -> DataFrame:
        """Read the status table, whose columns match the fields of `CommitStatus`."""
        paths = (
            [self.folder.path(STATUS_TABLE)] if self.folder.exists(STATUS_TABLE) else []
        )
        return self.spark.read.schema(_STATUS_SCHEMA).json(paths, mode="FAILFAST")

    def cursors(self) -> list[Cursor]:
        """Return the current cursor of every stream."""
        return list(self._status.cursors.values())

    def cursor(self, stream_id: str, commit_seq: int | None = None) -> Cursor | None:
        """Return a stream's current cursor, or its cursor as of `commit_seq`."""
        status = (
            self._status
            if commit_seq is None
            else self._last_status(col("commit_seq") == commit_seq)
        )
        if commit_seq not in (None, status.commit_seq):
            raise KeyError(f"{self.folder.root} has no commit {commit_seq}")
        return status.cursors.get(stream_id)

    def cursor_history(self) -> DataFrame:
        """Return the full history of committed cursors."""
        cursors_df = (
            self.commits()
            .filter("stream_id IS NOT NULL")
            .selectExpr("cursors[stream_id] AS saved")
        )
        return cursors_df.select("saved.*").drop("adopted", "rewinds", "highest_block")

    def stored(self, table: Table, blocks: Sequence[Range] | None = None) -> DataFrame:
        """Read the stored rows without merging them, optionally filtered to the given block ranges."""
        if blocks is None:
            return _select_stored_columns(
                self._since(table, self.replaced_at(table)), table
            )
        return (
            self.stored(table).filter(in_ranges(blocks))
            if blocks
            else _empty_df(self.spark, table.stored_columns)
        )

    def current(self, table: Table) -> DataFrame:
        """Return the table's current state after merging retractions, upserts or partial aggregates."""
        return table.current(self.stored(table))

    def stored_near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a bucketed table's rows in the slot ranges covering `keys_df`. Large key sets also match other keys."""
        slot_ranges = (
            compute_covering_ranges(keys_df.select(table.slot().alias("slot")), "slot")
            if self.was_written(table)
            else []
        )
        predicate = col("bucket").isin(table.buckets_of(slot_ranges)) & in_ranges(
            slot_ranges, "slot"
        )
        return self.stored(table).filter(predicate).drop("bucket", "slot")

    def stored_for(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the stored rows of a bucketed table whose bucket keys appear in `keys_df`."""
        return self.stored_near(table, keys_df).join(
            keys_df, list(table.bucket_keys), "left_semi"
        )

    def appended(
        self, table: Table, after: int, stream_id: str | None = None
    ) -> DataFrame:
        """The rows that any stream, or one, appended after a commit, also if they have been compacted since."""
        df = self._since(table, after + 1)
        if self.replaced_at(table) > after:
            overwrite_commits_df = self.commits().select(
                col("starts")[table.name].alias(COMMIT_COLUMN)
            )
            df = df.join(overwrite_commits_df, COMMIT_COLUMN, "anti")
        if stream_id is not None:
            df = df.join(
                self.commits().filter(col("stream_id") == stream_id),
                COMMIT_COLUMN,
                "semi",
            )
        return _select_stored_columns(df, table)

    def commit(
        self,
        outputs: Sequence[CommitOutput],
        cursor: Cursor | None = None,
        replacing: Sequence[Table] = (),
    ) -> None:
        """Stage the outputs concurrently, then publish them and the cursor atomically. Nothing is published on failure.

        The tables in `replacing` are overwritten.
        """
        with self.folder.temporary() as staging_dir:

            def stage_output(index: int) -> list[StagedPartition]:
                return outputs[index].save(self.folder, f"{staging_dir}/{index}")

            partitions = [
                part
                for staged in run_concurrently(
                    self.spark, stage_output, range(len(outputs))
                )
                for part in staged
            ]
            if (
                partitions
                or replacing
                or (cursor and cursor != self.cursor(cursor.stream_id))
            ):
                self._publish(self.place(partitions), partitions, cursor, replacing)

    def place(self, partitions: Sequence[StagedPartition]) -> int:
        """Move staged partitions into their tables under an unused commit number, invisible until published."""
        commit_seq = next(
            seq
            for seq in count(self.commit_seq + 1)
            if not self.folder.exists(f"_begun/{seq}")
        )
        self.folder.create_json(
            f"_begun/{commit_seq}", [part.table.name for part in partitions]
        )
        for part in partitions:
            self.folder.move(
                part.folder, f"{part.table.name}/{COMMIT_COLUMN}={commit_seq}"
            )
        return commit_seq

    def compact(self, tables: Sequence[Table]) -> None:
        """Overwrite each table with its compacted rows."""
        written_tables = list(filter(self.was_written, tables))
        self.commit(
            [
                TableWrite(table, table.condense(self.stored(table)))
                for table in written_tables
            ],
            replacing=written_tables,
        )

    def unused_folders(self) -> list[str]:
        """List the paths of abandoned or superseded partitions. Only readers of older snapshots may still need them."""
        return [
            self.folder.path(f"{table.name}/{partition_dir}")
            for table in self.tables()
            for partition_dir in self.folder.children(table.name)
            if (commit_seq := int(partition_dir.partition("=")[2]))
            in self._status.abandoned
            or not self.replaced_at(table) <= commit_seq <= self.commit_seq
        ]

    def offer(self, name: str, read_fn: Callable[[], DataFrame]) -> None:
        """Register `read_fn()` as a temporary view, refreshed whenever this application commits to the warehouse."""
        read_fn().createOrReplaceTempView(f"`{name}`")
        _REGISTERED_VIEWS[self.spark, name] = self, read_fn

    def refresh(self) -> None:
        """Load commits made by other applications and refresh the registered views."""
        self._advance(self._last_status(lit(True)))

    def _since(self, table: Table, first_commit: int) -> DataFrame:
        columns = table.stored_columns | {COMMIT_COLUMN: "bigint"}
        commit_seq = col(COMMIT_COLUMN)
        if not self.was_written(table):
            return _empty_df(self.spark, columns)
        commit_filter = commit_seq.between(
            first_commit, self.commit_seq
        ) & ~commit_seq.isin(*self._status.abandoned)
        return (
            self.spark.read.schema(ddl(columns))
            .parquet(self.folder.path(table.name))
            .filter(commit_filter)
        )

    def _last_status(self, predicate: Column) -> CommitStatus:
        row = (
            self.folder.exists(STATUS_TABLE)
            and self.commits().filter(predicate).orderBy(desc("commit_seq")).first()
        )
        if not row:
            return CommitStatus()
        cursors = {
            stream_id: Cursor(**cursor_row.asDict())
            for stream_id, cursor_row in row.cursors.items()
        }
        return CommitStatus(**row.asDict() | {"cursors": cursors})

    def _publish(
        self,
        commit_seq: int,
        partitions: Sequence[StagedPartition],
        cursor: Cursor | None,
        replacing: Sequence[Table],
    ) -> None:
        previous = self._status
        cursors = dict(self._status.cursors)
        if cursor:
            cursors[cursor.stream_id] = cursor.following(
                cursors.get(cursor.stream_id, cursor), commit_seq
            )
        start_commits = {part.table.name: 0 for part in partitions} | dict(
            previous.starts
        )
        start_commits |= {
            table.name: commit_seq for table in replacing if table.name in start_commits
        }
        abandoned = [*previous.abandoned, *range(previous.commit_seq + 1, commit_seq)]
        status = CommitStatus(
            commit_seq, cursor and cursor.stream_id, cursors, start_commits, abandoned
        )
        # Name the file after the previous commit, so a writer with a stale snapshot fails because it already exists.
        self.folder.create_json(
            f"{STATUS_TABLE}/after-{previous.commit_seq:010d}.json", asdict(status)
        )
        self._advance(status)

    def _advance(self, status: CommitStatus) -> None:
        self._status = status
        for (spark, name), (owner, read_fn) in list(_REGISTERED_VIEWS.items()):
            if (
                spark.sparkContext is self.spark.sparkContext
                and owner.folder.root == self.folder.root
            ):
                owner._status = status
                owner.offer(name, read_fn)


def _select_stored_columns(rows: DataFrame, table: Table) -> DataFrame:
    return rows.selectExpr(*(f"`{name}`" for name in table.stored_columns))


def _empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _definition_file(table_name: str) -> str:
    return f"{table_name}/_table.json"
