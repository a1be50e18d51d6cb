"""Base class and helpers for streaming jobs, which make one warehouse commit per micro-batch.

Retractions and duplicates can arrive arbitrarily late, so state cannot be expired with a watermark. Most jobs
keep state in warehouse tables, reading only the blocks or keys a batch affects, and can therefore also be fed by
the indexer. Jobs in `stateful` and `stateful_history` use Spark's state stores instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintally.functions import sql_amounts
from chaintally.session import cached
from chaintally.sources.tables import Table
from chaintally.sources.warehouse import Cursor, Warehouse, TableWrite

# Persists a DataFrame until the batch has been committed.
MaterializeFn = Callable[[DataFrame], DataFrame]
# Called with a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


def _get_rewind_count(warehouse: Warehouse, name: str) -> int:
    return (warehouse.cursor(name) or Cursor(name)).rewinds


def with_rewind_guard(
    warehouse: Warehouse, name: str, handler: BatchHandler
) -> BatchHandler:
    """Wrap `handler` to fail if the running stream is rewound, since its source is then ahead of the cursor."""
    initial_rewinds = _get_rewind_count(warehouse, name)

    def guarded_handler(batch: DataFrame, batch_id: int) -> None:
        if _get_rewind_count(warehouse, name) != initial_rewinds:
            raise RuntimeError(
                f"the stream {name} was rewound while it ran; start it again"
            )
        handler(batch, batch_id)

    return guarded_handler


def start_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    poll: str | None,
) -> StreamingQuery:
    """Start or resume the query `name`.

    `poll` is a trigger interval such as "10 seconds". Without it, the query stops once it has caught up.

    Each cursor rewind starts a new checkpoint, since the old one is ahead of the cursor. Spark warns that it
    disables adaptive query execution, but leaves it enabled within the batches of stateless queries.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        with_rewind_guard(warehouse, name, handler)
    )
    writer = (
        writer.trigger(processingTime=poll)
        if poll
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=warehouse.folder.path(
            f"_checkpoints/{name}/{_get_rewind_count(warehouse, name)}"
        )
    )


class StreamJob(ABC):
    """Maintains tables incrementally. Each batch is applied exactly once, even if it is replayed."""

    # Result columns that hold decimal strings, and tables that each batch overwrites.
    amount_columns: Sequence[str] = ()
    replaced: Sequence[Table] = ()

    def __init__(self, warehouse: Warehouse, name: str, tables: Sequence[Table]):
        self.warehouse = warehouse
        self.name = name
        self.tables = tables
        warehouse.create(*tables)

    @abstractmethod
    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        """Return the table writes for one batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def register(self) -> None:
        """Register the result as a SQL view under the job's name. The view reflects each subsequent commit."""
        self.warehouse.offer(
            self.name,
            lambda: sql_amounts.to_sql_amounts(self.read(), self.amount_columns),
        )

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        cursor = self.warehouse.cursor(self.name)
        return cursor is not None and batch_id <= cursor.position

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch unless it has already been applied."""
        if self.has_applied(batch_id):
            return
        with ExitStack() as stack:
            writes = self.writes(batch, lambda df: stack.enter_context(cached(df)))
            self.warehouse.commit(
                writes, Cursor(self.name, position=batch_id), self.replaced
            )

    def start(self, stream: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Run the job on a stream, resuming from its checkpoint."""
        return start_query(stream, self.warehouse, self.name, self.apply, poll)

    def catch_up(self, *sources: Table) -> None:
        """Apply the rows appended to `sources` since the last call as a single batch.

        The sources must be in the job's warehouse. Use either this method or `start` for a job, never both.
        """
        warehouse = self.warehouse
        cursor = self.warehouse.cursor(self.name)
        last_seq = cursor.commit_seq if cursor else 0
        if last_seq < warehouse.commit_seq:
            increments = (
                (
                    warehouse.appended(source, last_seq)
                    if cursor
                    else warehouse.stored(source)
                )
                for source in sources
            )
            self.apply(
                reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), increments
                ),
                warehouse.commit_seq,
            )
