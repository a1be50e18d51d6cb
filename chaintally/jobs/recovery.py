"""Restore event tables to a state consistent with a cursor.

A warehouse never exposes its own partially written batches. These jobs handle tables imported from a
writer that crashed between inserting rows and saving its cursor, as well as deliberate rollbacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chaintally.functions.times import utc_month
from chaintally.jobs.backfill import backfill
from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import DEFAULT_STREAM
from chaintally.jobs.scopes import load_scopes
from chaintally.operators import changelog
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.sources.dataset import Dataset
from chaintally.sources.tables import SignedTable
from chaintally.sources.warehouse import Cursor, Warehouse, TableWrite


def adopt(store: EventStore, dataset: Dataset, stream_id: str = DEFAULT_STREAM) -> None:
    """Copy a dataset's signed token events and the stream's cursor into an empty store."""
    if not store.is_empty():
        raise ValueError(
            "tables can only be adopted into a store that has no events yet"
        )
    writes = [
        TableWrite(table, dataset.signed(event.name))
        for event, table in store.tables.items()
    ]
    cursor = dataset.cursor(stream_id)
    store.warehouse.commit(writes, cursor and replace(cursor, adopted=True))


def rewind(warehouse: Warehouse, cursor: Cursor) -> None:
    """Reset a stream to a cursor it saved in this warehouse by reverting its later commits.

    Inserted rows are cancelled and cancelled rows are restored, so this also works across forks. Later
    deliveries are retracted from the delivery log and reapplied on restart. Other streams keep their events
    and cursors, attached views are updated from the appended rows, and the operation is idempotent.
    """
    if cursor.block_hash is None or cursor != warehouse.cursor(
        cursor.stream_id, cursor.commit_seq
    ):
        raise ValueError(
            f"{cursor} is not a saved cursor of a stream of blocks or logs"
        )
    tables = [
        table
        for table in warehouse.tables()
        if isinstance(table, SignedTable) and warehouse.was_written(table)
    ]
    if compacted := [
        table.name
        for table in tables
        if warehouse.replaced_at(table) > cursor.commit_seq
    ]:
        raise ValueError(
            f"cannot go back to commit {cursor.commit_seq}: {', '.join(compacted)} got compacted since"
        )

    def build_reversal(table: SignedTable) -> TableWrite:
        appended_df = warehouse.appended(table, cursor.commit_seq, cursor.stream_id)
        return TableWrite(
            table, changelog.compacted(appended_df.withColumn("sign", -col("sign")))
        )

    warehouse.commit(
        list(map(build_reversal, tables)),
        replace(cursor, rewinds=warehouse.cursor(cursor.stream_id).rewinds + 1),
    )


def rollback(
    warehouse: Warehouse,
    tables: Sequence[SignedTable],
    cursor: Cursor | None,
    contracts: ContractSet | None = None,
) -> None:
    """Atomically roll back to a stream's current cursor or an earlier one.

    A cursor saved by this warehouse triggers a `rewind` of all the stream's tables. For an external writer's
    cursor only the timestamp is known, so the events of `contracts` in `tables` strictly after it are
    cancelled. A cursor without a timestamp belongs to a new stream and retracts nothing.
    """
    if not (cursor and cursor.block_timestamp):
        return
    if cursor.commit_seq and not cursor.adopted:
        if cursor.commit_seq != warehouse.cursor(cursor.stream_id).commit_seq:
            rewind(warehouse, cursor)
        return
    for scope in load_scopes(warehouse):
        if scope.shares_events([table.name for table in tables], contracts):
            raise ValueError(
                f"a rollback by time would take events from the stream {scope.stream_id}; rewind that"
            )
    cutoff_sql = f"timestamp_seconds({cursor.block_timestamp})"
    after_cutoff = (col("month") >= utc_month(cutoff_sql)) & (
        col("block_time") > expr(cutoff_sql)
    )
    to_cancel = [
        (
            table,
            filter_by_contracts(
                warehouse.stored(table).filter(after_cutoff), contracts
            ),
        )
        for table in tables
    ]
    cancellations = [
        TableWrite(table, changelog.build_cancellations(df)) for table, df in to_cancel
    ]
    warehouse.commit(cancellations, replace(cursor, adopted=True))


def restart(
    store: EventStore,
    raw_logs_df: DataFrame,
    contracts: ContractSet | None = None,
    stream_id: str = DEFAULT_STREAM,
) -> None:
    """Roll back to the cursor if it was adopted, then index the logs after it and save the new cursor.

    A cursor committed by this warehouse has no partially written batches after it, so a second
    restart retracts nothing.
    """
    cursor = store.warehouse.cursor(stream_id)
    if cursor and cursor.adopted:
        rollback(store.warehouse, list(store.tables.values()), cursor, contracts)
    pending_df = (
        raw_logs_df.filter(col("block_number") > cursor.block_number)
        if cursor
        else raw_logs_df
    )
    backfill(store, pending_df, contracts, stream_id)
