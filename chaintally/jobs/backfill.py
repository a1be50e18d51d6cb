"""Backfill event tables from a flat export of finalized logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import DEFAULT_STREAM
from chaintally.operators import changelog, logs
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.sources.warehouse import Cursor


def backfill(
    store: EventStore,
    raw_logs: DataFrame,
    contracts: ContractSet | None = None,
    stream_id: str = DEFAULT_STREAM,
) -> None:
    """Store decodable logs as live events, quarantine known logs that fail to decode, and advance the cursor.

    The job is idempotent: logs are deduplicated against the rows already stored for the same blocks, so
    duplicate rows, overlapping exports and reruns insert nothing twice.
    """
    max_block_expr = F.max(struct("block_number", "block_hash"))
    start_block, max_block, max_timestamp = raw_logs.agg(
        F.min("block_number"), max_block_expr, F.max("block_timestamp")
    ).first()
    if max_block is None:
        return
    decode_results = logs.try_decode(
        filter_by_contracts(logs.normalize_raw_logs(raw_logs), contracts), store.events
    )
    cursor = store.warehouse.cursor(stream_id) or Cursor(stream_id)
    if cursor.block_number is None or cursor.block_number < max_block.block_number:
        cursor = replace(
            cursor, **max_block.asDict(), block_timestamp=max_timestamp, adopted=False
        )
    if store.is_empty():
        insertions = decode_results.distinct().withColumn("sign", lit(1))
    else:
        insertions = changelog.build_insertions(
            store.signed_stack([(start_block, max_block.block_number)]), decode_results
        )
    store.append(insertions, cursor)
