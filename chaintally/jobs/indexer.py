"""Index block deliveries into event tables."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, xxhash64

from chaintally.abi import Entry
from chaintally.jobs import scopes
from chaintally.jobs.event_store import EventStore
from chaintally.operators import changelog, deliveries, logs
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.schemas import ENVELOPE
from chaintally.scratch import ScratchTables
from chaintally.session import run_concurrently, store_with_metrics
from chaintally.sources.blocks import filter_from_height
from chaintally.sources.tables import DEFAULT_PREFIX, SignedTable
from chaintally.sources.warehouse import Cursor, Warehouse, TableWrite

log = logging.getLogger(__name__)

DEFAULT_STREAM = "token_events"
_HEADER = {
    "delivery_id": "bigint",
    "block_number": "bigint",
    "block_hash": "string",
    "block_time": "timestamp",
}


def delivery_log(stream_id: str) -> SignedTable:
    """Return the table that records a stream's applied deliveries."""
    return SignedTable(f"{stream_id}_deliveries", _HEADER | {"sign": "tinyint"})


@dataclass
class Indexer:
    """Keeps the live events of `contracts`, starting at `from_block`, in sync with the canonical deliveries.

    `contracts=None` selects all contracts. Events of other contracts or below `from_block` are never
    modified, so a backfill and several streams with disjoint contracts can share one store. The first
    commit persists this scope. A stream that overlaps another or restarts with a different scope is rejected.
    """

    store: EventStore
    network: str
    contracts: ContractSet | None = None
    from_block: int = 0
    stream_id: str = DEFAULT_STREAM
    _owns_scope: bool = field(default=False, init=False, repr=False)

    def __post_init__(self) -> None:
        self.store.warehouse.create(delivery_log(self.stream_id))

    @property
    def cursor(self) -> Cursor | None:
        """The cursor of the latest applied delivery."""
        return self.store.warehouse.cursor(self.stream_id)

    @property
    def position(self) -> int | None:
        """The ID of the latest applied delivery."""
        return self.cursor and self.cursor.position

    def check_scope(self) -> list[TableWrite]:
        """Validate this stream's scope and return the writes its next commit needs to register it."""
        self._refuse_second_network()
        if self._owns_scope:
            return []
        warehouse = self.store.warehouse
        tables = frozenset(table.name for table in self.store.tables.values())
        contracts = self.contracts or ContractSet.everything(warehouse.spark)
        scope_writes = scopes.claim(
            warehouse, scopes.Scope(self.stream_id, tables, self.from_block, contracts)
        )
        self._owns_scope = not scope_writes
        return scope_writes

    def apply(self, blocks_df: DataFrame) -> None:
        """Apply the deliveries in `blocks_df` that this stream has not seen, in a single commit.

        Retracts stored events at or above the lowest unseen height, except those written by a later
        delivery, and inserts the events of the unseen canonical deliveries. The operation is idempotent
        and independent of delivery order and batching. Only headers are needed to determine what
        changes, so logs are read and decoded once and nothing is cached.
        """
        scope_writes = self.check_scope()
        feed_df = deliveries.with_header(
            filter_from_height(blocks_df, self.network, self.from_block)
        )
        with ScratchTables(blocks_df.sparkSession) as scratch:
            headers_df, metrics = store_with_metrics(
                scratch.store,
                deliveries.with_canonical_flag(self._headers(feed_df, scratch)),
                first="min(IF(seen, NULL, delivery_id))",
                lowest="min(IF(seen, NULL, block_number))",
                last=deliveries.LATEST_DELIVERY_SQL,
            )
            if metrics["first"] is None:
                return
            self.store.append(
                self._changes(feed_df, headers_df, metrics["first"], metrics["lowest"]),
                Cursor(
                    self.stream_id, network=self.network, **metrics["last"].asDict()
                ),
                TableWrite(
                    delivery_log(self.stream_id),
                    headers_df.filter("NOT seen").withColumn("sign", lit(1)),
                ),
                *scope_writes,
                new_blocks=self._extends_chain(metrics["lowest"]),
            )
        self._owns_scope = True
        log.info(
            "%s on %s reached block %d",
            self.stream_id,
            self.network,
            metrics["last"].block_number,
        )

    def _refuse_second_network(self) -> None:
        for cursor in self.store.warehouse.cursors():
            if cursor.network not in (None, self.network):
                raise ValueError(
                    f"this warehouse indexes {cursor.network}; give {self.network} one of its own"
                )

    def _headers(self, feed_df: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Merge the batch's headers with those already applied from its first ID on, flagging the latter `seen`."""
        incoming_df, metrics = store_with_metrics(
            scratch.store, feed_df.select(*_HEADER), first="min(delivery_id)"
        )
        table = delivery_log(self.stream_id)
        position = self.position
        # An in-order batch starts after the cursor, so the delivery log does not need to be read.
        is_out_of_order = (
            None not in (metrics["first"], position) and metrics["first"] <= position
        )
        applied_df = table.current(
            self.store.warehouse.stored(table, None if is_out_of_order else [])
        )
        return (
            incoming_df.selectExpr("*", "false AS seen")
            .union(
                applied_df.filter(col("delivery_id") >= metrics["first"]).selectExpr(
                    *_HEADER, "true"
                )
            )
            .groupBy(lit(self.network).alias("network"), *_HEADER)
            .agg(bool_or("seen").alias("seen"))
        )

    def _extends_chain(self, min_block: int) -> bool:
        """Return True if no rows can exist at or above `min_block`, so table reads can be skipped."""
        warehouse = self.store.warehouse
        if self.position is None:
            return not warehouse.commit_seq
        return all(
            not cursor.adopted and cursor.highest_block < min_block
            for cursor in warehouse.cursors()
        )

    def _changes(
        self,
        feed_df: DataFrame,
        headers_df: DataFrame,
        min_delivery_id: int,
        min_block: int,
    ) -> DataFrame:
        """Build the signed rows and rejects for the unseen deliveries, given their minimum ID and height."""
        delivery_filter = col("delivery_id") >= min_delivery_id
        block_ranges = [(min_block, sys.maxsize)]
        logs_df = deliveries.explode_block_logs(
            feed_df.filter(delivery_filter).select(*_HEADER, "logs")
        )
        decoded_df = (
            logs.try_decode(
                filter_by_contracts(logs_df, self.contracts), self.store.events
            )
            .join(
                headers_df.filter(delivery_filter).filter("seen OR NOT stands"),
                "delivery_id",
                "anti",
            )
            .selectExpr(
                *ENVELOPE,
                "entry_id",
                "event_name",
                "params",
                "reason",
                "topics",
                "data",
                "1Y AS sign",
            )
        )
        if self._extends_chain(min_block):
            return decoded_df
        stored_df = filter_by_contracts(
            self.store.signed_stack(block_ranges).drop("table_name", "month"),
            self.contracts,
        )
        superseded_df = stored_df.join(
            headers_df.filter("seen AND stands"), "block_number", "anti"
        )
        return decoded_df.unionByName(
            changelog.build_cancellations(superseded_df), allowMissingColumns=True
        )


def index_networks(
    blocks_df: DataFrame,
    root: str,
    events: Sequence[Entry],
    contracts: ContractSet | None = None,
) -> list[Indexer]:
    """Index each network in `blocks_df` into a separate warehouse at `<root>/network-<name>`.

    A single pass partitions the blocks by network and drops unknown logs, so each indexer reads only its partition.
    """
    spark = blocks_df.sparkSession
    with ScratchTables(spark) as scratch:
        pruned_df = logs.prune_nested(blocks_df, events).withColumn(
            "transactions", F.slice("transactions", 1, 0)
        )
        partitioned_df = scratch.store(
            pruned_df.withColumn("folder", xxhash64("network")), partition_by="folder"
        )

        def index_network(partition: tuple[str, int]) -> Indexer:
            network, network_hash = partition
            warehouse = Warehouse(spark, f"{root}/network-{quote(network, safe='')}")
            indexer = Indexer(
                EventStore(warehouse, events, DEFAULT_PREFIX), network, contracts
            )
            indexer.apply(partitioned_df.filter(col("folder") == network_hash))
            return indexer

        return run_concurrently(
            spark,
            index_network,
            sorted(partitioned_df.select("network", "folder").distinct().collect()),
        )
