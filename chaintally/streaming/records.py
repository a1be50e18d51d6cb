"""Publish decoded per-block records to a user-defined consumer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintally.abi import Entry
from chaintally.operators import deliveries, logs
from chaintally.operators.contracts import ContractSet
from chaintally.scratch import ScratchTables
from chaintally.session import store_with_metrics
from chaintally.sources.blocks import filter_from_height
from chaintally.sources.warehouse import Cursor, Warehouse
from chaintally.streaming.job import start_query

# Called with a batch's records and its last delivery ID. The batch is acknowledged unless the call raises.
Consumer = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class BlockRecordPublisher:
    """Publishes one record per delivery to a consumer, with an array of decoded logs for each event.

    The cursor advances only after the consumer acknowledges a batch. After a restart, only the unacknowledged
    batch is redelivered, unchanged. The records are readable only until the consumer returns.
    """

    warehouse: Warehouse
    events: Sequence[Entry]
    consumer: Consumer
    network: str
    contracts: ContractSet | None = None
    from_block: int = 0
    stream_id: str = "block_records"

    def apply(self, blocks: DataFrame) -> None:
        """Publish one batch. Raise if a new batch starts at or before the cursor, as that would break ordering."""
        incoming = deliveries.with_header(
            filter_from_height(blocks, self.network, self.from_block)
        )
        incoming = incoming.select(
            "delivery_id", "block_number", "block_hash", "block_time", "logs"
        )
        last_acked_id = (
            self.warehouse.cursor(self.stream_id) or Cursor(self.stream_id)
        ).position
        with ScratchTables(blocks.sparkSession) as scratch:
            pruned = logs.prune_nested(incoming, self.events, self.contracts)
            batch, bounds = store_with_metrics(
                scratch.store,
                pruned,
                first="min(delivery_id)",
                last=deliveries.LATEST_DELIVERY_SQL,
            )
            if bounds["last"] is None or bounds["last"].position == last_acked_id:
                return
            if last_acked_id is not None and bounds["first"] <= last_acked_id:
                raise ValueError(
                    f"delivery {bounds['first']} arrived after {last_acked_id}; add block files in order"
                )
            logs.report_rejects(
                logs.rejects(deliveries.explode_block_logs(batch), self.events)
            )
            self.consumer(
                logs.decode_nested(batch.drop("block_hash"), self.events),
                bounds["last"].position,
            )
        self.warehouse.commit(
            [], Cursor(self.stream_id, network=self.network, **bounds["last"].asDict())
        )

    def start(self, blocks: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Publish a stream of deliveries, resuming from the checkpoint."""
        return start_query(
            blocks,
            self.warehouse,
            self.stream_id,
            lambda batch, _: self.apply(batch),
            poll,
        )
