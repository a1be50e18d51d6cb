"""Emit confirmed events for append-only consumers that cannot handle retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.abi import Entry
from chaintally.operators import deliveries, logs
from chaintally.operators.contracts import ContractSet
from chaintally.schemas import NESTED_LOGS_TYPE
from chaintally.sources.tables import Table
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.job import MaterializeFn, StreamJob

_DELIVERY_COLUMNS = {
    "network": "string",
    "delivery_id": "bigint",
    "block_number": "bigint",
}


def _validate_delivery_order(buffered: DataFrame, incoming: DataFrame) -> None:
    """Raise if an incoming delivery is not newer than the latest buffered delivery of its network.

    Checking the buffer is sufficient because it always contains each network's latest delivery.
    """
    max_buffered = buffered.groupBy("network").agg(F.max("delivery_id").alias("latest"))
    min_incoming = incoming.groupBy("network").agg(F.min("delivery_id").alias("first"))
    if (
        late := min_incoming.join(max_buffered, "network")
        .filter("first <= latest")
        .first()
    ):
        raise ValueError(
            f"delivery {late.first} arrived after {late.latest}; add block files in order"
        )


class ConfirmedEvents(StreamJob):
    """Buffers each delivery until its block has `depth` confirmations, then appends its events.

    Deliveries superseded by a reorg or replay before confirmation are dropped. The stream may contain multiple
    networks, but the job fails on out-of-order deliveries. At most `depth` deliveries are buffered per network.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        event: Entry,
        contracts: ContractSet | None,
        depth: int,
        name: str = "confirmed",
    ):
        if depth < 1:
            raise ValueError("the confirmation depth must be at least 1")
        self.event = event
        self.contracts = contracts
        self.depth = depth
        self.waiting = Table(
            f"{name}_waiting",
            _DELIVERY_COLUMNS | {"timestamp": "bigint", "logs": NESTED_LOGS_TYPE},
        )
        columns = _DELIVERY_COLUMNS | event.column_types | {"released_by": "bigint"}
        self.released = Table(name, columns, amount_columns=event.integer_columns)
        self.amount_columns, self.replaced = event.integer_columns, [self.waiting]
        super().__init__(warehouse, name, [self.waiting, self.released])

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        incoming = deliveries.with_header(batch).select(
            *_DELIVERY_COLUMNS, "header.timestamp", "logs"
        )
        incoming = logs.prune_nested(incoming, [self.event], self.contracts)
        buffered = self.warehouse.stored(self.waiting)
        incoming = materialize(incoming)
        _validate_delivery_order(buffered, incoming)
        pending = buffered.union(incoming)
        statuses = deliveries.compute_confirmation_status(pending, self.depth)
        classified = materialize(pending.join(statuses, ["network", "delivery_id"]))
        released = classified.filter("state = 'released'").selectExpr(
            *_DELIVERY_COLUMNS,
            "timestamp_seconds(timestamp) AS block_time",
            "decided_by AS released_by",
            "logs",
        )
        return [
            TableWrite(
                self.released,
                logs.decode_event(deliveries.explode_block_logs(released), self.event),
            ),
            TableWrite(self.waiting, classified.filter("state = 'waiting'")),
        ]

    def read(self) -> DataFrame:
        return self.warehouse.current(self.released)
