"""State for views over signed events: event liveness and the latest event per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from chaintally.abi import TOKEN_EVENTS
from chaintally.operators import changelog
from chaintally.operators.lookup import lookup
from chaintally.operators.ranges import compute_covering_ranges
from chaintally.sources.tables import KeyedTable, TotalsTable
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.job import MaterializeFn


class LivenessUpdate(NamedTuple):
    """The events that a batch makes live (`sign` 1) or retracts (`sign` -1), and the corresponding state writes."""

    changes: DataFrame
    any_change: bool
    writes: list[TableWrite]


class LivenessTracker:
    """Tracks each event's net sign to deduplicate inserts and tolerate retractions that precede their insert."""

    def __init__(self, warehouse: Warehouse, name: str, event_name: str):
        columns = TOKEN_EVENTS[event_name].column_types
        self.warehouse = warehouse
        self.nets = TotalsTable(
            f"{name}_nets", columns | {"net": "bigint"}, keys=tuple(columns)
        )
        warehouse.create(self.nets)

    def track(self, batch: DataFrame, materialize: MaterializeFn) -> LivenessUpdate:
        """Compute liveness changes from a batch's rows of this event and the stored net signs for the same blocks."""
        signed = batch.select(*self.nets.keys, "sign")
        batch_nets = materialize(changelog.nets(changelog.complete(signed)))
        if not (block_ranges := compute_covering_ranges(batch_nets)):
            return LivenessUpdate(signed.limit(0), False, [])
        changes = materialize(
            changelog.liveness_changes(
                self.warehouse.stored(self.nets, block_ranges).drop("month"), batch_nets
            )
        )
        # count() also gives Spark size statistics, so it broadcasts a small batch's keys in joins with stored state.
        return LivenessUpdate(
            changes, changes.count() > 0, [TableWrite(self.nets, batch_nets)]
        )


class LatestEventsUpdate(NamedTuple):
    """The latest event per affected key before and after a batch, and the corresponding state writes."""

    before: DataFrame
    after: DataFrame
    writes: list[TableWrite]


class LatestEvents:
    """Tracks the latest live event per key in chain order, falling back to the previous one on retraction."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        event_name: str,
        keys: Sequence[str],
        buckets: int,
    ):
        event = TOKEN_EVENTS[event_name]
        bucketing = {"bucket_keys": keys, "buckets": buckets}
        history_keys = tuple(dict.fromkeys([*keys, *event.column_types]))
        self.warehouse, self.keys = warehouse, keys
        self.latest = KeyedTable(
            name,
            event.column_types,
            keys,
            amount_columns=event.integer_columns,
            **bucketing,
        )
        self.history = TotalsTable(
            f"{name}_history",
            event.column_types | {"net": "bigint"},
            history_keys,
            **bucketing,
        )
        warehouse.create(self.latest, self.history)

    def stored_for(self, keys: DataFrame) -> DataFrame:
        """Return the latest events for the given keys as of the last commit."""
        return self.latest.current(self.warehouse.stored_for(self.latest, keys))

    def update(
        self, changes: DataFrame, materialize: MaterializeFn = lambda df: df
    ) -> LatestEventsUpdate:
        """Compute the update for liveness changes. Pass `materialize` to avoid recomputing `before` and `after`."""
        before = materialize(self.stored_for(changes.select(*self.keys).distinct()))
        candidates = changes.unionByName(before.withColumn("sign", lit(1))).withColumn(
            "net", lit(0)
        )
        retracted_keys = changes.filter("sign < 0").select(*self.keys)
        if not retracted_keys.isEmpty():
            # Only a retraction can restore an older event, so read history only for keys with retractions.
            history = lookup(
                self.warehouse.stored_near(self.history, retracted_keys),
                retracted_keys.distinct(),
                self.keys,
                "inner",
            )
            candidates = candidates.unionByName(history, allowMissingColumns=True)
        events = candidates.groupBy(*self.latest.columns).agg(
            expr("coalesce(min(sign), sum(net)) AS sign")
        )
        upserts = materialize(self._last_live(events))
        writes = [
            TableWrite(self.latest, upserts),
            TableWrite(self.history, changes.withColumnRenamed("sign", "net")),
        ]
        return LatestEventsUpdate(before, upserts.filter("NOT deleted"), writes)

    def from_history(self, keys: DataFrame, pending_nets: DataFrame) -> DataFrame:
        """Compute upserts for the given keys from their stored history and the uncommitted `pending_nets`."""
        history = self.warehouse.stored_near(self.history, keys).unionByName(
            pending_nets
        )
        events = history.groupBy(*self.latest.columns).agg(F.sum("net").alias("sign"))
        return self._last_live(events).join(keys, list(self.keys), "semi")

    def _last_live(self, events: DataFrame) -> DataFrame:
        """Return each key's latest event with a positive `sign`, marking keys without one as `deleted`."""
        latest_live = F.max(
            when(
                col("sign") > 0,
                struct(*changelog.chain_order_columns(events, self.keys)),
            )
        )
        latest_per_key = events.groupBy(*self.keys).agg(latest_live.alias("event"))
        return latest_per_key.selectExpr(
            *self.keys, "event.*", "event IS NULL AS deleted"
        )
