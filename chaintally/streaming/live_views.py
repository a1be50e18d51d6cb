"""Incremental views of the live events in a stream of signed rows, which may arrive out of order."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chaintally.functions import amounts, times
from chaintally.operators import ledger
from chaintally.operators.governance import DELEGATE_KEY
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.sources.tables import DEFAULT_BUCKETS, Table, TotalsTable
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.event_state import LatestEvents, LivenessTracker
from chaintally.streaming.job import MaterializeFn, StreamJob

_TOKEN_DAY_COLUMNS = {"contract": "string", "day": "date"}


class LiveEventView(StreamJob):
    """A view of a single event type, updated only when an event becomes live or is retracted.

    Per-account state is stored in `buckets` directories of sorted files, so a small batch reads only the pages
    containing its accounts. Set `buckets` when creating the view so that each bucket stays within a few gigabytes.
    """

    event_names: tuple[str]

    def __init__(self, warehouse: Warehouse, name: str, *tables: Table):
        self.liveness = LivenessTracker(warehouse, name, *self.event_names)
        super().__init__(warehouse, name, tables)

    @abstractmethod
    def updates(
        self, changes: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        """Return the view's writes for events that became live (`sign` 1) or were retracted (`sign` -1)."""

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        liveness = self.liveness.track(batch, materialize)
        return [
            *liveness.writes,
            *(
                self.updates(liveness.changes, materialize)
                if liveness.any_change
                else []
            ),
        ]


class BalancesView(LiveEventView):
    """Maintains non-zero account balances. Each batch appends its net changes without reading stored balances."""

    event_names = ("Transfer",)
    amount_columns = ("balance",)

    def __init__(self, warehouse: Warehouse, name: str = "balances"):
        self.balances = TotalsTable(
            name,
            dict.fromkeys(HOLDING_KEY, "string") | {"balance": amounts.TYPE},
            HOLDING_KEY,
        )
        super().__init__(warehouse, name, self.balances)

    def updates(
        self, changes: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        legs = ledger.signed_legs(changes).withColumnRenamed("change", "balance")
        return [TableWrite(self.balances, self.balances.condense(legs))]

    def read(self) -> DataFrame:
        return amounts.as_text(self.warehouse.current(self.balances))


def daily_changes(signed_transfers: DataFrame) -> DataFrame:
    """Aggregate the signed count of transfer `legs` and the net balance `change` per account and day."""
    return (
        ledger.signed_legs(signed_transfers)
        .groupBy(*HOLDING_KEY, times.utc_day("block_time").alias("day"))
        .agg(F.sum("sign").alias("legs"), amounts.total("change").alias("change"))
    )


def active_balance_table(name: str) -> TotalsTable:
    """Define a table of partial sums of active accounts and their balances per token and day, with a derived mean."""
    columns = _TOKEN_DAY_COLUMNS | {
        "active_accounts": "bigint",
        "balance_sum": amounts.TYPE,
    }
    mean = {
        "avg_active_wallet_balance": f"try_divide({amounts.double_sql('balance_sum')}, active_accounts)"
    }
    return TotalsTable(
        name,
        columns,
        keys=tuple(_TOKEN_DAY_COLUMNS),
        amount_columns=("balance_sum",),
        derived=mean,
    )


class ActiveBalanceView(LiveEventView):
    """Maintains the mean end-of-day balance of active accounts per token and day.

    A late transfer changes an account's balance on all subsequent days, so the view also stores each
    account's daily changes. Each batch appends a delta computed from the affected accounts.
    """

    event_names = ("Transfer",)
    amount_columns = ("balance_sum",)

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "active_balance",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.account_days = TotalsTable(
            f"{name}_account_days",
            _TOKEN_DAY_COLUMNS
            | {"account": "string", "legs": "bigint", "change": amounts.TYPE},
            keys=(*HOLDING_KEY, "day"),
            bucket_keys=HOLDING_KEY,
            buckets=buckets,
        )
        self.states = active_balance_table(name)
        super().__init__(warehouse, name, self.account_days, self.states)

    def updates(
        self, changes: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        batch_daily = materialize(daily_changes(changes))
        stored_daily = self.warehouse.stored_for(
            self.account_days, batch_daily.select(*HOLDING_KEY)
        )
        # Evaluate each affected account twice: weight -1 subtracts its old daily balances, weight 1 adds the new ones.
        weight = col("weight")
        view_delta = (
            stored_daily.selectExpr("*", "explode(array(-1, 1)) AS weight")
            .unionByName(batch_daily.withColumn("weight", lit(1)))
            .groupBy(*HOLDING_KEY, "weight", "day")
            .agg(F.sum("legs").alias("legs"), amounts.total("change").alias("change"))
            .withColumn(
                "balance",
                amounts.total(
                    "change", Window.partitionBy(*HOLDING_KEY, "weight").orderBy("day")
                ),
            )
            .filter("legs > 0")
            .groupBy("contract", "day")
            .agg(
                F.sum(weight).alias("active_accounts"),
                amounts.total(amounts.multiply("balance", weight)).alias("balance_sum"),
            )
            .filter((col("active_accounts") != 0) | ~amounts.is_zero("balance_sum"))
        )
        return [
            TableWrite(self.account_days, batch_daily),
            TableWrite(self.states, view_delta),
        ]

    def read(self) -> DataFrame:
        return amounts.as_text(self.warehouse.current(self.states))


class VotesView(LiveEventView):
    """Maintains each delegate's current votes, falling back to the previous value when an event is retracted."""

    event_names = ("DelegateVotesChanged",)
    amount_columns = ("votes",)

    def __init__(
        self, warehouse: Warehouse, name: str = "votes", buckets: int = DEFAULT_BUCKETS
    ):
        self.events = LatestEvents(
            warehouse, name, *self.event_names, DELEGATE_KEY, buckets
        )
        super().__init__(warehouse, name)

    def updates(
        self, changes: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        return self.events.update(changes).writes

    def read(self) -> DataFrame:
        return self.warehouse.current(self.events.latest).selectExpr(
            *DELEGATE_KEY, "new_balance AS votes", "block_number"
        )
