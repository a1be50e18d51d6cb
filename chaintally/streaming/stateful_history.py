"""Views backed by Spark's state stores where a late or retracted event affects more than a running sum.

Both views consume `LiveChanges`. State per key is bounded regardless of its event count, and a batch of any
size looks up only its own keys.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chaintally.functions import amounts
from chaintally.functions.sqltext import ddl
from chaintally.operators import changelog
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.sources.tables import DEFAULT_BUCKETS
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.event_state import LatestEvents
from chaintally.streaming.job import MaterializeFn
from chaintally.streaming.live_views import active_balance_table
from chaintally.streaming.stateful import StatefulJob

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ACCOUNT_STATE_SCHEMA = "days array<int>, legs array<bigint>, changes array<string>"
_DELTA_COLUMNS = {
    "contract": "string",
    "day": "int",
    "active_accounts": "bigint",
    "balance_sum": "string",
}


class StatefulLatest(StatefulJob):
    """Maintains the latest live event per key in chain order, such as a delegate's votes or an owner's approval.

    Each key's state (`top`) holds the latest event that was ever live and whether it still is. If so, that event
    is the result. History is read only for keys whose `top` is retracted, until a newer event supersedes it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        event_name: str,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.events = LatestEvents(warehouse, name, event_name, keys, buckets)
        super().__init__(warehouse, self.events.latest)

    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Union the input changes with each affected key's latest event, flagged by `is_top`."""
        keys = self.events.keys
        latest_event = F.max(
            struct(
                *changelog.chain_order_columns(rows.select(*self.table.columns), keys),
                "batch_id",
                "sign",
            )
        )
        latest_per_key = (
            rows.groupBy(*keys)
            .agg(latest_event.alias("top"))
            .selectExpr(*keys, "top.*", "true AS is_top")
        )
        return latest_per_key.unionByName(rows.withColumn("is_top", lit(False)))

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        batch = materialize(batch)
        columns = self.table.columns
        nets = batch.where("NOT is_top").selectExpr(*columns, "sign AS net")
        upserts = batch.where("is_top AND sign > 0").selectExpr(
            *columns, "false AS deleted"
        )
        retracted_keys = batch.where("is_top AND sign < 0").select(*self.events.keys)
        if retracted_keys.count():
            upserts = upserts.unionByName(
                self.events.from_history(retracted_keys, nets)
            )
        return [TableWrite(self.table, upserts), TableWrite(self.events.history, nets)]


def _closing_balances(daily_totals: Mapping[int, tuple[int, int]]) -> dict[int, int]:
    """Compute an account's closing balance for each active day from its daily (leg count, balance change) totals."""
    sorted_days = sorted(daily_totals)
    balances = accumulate(daily_totals[day][1] for day in sorted_days)
    return {
        day: balance
        for day, balance in zip(sorted_days, balances, strict=True)
        if daily_totals[day][0] > 0
    }


def _update_account(
    holding: tuple, arriving: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge daily changes into an account's state and yield the resulting per-day deltas for the view."""
    stored = zip(*state.get, strict=True) if state.exists else ()
    daily_totals = {day: (legs, int(change)) for day, legs, change in stored}
    before = _closing_balances(daily_totals)
    for pdf in arriving:
        for *_, day, legs, change in pdf.to_numpy().tolist():
            prev_legs, prev_change = daily_totals.pop(day, (0, 0))
            if any(totals := (prev_legs + legs, prev_change + int(change))):
                daily_totals[day] = totals
    if daily_totals:
        state.update(
            (
                list(daily_totals),
                [legs for legs, _ in daily_totals.values()],
                [str(change) for _, change in daily_totals.values()],
            )
        )
    else:
        state.remove()
    after = _closing_balances(daily_totals)
    if changed_days := {day for day, _ in before.items() ^ after.items()}:
        deltas = [
            (
                holding[0],
                day,
                (day in after) - (day in before),
                str(after.get(day, 0) - before.get(day, 0)),
            )
            for day in changed_days
        ]
        yield pd.DataFrame(deltas, columns=list(_DELTA_COLUMNS), dtype=object)


class StatefulActiveBalance(StatefulJob):
    """Produces the same result as `ActiveBalanceView` from a `LiveChanges` stream of transfers.

    The stream must be pre-aggregated with `daily_changes`, so even a hot account contributes only one row per
    day per batch, and its state has one entry per day.
    """

    def __init__(self, warehouse: Warehouse, name: str = "active_balance"):
        super().__init__(warehouse, active_balance_table(name))

    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Compute the view's per-day deltas for each account in a batch."""
        changes = amounts.as_text(rows).selectExpr(
            *HOLDING_KEY, "unix_date(day) AS day", "legs", "change"
        )
        deltas = changes.groupBy(*HOLDING_KEY).applyInPandasWithState(
            _update_account,
            ddl(_DELTA_COLUMNS),
            _ACCOUNT_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        typed_columns = {
            "day": date_from_unix_date("day"),
            "balance_sum": amounts.parse_signed("balance_sum"),
        }
        return deltas.withColumns(typed_columns)

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        return [TableWrite(self.table, self.table.condense(batch))]

    def read(self) -> DataFrame:
        return amounts.as_text(super().read())
