"""Stateful version of the `join_views` view that keeps both sides of the join in one Spark state store.

Each account's state holds its balance and `top`: the latest delegation that was ever live, and whether it still
is. Transfers, which make up nearly all rows, look up their account's delegate in state regardless of batch size. A
table is read only for accounts that have new delegations or whose `top` delegation has been retracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from chaintally.abi import TOKEN_EVENTS
from chaintally.functions import amounts
from chaintally.operators import changelog, ledger
from chaintally.operators.governance import DELEGATE_KEY, DELEGATOR_KEY
from chaintally.schemas import ENVELOPE
from chaintally.sources.tables import DEFAULT_BUCKETS
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.event_state import LatestEvents
from chaintally.streaming.job import MaterializeFn
from chaintally.streaming.join_views import delegated_balances_table
from chaintally.streaming.stateful import LiveChanges, StatefulJob

_SIDES = _TRANSFER, _DELEGATION = "Transfer", "DelegateChanged"


def _to_common_schema(signed_df: DataFrame, side: str) -> DataFrame:
    value_exprs = (
        f"{name} AS value_{index}"
        for index, name in enumerate(TOKEN_EVENTS[side].columns)
    )
    return signed_df.selectExpr(*ENVELOPE, f"'{side}' AS side", *value_exprs, "sign")


def _to_event_schema(combined_df: DataFrame, side: str) -> DataFrame:
    value_exprs = (
        f"value_{index} AS {name}"
        for index, name in enumerate(TOKEN_EVENTS[side].columns)
    )
    return combined_df.filter(col("side") == side).selectExpr(
        *ENVELOPE, *value_exprs, "sign", "batch_id"
    )


def _delegate_contributions(
    accounts: DataFrame, delegators: int, delegated: Column
) -> DataFrame:
    """Return each account's contribution to its `to_delegate` row, excluding the zero address on either side."""
    valid_accounts = accounts.filter(
        ledger.is_account("delegator") & ledger.is_account("to_delegate")
    )
    new_columns = {
        "delegate": col("to_delegate"),
        "delegators": lit(delegators),
        "delegated": delegated,
    }
    return valid_accounts.withColumns(new_columns).select(
        *DELEGATE_KEY, "delegators", "delegated"
    )


class StatefulDelegatedBalances(StatefulJob):
    """Computes the same result as `DelegatedBalancesView` from signed transfer and delegation streams."""

    event_names = _SIDES

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "delegated_balances",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.chosen = LatestEvents(
            warehouse, f"{name}_chosen", _DELEGATION, DELEGATOR_KEY, buckets
        )
        super().__init__(warehouse, delegated_balances_table(name))
        self.amount_columns = ("delegated",)

    def follow(self, transfers: DataFrame, delegations: DataFrame) -> None:
        """Process all available data from both streams, resuming each from its last offset."""
        combined_df = _to_common_schema(transfers, _TRANSFER).union(
            _to_common_schema(delegations, _DELEGATION)
        )
        LiveChanges(self.warehouse, f"{self.name}_live", combined_df.schema).feed(
            self, combined_df
        )

    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Aggregate `balance` and `top` per account, unioned with the batch's transfer legs and delegations."""
        transfers, delegations = (_to_event_schema(rows, side) for side in _SIDES)
        legs = ledger.signed_legs(transfers).selectExpr(
            "contract", "account AS delegator", "change"
        )
        order_columns = changelog.chain_order_columns(
            delegations.select(*self.chosen.latest.columns), DELEGATOR_KEY
        )
        changes = legs.unionByName(delegations, allowMissingColumns=True)
        latest_delegation = F.max(
            when(isnotnull("sign"), struct(*order_columns, "batch_id", "sign"))
        )
        states = changes.groupBy(*DELEGATOR_KEY).agg(
            amounts.total("change").alias("balance"), latest_delegation.alias("top")
        )
        return states.unionByName(changes, allowMissingColumns=True)

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        batch = materialize(batch)
        sums = (amounts.total(name).alias(name) for name in ("balance", "change"))
        state_exprs = [
            "max(top.to_delegate) AS to_delegate",
            "count(sign) + count_if(top.sign < 0) > 0 AS in_doubt",
        ]
        accounts = materialize(
            batch.groupBy(*DELEGATOR_KEY)
            .agg(*sums, *map(expr, state_exprs))
            .filter("to_delegate IS NOT NULL")
        )
        unresolved = accounts.filter("in_doubt").drop("to_delegate")
        writes = []
        deltas = [
            _delegate_contributions(accounts.filter("NOT in_doubt"), 0, col("change"))
        ]
        if unresolved.count():
            stored_delegations = self.chosen.stored_for(
                unresolved.select(*DELEGATOR_KEY)
            )
            signed_df = batch.filter("sign IS NOT NULL").select(
                *self.chosen.latest.columns, "sign"
            )
            update = self.chosen.update(
                changelog.nets(signed_df)
                .filter("net != 0")
                .withColumnRenamed("net", "sign"),
                materialize,
            )
            adjustments = [(stored_delegations, 0, col("change"))]
            adjustments += [
                (update.before, -1, amounts.multiply("balance", -1)),
                (update.after, 1, col("balance")),
            ]
            deltas += [
                _delegate_contributions(
                    unresolved.join(delegations, list(DELEGATOR_KEY)), *adjustment
                )
                for delegations, *adjustment in adjustments
            ]
            writes = update.writes
        return [
            *writes,
            TableWrite(
                self.table, self.table.condense(reduce(DataFrame.union, deltas))
            ),
        ]

    def read(self) -> DataFrame:
        return amounts.as_text(super().read())
