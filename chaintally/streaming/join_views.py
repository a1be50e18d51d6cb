"""A join view over two event tables, maintained incrementally from their signed changes.

The view aggregates the join of delegations D and balances B. The delta for a batch is

    join(D before, delta of B) + join(delta of D, B after)

so each batch looks up the delegates of accounts with transfers, and the balances of accounts that changed delegate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chaintally.functions import amounts
from chaintally.operators import ledger
from chaintally.operators.governance import DELEGATE_KEY, DELEGATOR_KEY
from chaintally.sources.tables import DEFAULT_BUCKETS, TotalsTable
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.event_state import LatestEvents, LivenessTracker
from chaintally.streaming.job import MaterializeFn, StreamJob


def _select_delegations(delegations: DataFrame, weight: int) -> DataFrame:
    """Return weighted delegator-delegate pairs, excluding those with the zero address on either side."""
    valid = delegations.filter(
        ledger.is_account("delegator") & ledger.is_account("to_delegate")
    )
    return valid.selectExpr(
        *DELEGATOR_KEY, "to_delegate AS delegate", f"{weight}L AS delegators"
    )


def delegated_balances_table(name: str) -> TotalsTable:
    """Define the view's backing table: partial sums of delegator count and delegated balance per delegate."""
    columns = dict.fromkeys(DELEGATE_KEY, "string") | {
        "delegators": "bigint",
        "delegated": amounts.TYPE,
    }
    return TotalsTable(name, columns, DELEGATE_KEY)


class DelegatedBalancesView(StreamJob):
    """Maintains each delegate's current delegator count (`delegators`) and their total balance (`delegated`).

    A batch may mix signed transfers and delegations, as produced by `unionByName` with `allowMissingColumns`.
    For a union of two streams, Spark tracks the offsets of both, and each batch is a single commit.
    """

    event_names = ("Transfer", "DelegateChanged")
    amount_columns = ("delegated",)

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "delegated_balances",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.transfers = LivenessTracker(warehouse, f"{name}_transfers", "Transfer")
        self.delegations = LivenessTracker(
            warehouse, f"{name}_delegations", "DelegateChanged"
        )
        self.chosen = LatestEvents(
            warehouse, f"{name}_chosen", "DelegateChanged", DELEGATOR_KEY, buckets
        )
        balance_columns = dict.fromkeys(DELEGATOR_KEY, "string") | {
            "balance": amounts.TYPE
        }
        self.balances = TotalsTable(
            f"{name}_held",
            balance_columns,
            DELEGATOR_KEY,
            bucket_keys=DELEGATOR_KEY,
            buckets=buckets,
        )
        self.totals = delegated_balances_table(name)
        super().__init__(warehouse, name, [self.balances, self.totals])

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        transfers = self.transfers.track(batch, materialize)
        delegations = self.delegations.track(batch, materialize)
        writes = [*transfers.writes, *delegations.writes]
        delta_terms = []
        legs = ledger.signed_legs(transfers.changes).withColumnRenamed(
            "account", "delegator"
        )
        balance_deltas = materialize(
            legs.groupBy(*DELEGATOR_KEY).agg(amounts.total("change").alias("balance"))
        )
        if transfers.any_change:
            prior_delegations = _select_delegations(
                self.chosen.stored_for(balance_deltas.select(*DELEGATOR_KEY)), weight=0
            )
            delta_terms.append(
                balance_deltas.join(prior_delegations, list(DELEGATOR_KEY)).select(
                    *DELEGATE_KEY, "delegators", "balance"
                )
            )
            writes.append(TableWrite(self.balances, balance_deltas))
        if delegations.any_change:
            update = self.chosen.update(delegations.changes, materialize)
            delegation_deltas = _select_delegations(update.before, weight=-1).union(
                _select_delegations(update.after, weight=1)
            )
            delta_terms.append(self._with_balances(delegation_deltas, balance_deltas))
            writes += update.writes
        if delta_terms:
            view_delta = reduce(DataFrame.union, delta_terms).withColumnRenamed(
                "balance", "delegated"
            )
            writes.append(TableWrite(self.totals, self.totals.condense(view_delta)))
        return writes

    def _with_balances(
        self, delegation_deltas: DataFrame, balance_deltas: DataFrame
    ) -> DataFrame:
        """Join each delegation change to the account's post-batch balance, negated for the previous delegate."""
        stored = self.warehouse.stored_for(
            self.balances, delegation_deltas.select(*DELEGATOR_KEY)
        )
        joined = delegation_deltas.join(
            self.balances.condense(stored.unionByName(balance_deltas)),
            list(DELEGATOR_KEY),
            "left",
        )
        return joined.select(
            *DELEGATE_KEY,
            "delegators",
            amounts.multiply("balance", col("delegators")).alias("balance"),
        )

    def read(self) -> DataFrame:
        return amounts.as_text(self.warehouse.current(self.totals))
