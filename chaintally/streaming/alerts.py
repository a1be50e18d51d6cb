"""Alerts that join logs to their transactions, which arrive on separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chaintally.abi import Entry
from chaintally.operators import approvals
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.labels import is_service
from chaintally.operators.logs import decode_event
from chaintally.operators.lookup import lookup
from chaintally.operators.ranges import compute_covering_ranges
from chaintally.sources.tables import Table
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.job import MaterializeFn, StreamJob

_TRANSACTION_COLUMNS = {"block_number": "bigint", "transaction_hash": "string"}
_APPROVAL_COLUMNS = _TRANSACTION_COLUMNS | {
    "log_index": "int",
    "contract": "string",
    "owner": "string",
    "spender": "string",
}


def union_approvals_and_senders(
    logs_df: DataFrame, transactions_df: DataFrame, approval_event: Entry
) -> DataFrame:
    """Union unlimited approvals and transaction senders (rows with `tx_from`) into the input of `ApprovalAlerts`."""
    approvals_df = (
        decode_event(logs_df, approval_event)
        .filter(approvals.is_unlimited())
        .select(*_APPROVAL_COLUMNS)
    )
    senders_df = transactions_df.selectExpr(
        *_TRANSACTION_COLUMNS, "from_address AS tx_from"
    )
    return approvals_df.unionByName(senders_df, allowMissingColumns=True)


class ApprovalAlerts(StreamJob):
    """Emits one alert per unlimited approval to a spender that is not a known service.

    The alert is emitted once both the approval and its transaction have arrived, in either order. It is
    flagged as `relayed` if someone other than the owner sent the transaction, as with a phished signature.
    """

    def __init__(
        self, warehouse: Warehouse, labels: DataFrame, name: str = "approval_alerts"
    ):
        self.spender_labels = labels.selectExpr(
            "account AS spender", "label AS spender_label"
        )
        self.suspects = Table(
            f"{name}_suspects", _APPROVAL_COLUMNS | {"spender_label": "string"}
        )
        self.senders = Table(
            f"{name}_senders", _TRANSACTION_COLUMNS | {"tx_from": "string"}
        )
        self.alerts = Table(
            name, {**self.suspects.columns, "tx_from": "string", "relayed": "boolean"}
        )
        super().__init__(warehouse, name, [self.suspects, self.senders, self.alerts])

    def writes(
        self, batch_df: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        incoming_df = materialize(batch_df.distinct())
        block_ranges = compute_covering_ranges(incoming_df)
        senders_df = incoming_df.filter("tx_from IS NOT NULL").select(
            *self.senders.columns
        )
        approvals_df = incoming_df.filter("tx_from IS NULL").select(*_APPROVAL_COLUMNS)
        suspicious_df = materialize(
            lookup(approvals_df, self.spender_labels, ["spender"]).filter(
                ~is_service("spender_label")
            )
        )
        pending_df = materialize(
            suspicious_df.unionByName(
                self.warehouse.stored(self.suspects, block_ranges)
            )
            .join(
                self.warehouse.stored(self.alerts, block_ranges),
                list(POSITION_KEY),
                "left_anti",
            )
            .dropDuplicates(list(POSITION_KEY))
        )
        # Every transaction's sender is stored, but only the block ranges with pending approvals are read back.
        known_senders_df = senders_df.unionByName(
            self.warehouse.stored(self.senders, compute_covering_ranges(pending_df))
        )
        matched_senders_df = known_senders_df.join(
            pending_df.select(*_TRANSACTION_COLUMNS).distinct(),
            list(_TRANSACTION_COLUMNS),
            "left_semi",
        ).distinct()
        alerts_df = lookup(
            pending_df, matched_senders_df, list(_TRANSACTION_COLUMNS), "inner"
        ).withColumn("relayed", expr("tx_from != owner"))
        return [
            TableWrite(self.suspects, suspicious_df),
            TableWrite(self.senders, senders_df),
            TableWrite(self.alerts, alerts_df),
        ]

    def read(self) -> DataFrame:
        return self.warehouse.current(self.alerts)
