"""A table of current balances, maintained incrementally with upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chaintally.abi import Entry
from chaintally.functions import amounts
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.logs import decode_event
from chaintally.sources.tables import DEFAULT_BUCKETS, KeyedTable
from chaintally.sources.warehouse import Cursor, Warehouse, TableWrite


class BalanceTable:
    """Nonzero balances stored as decimal strings. A cursor with the table's name tracks the last merged block."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "balances",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.warehouse = warehouse
        columns = {"contract": "string", "account": "string", "balance": "string"}
        bucket_options = {"bucket_keys": HOLDING_KEY, "buckets": buckets}
        self.table = KeyedTable(
            name, columns, HOLDING_KEY, amount_columns=("balance",), **bucket_options
        )
        warehouse.create(self.table)

    def read(self) -> DataFrame:
        """Return a snapshot of the current balances. Later merges do not affect the returned DataFrame."""
        return self.warehouse.current(self.table)

    def upserts(self, ledger_entries: DataFrame) -> TableWrite:
        """Build upserts for accounts with a nonzero net `change`, with tombstones for balances that reach zero."""
        totals = ledger_entries.groupBy(*HOLDING_KEY).agg(
            amounts.total("change").alias("change")
        )
        net_changes = changelog.complete(totals).filter(~amounts.is_zero("change"))
        old_balances = self.table.current(
            self.warehouse.stored_for(self.table, net_changes.select(*HOLDING_KEY))
        )
        new_balances = (
            net_changes.join(old_balances, list(HOLDING_KEY), "left")
            .withColumn(
                "balance", amounts.add(amounts.parse_signed("balance"), "change")
            )
            .select(*HOLDING_KEY, amounts.text("balance").alias("balance"))
        )
        return TableWrite(
            self.table, new_balances.withColumn("deleted", col("balance") == "0")
        )

    def merge(self, transfers: DataFrame, end_block: int) -> None:
        """Merge already deduplicated transfers after the last merged block, up to and including `end_block`."""
        cursor = self.warehouse.cursor(self.table.name)
        if cursor and end_block <= cursor.block_number:
            return
        new_transfers = transfers.filter(col("block_number") <= end_block)
        if cursor:
            new_transfers = new_transfers.filter(
                col("block_number") > cursor.block_number
            )
        self.warehouse.commit(
            [self.upserts(ledger.account_legs(new_transfers))],
            Cursor(self.table.name, end_block),
        )

    def merge_logs(self, logs: DataFrame, transfer_event: Entry) -> None:
        """Decode, deduplicate and merge the transfers in `logs`, up to and including the highest block in `logs`."""
        (max_block,) = logs.agg(F.max("block_number")).first()
        if max_block is not None:
            self.merge(decode_event(logs, transfer_event).distinct(), max_block)


def merge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each account's old balance, new balance and merge `action` (insert, delete, keep or update)."""
    old_balances = before.withColumnRenamed("balance", "old")
    new_balances = after.withColumnRenamed("balance", "new")
    return old_balances.join(new_balances, list(HOLDING_KEY), "full").selectExpr(
        *HOLDING_KEY,
        "coalesce(old, '0') AS old_balance",
        "coalesce(new, '0') AS new_balance",
        """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                WHEN old = new THEN 'keep' ELSE 'update' END AS action""",
    )
