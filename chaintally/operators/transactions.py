"""Join logs to the transactions that emitted them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TRANSACTION_KEY = ("block_number", "transaction_hash")


def attach_transactions(
    logs: DataFrame, transactions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `has_transaction`, `tx_from`, `tx_to` and `sighash` to deduplicated logs from their parent transactions.

    Each input is read once. Transaction keys are nearly unique, so any skew is left to adaptive query execution.
    """
    tx_details = transactions.selectExpr(
        *TRANSACTION_KEY, "from_address AS tx_from", "to_address AS tx_to", "sighash"
    )
    joined = logs.join(tx_details.distinct(), list(TRANSACTION_KEY), how)
    return joined.withColumn("has_transaction", col("tx_from").isNotNull())
