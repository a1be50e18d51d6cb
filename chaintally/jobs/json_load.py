"""Load transfers from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from chaintally.abi import TOKEN_EVENTS
from chaintally.operators.json_rows import validate_transfers
from chaintally.session import cached
from chaintally.sources.tables import SignedTable, Table
from chaintally.sources.warehouse import Warehouse, TableWrite

LOADED = SignedTable(
    "loaded_transfer",
    {"line_id": "bigint", **TOKEN_EVENTS["Transfer"].column_types, "sign": "tinyint"},
    amount_columns=TOKEN_EVENTS["Transfer"].integer_columns,
)
REJECTED = Table(
    "rejected_line", {"line_id": "bigint", "payload": "string", "reason": "string"}
)


def load_transfers(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Validate (`line_id`, `payload`) rows, appending valid ones to `LOADED` and others to `REJECTED` with a reason."""
    warehouse.create(LOADED, REJECTED)
    is_rejected = col("reason").isNotNull()
    with cached(
        validate_transfers(lines_df).withColumn(
            "payload", when(is_rejected, col("payload"))
        )
    ) as checked_df:
        valid_df = checked_df.filter(~is_rejected).withColumn("sign", lit(1))
        warehouse.commit(
            [
                TableWrite(LOADED, valid_df),
                TableWrite(REJECTED, checked_df.filter(is_rejected)),
            ]
        )
