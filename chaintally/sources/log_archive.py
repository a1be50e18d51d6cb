"""A Parquet archive of flat exports, laid out for data skipping by contract, event and block range.

    <root>/logs/span=<n>/topic_group=<n>/*.parquet
    <root>/transactions/span=<n>/*.parquet

Raw exports have mixed-case addresses and store the event signature in an array, which prevents predicate
pushdown. The archive stores both as normalized top-level columns and partitions by block span and topic group.
Each partition is sorted by topic, contract and block, so Parquet page indexes can skip pages. Row groups are
pruned by their dictionaries, or by bloom filters when they have too many addresses for dictionary encoding.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    get,
    lit,
    lower,
    pmod,
    struct,
    xxhash64,
)

from chaintally.functions.sqltext import literal
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.operators.transactions import TRANSACTION_KEY
from chaintally.schemas import INPUT_SCHEMAS
from chaintally.session import run_concurrently

BLOCKS_PER_SPAN = 1 << 18
TOPIC_GROUPS = 16

_PARENT_FIELDS = ("transaction_index", "from_address", "to_address", "sighash")
_PARENT = "struct<transaction_index: int, from_address: string, to_address: string, sighash: string>"
_SCHEMAS = {
    "logs": f"{INPUT_SCHEMAS['raw_logs']}, topic0 string, parent {_PARENT}, span bigint, topic_group bigint",
    "transactions": f"{INPUT_SCHEMAS['raw_transactions']}, span bigint",
}
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 1000,
    "parquet.bloom.filter.enabled#address": True,
    "parquet.bloom.filter.enabled#topic0": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def _span() -> Column:
    return floor(col("block_number") / BLOCKS_PER_SPAN)


def _topic_group(topic: Column) -> Column:
    return pmod(xxhash64(topic), lit(TOPIC_GROUPS))


def _equals_any(column: str, values: Collection[str]) -> str:
    """Build an OR of equality predicates. This skips more pages than `IN`, which prunes only by its min and max."""
    return (
        " OR ".join(f"{column} = {literal(value)}" for value in sorted(values))
        or "false"
    )


class LogArchive:
    """Logs and transactions of finalized blocks. Each log embeds a transaction summary to avoid a join on read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, raw_logs_df: DataFrame, raw_transactions_df: DataFrame) -> None:
        """Append the logs and transactions of a batch of blocks.

        Rows are deduplicated within each call, and `request` and `transactions` also deduplicate across
        calls, so exports may overlap and a failed call is safe to retry.
        """
        parents_df = raw_transactions_df.select(
            *TRANSACTION_KEY, struct(*_PARENT_FIELDS).alias("parent")
        ).distinct()
        logs_df = (
            raw_logs_df.withColumn("address", lower("address"))
            .distinct()
            .join(parents_df, list(TRANSACTION_KEY), "left")
            .withColumns({"topic0": get("topics", 0), "span": _span()})
            .withColumn("topic_group", _topic_group(col("topic0")))
        )
        transactions_df = raw_transactions_df.distinct().withColumn("span", _span())
        write_specs = [
            (
                "logs",
                logs_df,
                ["span", "topic_group"],
                ["topic0", "address", *POSITION_KEY],
            ),
            (
                "transactions",
                transactions_df,
                ["span"],
                ["block_number", "transaction_index"],
            ),
        ]
        run_concurrently(self.spark, lambda spec: self._append(*spec), write_specs)

    def transactions(
        self, from_block: int = 0, to_block: int | None = None
    ) -> DataFrame:
        """Return all distinct transactions in a block range, including those without logs."""
        return self._read("transactions", from_block, to_block).drop("span").distinct()

    def logs(
        self,
        contracts: ContractSet | None = None,
        topics: Collection[str] | None = None,
        from_block: int = 0,
        to_block: int | None = None,
    ) -> DataFrame:
        """Return logs filtered by contract, first topic and block range, in the export schema plus a `parent` column.

        None disables a filter. A contract list too long for a predicate is applied as a join after the other filters.
        """
        logs_df = self._read("logs", from_block, to_block)
        if topics is not None:
            topic_groups = [_topic_group(lit(topic)) for topic in topics]
            logs_df = logs_df.filter(col("topic_group").isin(topic_groups)).filter(
                _equals_any("topic0", topics)
            )
        if (
            contracts is not None
            and contracts.few is not None
            and not contracts.inverted
        ):
            logs_df = logs_df.filter(_equals_any("address", contracts.few))
        else:
            logs_df = filter_by_contracts(
                logs_df.withColumn("contract", col("address")), contracts
            )
        return logs_df.drop("span", "topic_group", "topic0", "contract")

    def request(
        self,
        contracts: ContractSet | None = None,
        topics: Collection[str] | None = None,
        from_block: int = 0,
        to_block: int | None = None,
    ) -> DataFrame:
        """Group matching logs by block, returning sorted arrays of the `logs` and their parent `transactions`.

        Block header fields come from the first matching log. Logs with no known parent transaction are retained.
        """
        log_sql = "struct(log_index, transaction_index, transaction_hash, address, topics, data)"
        parent_sql = "struct(transaction_hash, parent.from_address, parent.to_address, parent.sighash)"
        indexed_parent_sql = f"IF(parent IS NULL, NULL, struct(parent.transaction_index, {parent_sql} AS parent))"
        return (
            self.logs(contracts, topics, from_block, to_block)
            .groupBy("block_number")
            .agg(
                expr("min(struct(log_index, block_hash, block_timestamp)) AS first"),
                expr(f"sort_array(collect_set({log_sql})) AS logs"),
                expr(
                    f"sort_array(collect_set({indexed_parent_sql})).parent AS transactions"
                ),
            )
            .select(
                "block_number",
                "first.block_hash",
                "first.block_timestamp",
                "logs",
                "transactions",
            )
        )

    def _append(
        self,
        table_name: str,
        rows: DataFrame,
        partition_columns: list[str],
        sort_columns: list[str],
    ) -> None:
        sorted_df = rows.hint("rebalance", *partition_columns).sortWithinPartitions(
            *partition_columns, *sort_columns
        )
        sorted_df.write.options(**_FILE_OPTIONS).parquet(
            f"{self.root}/{table_name}", "append", partition_columns
        )

    def _read(
        self, table_name: str, from_block: int, to_block: int | None
    ) -> DataFrame:
        df = self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            f"{self.root}/{table_name}"
        )
        for bound, operator in ((from_block, ">="), (to_block, "<=")):
            if bound is not None:
                df = df.filter(
                    f"block_number {operator} {bound} AND span {operator} {bound // BLOCKS_PER_SPAN}"
                )
        return df
