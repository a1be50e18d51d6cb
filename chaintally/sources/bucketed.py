"""Logs and transactions stored as identically bucketed Spark catalog tables for shuffle-free joins.

The data is shuffled once, at write time. Each task then reads one bucket of each table, deduplicates
the rows and runs a sort-merge join. Downstream aggregations by transaction can run in the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.sqltext import literal
from chaintally.operators.transactions import TRANSACTION_KEY
from chaintally.schemas import INPUT_SCHEMAS
from chaintally.session import run_concurrently
from chaintally.sources.files import Folder

_LAYOUT_FILE = "_buckets.json"


class BucketedExport:
    """The bucketed tables `<prefix>_logs` and `<prefix>_transactions`, stored under `root`.

    `buckets` sets the bucket count of a new export and defaults to the number of shuffle partitions; choose
    enough to keep each bucket within a few gigabytes. The count is saved with the data, because a join would
    silently lose rows if a later session declared a different one.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str, buckets: int | None = None
    ):
        self.spark = spark
        self.prefix = prefix
        folder = Folder(spark, root)
        if not folder.exists(_LAYOUT_FILE):
            folder.create_json(
                _LAYOUT_FILE,
                buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = folder.read_json(_LAYOUT_FILE)
        if buckets not in (None, self.buckets):
            raise ValueError(f"{root} has {self.buckets} buckets, not {buckets}")
        for suffix in ("logs", "transactions"):
            self._declare(suffix, folder)

    def add(self, raw_logs: DataFrame, raw_transactions: DataFrame) -> None:
        """Append an export as one sorted file per bucket and table, deduplicating first to reduce shuffle volume."""

        def append(table: tuple[str, DataFrame]) -> None:
            table_name, rows = self._name(table[0]), table[1]
            deduplicated = rows.select(*self.spark.table(table_name).columns).distinct()
            deduplicated.repartition(self.buckets, *TRANSACTION_KEY).write.insertInto(
                table_name
            )

        run_concurrently(
            self.spark, append, [("logs", raw_logs), ("transactions", raw_transactions)]
        )

    def logs(self) -> DataFrame:
        """Return the stored logs. Overlapping exports leave duplicates, which `distinct` removes without a shuffle."""
        return self.spark.table(self._name("logs"))

    def transactions(self) -> DataFrame:
        """Return the stored transactions, hinted to use a bucketed sort-merge join instead of a broadcast."""
        return self.spark.table(self._name("transactions")).hint("merge")

    def _name(self, suffix: str) -> str:
        return f"{self.prefix}_{suffix}"

    def _declare(self, suffix: str, folder: Folder) -> None:
        table_name = self._name(suffix)
        bucket_cols = ", ".join(TRANSACTION_KEY)
        location = f"{folder.qualified}/{suffix}"
        folder.make(suffix)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({INPUT_SCHEMAS[f"raw_{suffix}"]})
            USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS
            LOCATION {literal(location)} COMMENT {literal(location)}""")
        if self.spark.catalog.getTable(table_name).description != location:
            raise ValueError(f"the catalogue already has another table {table_name}")
