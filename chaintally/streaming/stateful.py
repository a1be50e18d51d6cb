"""Views backed by Spark's state stores, using streaming aggregations in update mode.

A batch looks up only its own keys in the executors' state stores and reads no tables, so its cost does not
grow with the history. Map-side partial aggregation also mitigates skew from hot keys. State is saved in the
warehouse's checkpoint directory and never expires, because retractions can arrive arbitrarily late.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chaintally.functions import amounts
from chaintally.jobs.balance_table import BalanceTable
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.sources.tables import KeyedTable, Table
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.aggregates import average_expressions, aggregate_signed_totals
from chaintally.streaming.job import MaterializeFn, StreamJob, start_query

_DOWNSTREAM_POLL_INTERVAL = "200 milliseconds"


def _force_evaluation(batch: DataFrame) -> None:
    """Evaluate a replayed batch whose output already exists, since Spark only then saves the next state version."""
    batch.write.format("noop").mode("append").save()


class StatefulJob(StreamJob):
    """Writes the output of a stateful operator. By default, upserts rows and deletes those whose sums are all 0."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.table = table
        self.amount_columns = table.amount_columns
        super().__init__(warehouse, table.name, [table])

    @abstractmethod
    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Apply the stateful operator, such as an aggregation of all rows into the table's columns."""

    def start(self, stream: DataFrame, poll: str | None = None) -> StreamingQuery:
        return super().start(self.aggregate(stream), poll)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the aggregate rows updated by a batch."""
        if self.has_applied(batch_id):
            _force_evaluation(batch)
        super().apply(batch, batch_id)

    def writes(self, batch: DataFrame, materialize: MaterializeFn) -> list[TableWrite]:
        zero_checks = (
            f"string(`{name}`) = '0'"
            for name in self.table.columns
            if name not in self.table.keys
        )
        return [
            TableWrite(
                self.table, batch.withColumn("deleted", expr(" AND ".join(zero_checks)))
            )
        ]

    def read(self) -> DataFrame:
        return self.warehouse.current(self.table)


class StatefulView(StatefulJob):
    """Produces the same result as `MaterializedView`, but stores final totals instead of partial aggregates."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Mapping[str, Column],
        measures: Sequence[str],
    ):
        self.keys, self.measures = keys, measures
        columns = dict(
            self.aggregate(warehouse.spark.createDataFrame([], schema)).dtypes
        )
        sum_columns = tuple(f"{measure}_sum" for measure in measures)
        table = KeyedTable(
            name,
            columns,
            tuple(keys),
            amount_columns=sum_columns,
            derived=average_expressions(measures),
        )
        super().__init__(warehouse, table)

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return amounts.as_text(aggregate_signed_totals(rows, self.keys, self.measures))


class StatefulBalances(StatefulJob):
    """Maintains non-zero account balances from a `LiveChanges` stream of transfers."""

    def __init__(self, warehouse: Warehouse, name: str = "balances"):
        super().__init__(warehouse, BalanceTable(warehouse, name).table)

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return amounts.as_text(
            ledger.signed_legs(rows)
            .groupBy(*HOLDING_KEY)
            .agg(amounts.total("change").alias("balance"))
        )


class LiveChanges:
    """Converts signed rows to a changelog with a row each time an event becomes live (`sign` 1) or is retracted (-1).

    Downstream views count duplicate inserts once and ignore unmatched retractions. The changelog is written to
    files because a query cannot chain aggregations in update mode, and any number of views can read it. Each row
    has the `batch_id` that produced it. `summarise` can pre-aggregate a batch's changes to what the views need.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        summarise: Callable[[DataFrame], DataFrame] = lambda changes: changes,
    ):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self._summarise = summarise
        self._log = f"_changes/{name}"
        warehouse.folder.make(self._log)

    def start(self, signed_rows: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Start or resume the changelog query. Each batch holds its input rows and their events' updated net signs."""
        rows = changelog.complete(signed_rows.select(*self.schema.names))
        nets_and_rows = changelog.nets(rows).unionByName(rows, allowMissingColumns=True)
        return start_query(nets_and_rows, self.warehouse, self.name, self._record, poll)

    def stream(self) -> DataFrame:
        """Read the changelog as a stream, starting from the earliest change."""
        spark = self.warehouse.spark
        empty_log = self._logged(spark.createDataFrame([], self.schema), 0)
        reader = spark.readStream.schema(empty_log.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(
            self.warehouse.folder.path(self._log), recursiveFileLookup=True
        )

    def feed(self, view: StreamJob, signed_rows: DataFrame) -> None:
        """Process all available signed rows while `view` consumes the changelog, blocking until both catch up."""
        downstream_query = view.start(self.stream(), poll=_DOWNSTREAM_POLL_INTERVAL)
        try:
            self.start(signed_rows).awaitTermination()
            downstream_query.processAllAvailable()
        finally:
            downstream_query.stop()

    def _logged(self, changes: DataFrame, batch_id: int) -> DataFrame:
        typed = changes.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        return self._summarise(typed).withColumn("batch_id", lit(batch_id).cast("long"))

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        folder = self.warehouse.folder
        batch_dir = f"{self._log}/{batch_id}"
        if folder.exists(batch_dir):
            _force_evaluation(batch)
            return
        liveness_change = expr(
            "int(sum(net) > 0) - int(sum(net) - sum(sign) > 0) AS sign"
        )
        changes = (
            batch.groupBy(*changelog.event_columns(batch))
            .agg(liveness_change)
            .filter("sign != 0")
        )
        with folder.temporary() as staging_dir:
            self._logged(changes, batch_id).write.parquet(
                folder.path(f"{staging_dir}/changes"), compression="zstd"
            )
            folder.move(f"{staging_dir}/changes", batch_dir)
