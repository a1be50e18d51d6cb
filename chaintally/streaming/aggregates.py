"""Incremental aggregations: each batch appends partial aggregates, which are merged on read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from chaintally.abi import Entry
from chaintally.functions import amounts, times
from chaintally.jobs.event_store import EventStore
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.logs import decode
from chaintally.operators.ranges import compute_covering_ranges
from chaintally.sources.tables import Table, TotalsTable
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.job import MaterializeFn, StreamJob


def aggregate_signed_totals(
    rows: DataFrame, keys: Mapping[str, Column], measures: Sequence[str]
) -> DataFrame:
    """Group by `keys`, summing `sign` into `signed_count` and `sign * measure` into the amount `<measure>_sum`."""
    signed_measures = {
        f"{name}_sum": amounts.multiply(amounts.parse_signed(name), col("sign"))
        for name in measures
    }
    return (
        rows.withColumns({**keys, **signed_measures})
        .groupBy(*keys)
        .agg(
            F.sum("sign").alias("signed_count"),
            *(amounts.total(name).alias(name) for name in signed_measures),
        )
    )


def average_expressions(
    measures: Sequence[str], as_double: Callable[[str], str] = "double({})".format
) -> dict[str, str]:
    """Build the SQL expression for each `avg_<measure>` from the output columns of `aggregate_signed_totals`."""
    return {
        f"avg_{name}": f"try_divide({as_double(f'`{name}_sum`')}, signed_count)"
        for name in measures
    }


class MaterializedView(StreamJob):
    """Maintains counts, sums and averages of signed rows with the given `schema`, grouped by arbitrary keys.

    `measures` names columns of integers or arbitrary-precision decimal strings. Each row is weighted by
    its sign and earlier rows are never read, so a duplicate insert is counted twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Mapping[str, Column],
        measures: Sequence[str],
    ):
        self.keys, self.measures = keys, measures
        self.amount_columns = [f"{measure}_sum" for measure in measures]
        columns = dict(
            aggregate_signed_totals(
                warehouse.spark.createDataFrame([], schema), keys, measures
            ).dtypes
        )
        self.states = TotalsTable(
            name,
            columns,
            keys=tuple(keys),
            derived=average_expressions(measures, amounts.double_sql),
        )
        super().__init__(warehouse, name, [self.states])

    def writes(
        self, batch_df: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        return [
            TableWrite(
                self.states, aggregate_signed_totals(batch_df, self.keys, self.measures)
            )
        ]

    def read(self) -> DataFrame:
        """Return the grouping keys, `signed_count`, and each measure's `<measure>_sum` and `avg_<measure>`."""
        return amounts.as_text(self.warehouse.current(self.states))


class EventView(MaterializedView):
    """A `MaterializedView` over one event table that can be attached to the indexer at any time.

    It backfills from the stored rows, then applies each batch's inserts and retractions.
    """

    def __init__(
        self,
        store: EventStore,
        name: str,
        event_name: str,
        keys: Mapping[str, Column],
        measures: Sequence[str],
    ):
        self.event_names = (event_name,)
        schema = store.warehouse.stored(
            store.tables[store.event(event_name)], blocks=[]
        ).schema
        super().__init__(store.warehouse, name, schema, keys, measures)


class HourlyEventCounts(StreamJob):
    """Counts decodable events per contract, event name and hour, tolerating late and duplicate logs."""

    def __init__(
        self, warehouse: Warehouse, events: Sequence[Entry], name: str = "hourly_events"
    ):
        self.events = events
        self.seen = Table(
            f"{name}_seen", {"block_number": "bigint", "log_index": "int"}
        )
        key_columns = {
            "contract": "string",
            "event_name": "string",
            "hour_start": "timestamp",
        }
        measure_columns = {"events": "bigint", "last_block": "bigint"}
        self.counts = TotalsTable(
            name,
            key_columns | measure_columns,
            keys=tuple(key_columns),
            maxima=("last_block",),
        )
        super().__init__(warehouse, name, [self.seen, self.counts])

    def writes(
        self, batch_df: DataFrame, materialize: MaterializeFn
    ) -> list[TableWrite]:
        decoded_df = decode(batch_df, self.events).withColumn(
            "hour_start", times.utc_hour("block_time")
        )
        incoming_df = materialize(
            decoded_df.select(*POSITION_KEY, *self.counts.keys).distinct()
        )
        seen_df = self.warehouse.stored(self.seen, compute_covering_ranges(incoming_df))
        new_df = materialize(incoming_df.join(seen_df, list(POSITION_KEY), "left_anti"))
        agg_exprs = [
            count("*").alias("events"),
            F.max("block_number").alias("last_block"),
        ]
        return [
            TableWrite(self.seen, new_df),
            TableWrite(self.counts, new_df.groupBy(*self.counts.keys).agg(*agg_exprs)),
        ]

    def read(self) -> DataFrame:
        return self.warehouse.current(self.counts)
