"""Register tables as Spark SQL temporary views with exact amounts (see `functions.sql_amounts`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions import amounts, sql_amounts, sql_numbers
from chaintally.operators import changelog
from chaintally.sources.months import months_needed
from chaintally.sources.tables import SignedTable, Table
from chaintally.sources.warehouse import STATUS_TABLE, Warehouse


def register_signed(
    name: str, signed_df: DataFrame, amount_columns: Sequence[str] = ("value",)
) -> None:
    """Register a static changelog's live events as `name` and its raw signed rows as `<name>_signed`."""
    sql_amounts.to_sql_amounts(
        changelog.live(signed_df), amount_columns
    ).createOrReplaceTempView(f"`{name}`")
    sql_amounts.to_sql_amounts(signed_df, amount_columns).createOrReplaceTempView(
        f"`{name}_signed`"
    )


def register_table(warehouse: Warehouse, table: Table) -> list[str]:
    """Register a table as a view, plus `<name>_signed` for a signed table. The views refresh on every commit."""
    amount_columns = [
        *table.amount_columns,
        *(name for name, sql_type in table.columns.items() if sql_type == amounts.TYPE),
    ]
    readers = {
        table.name: lambda: sql_amounts.to_sql_amounts(
            amounts.as_text(warehouse.current(table)), amount_columns
        )
    }
    if isinstance(table, SignedTable):
        readers[f"{table.name}_signed"] = lambda: sql_amounts.to_sql_amounts(
            warehouse.stored(table), amount_columns
        )
    for name, read_fn in readers.items():
        warehouse.offer(name, read_fn)
    return list(readers)


def register_warehouse(warehouse: Warehouse) -> dict[str, list[str]]:
    """Register all tables, the cursors as `sync_status`, and the amount functions. Return each table's view names."""
    sql_amounts.register_functions(warehouse.spark)
    sql_numbers.register_functions(warehouse.spark)
    warehouse.offer(STATUS_TABLE, warehouse.cursor_history)
    return {
        table.name: register_table(warehouse, table) for table in warehouse.tables()
    }


def run_exact_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL that may use the amount functions and `amount_sum`, returning amounts as decimal strings."""
    if "amount" in sql.lower():
        sql_amounts.register_functions(spark)
    sql_numbers.register_functions(spark, sql)
    return sql_amounts.as_text(spark.sql(sql_amounts.expand_sums(sql)))


class SqlConsole:
    """Runs SQL against the current snapshot of a warehouse's tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._views = register_warehouse(warehouse)

    def query(self, sql: str) -> DataFrame:
        """Run a query with `run_exact_sql`, using `block_time` filters to prune month partitions.

        Spark does not know that `month` is derived from `block_time`. When it pushes such filters down to
        every scan of a table, the query is rewritten to restrict that table's views to the matching months.
        """
        spark = self.warehouse.spark
        result_df = run_exact_sql(spark, sql)
        pruning_ctes = [
            f"`{view}` AS (SELECT * FROM `{view}` WHERE {month_predicate})"
            for table_path, month_predicate in months_needed(result_df).items()
            for view in self._views.get(
                table_path.removeprefix(f"{self.warehouse.folder.qualified}/"), []
            )
            if "month" in spark.table(f"`{view}`").columns
        ]
        if not pruning_ctes:
            return result_df
        return run_exact_sql(
            spark, f"WITH {', '.join(pruning_ctes)} (\n{sql.strip().rstrip(';')}\n)"
        )
