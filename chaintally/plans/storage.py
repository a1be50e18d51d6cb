"""Table maintenance plans: load, export, query, rollback, compaction and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from chaintally.abi import TOKEN_EVENTS
from chaintally.functions.keccak import keccak256
from chaintally.functions.times import utc_day
from chaintally.jobs import json_load, recovery
from chaintally.jobs.balance_table import BalanceTable, merge_report
from chaintally.jobs.indexer import DEFAULT_STREAM
from chaintally.operators import logs
from chaintally.plans.defaults import REPLAY_BATCHES, create_warehouse
from chaintally.schemas import ENVELOPE
from chaintally.session import new_scratch_path
from chaintally.sources import json_lines
from chaintally.sources.dataset import STORED_TABLES, Dataset, union_stored_tables
from chaintally.sources.tables import DEFAULT_PREFIX, SignedTable, event_table
from chaintally.sources.views import SqlConsole, run_exact_sql, register_signed
from chaintally.sources.warehouse import Warehouse, TableWrite

# Avoid sorting a whole month for the median: a histogram by digit count and leading digits locates its bin.
MONTHLY_AMOUNTS_SQL = """
WITH repeats AS (
    SELECT contract, month, value, struct(value.digits, left(value.text, 4)) AS bin, count(*) AS n
    FROM evt_transfer GROUP BY contract, month, value),
bins AS (
    SELECT contract, month, bin, sum(n) AS n,
           (sum(sum(n)) OVER (PARTITION BY contract, month) + 1) DIV 2
               - sum(sum(n)) OVER (PARTITION BY contract, month ORDER BY bin) + sum(n) AS median_place
    FROM repeats GROUP BY contract, month, bin),
candidates AS (
    SELECT contract, month, value, median_place,
           sum(repeats.n) OVER (PARTITION BY contract, month ORDER BY value) AS last_place
    FROM repeats JOIN bins USING (contract, month, bin) WHERE median_place BETWEEN 1 AND bins.n),
medians AS (
    SELECT contract, month, min(value) AS median_value
    FROM candidates WHERE last_place >= median_place GROUP BY contract, month),
totals AS (
    SELECT contract, month, count(*) AS transfers, amount_sum(value) AS total,
           min(value) AS min_value, max(value) AS max_value
    FROM evt_transfer GROUP BY contract, month)
SELECT *, amount_div(total, amount(transfers)) AS mean_value,
       amount_div(amount_mul(max_value, amount(1000000000000000000)), total) AS max_share
FROM totals JOIN medians USING (contract, month)
"""

# Pools log both tokens' signed flows and the square root of the price, in fixed point with 96 fractional bits.
_RANGE_TRADED_TOPIC = (
    "0x" + keccak256(b"RangeTraded(address,int256,int256,uint160,int24)").hex()
)
POOL_PRICES_SQL = f"""
WITH logged AS (
    SELECT DISTINCT contract, day, block_number, log_index, data FROM pool_logs
    WHERE get(topics, 0) = '{_RANGE_TRADED_TOPIC}' AND size(topics) = 3 AND word_at(data, 2) IS NOT NULL),
trades AS (
    SELECT contract, day, block_number, log_index, amount_from_hex(word_at(data, 2)) AS root,
           amount_from_signed_hex(word_at(data, 0)) AS flow_a, amount_from_signed_hex(word_at(data, 1)) AS flow_b
    FROM logged),
sized AS (SELECT *, amount_abs(flow_a) AS size_a, amount_abs(flow_b) AS size_b FROM trades),
days AS (
    SELECT contract, day, count(*) AS trades, amount_sum(flow_a) AS net_a, amount_sum(flow_b) AS net_b,
           amount_sum(size_a) AS volume_a, amount_sum(size_b) AS volume_b,
           max_by(root, struct(block_number, log_index)) AS closing_root
    FROM sized GROUP BY contract, day)
SELECT * EXCEPT (closing_root), amount_sqrt(amount_mul(volume_a, volume_b)) AS geometric_volume,
       amount_format(amount_div(amount_mul(amount_pow(closing_root, 2), amount({10**18})), amount('{2**192}')), 18)
           AS closing_price
FROM days
"""


def _copy_event_tables(dataset: Dataset) -> tuple[Warehouse, list[SignedTable]]:
    """Copy the dataset's event tables into a new warehouse so they can be modified."""
    warehouse = create_warehouse(dataset.spark)
    tables = [
        SignedTable(name, dict(dataset.table(name).dtypes)) for name in STORED_TABLES
    ]
    warehouse.create(*tables)
    warehouse.commit([TableWrite(table, dataset.table(table.name)) for table in tables])
    return warehouse, tables


def sql_live_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored transfers through a SQL view that excludes cancelled and duplicate rows."""
    register_signed("transfers", Dataset(spark, data_dir).signed("Transfer"))
    return run_exact_sql(spark, "SELECT * FROM transfers")


def sql_exact_amounts(
    spark: SparkSession, data_dir: str, query: str = MONTHLY_AMOUNTS_SQL
) -> DataFrame:
    """Run exact 256-bit arithmetic and ordering in SQL on a table that is appended to after its view is registered."""
    warehouse = create_warehouse(spark)
    table = event_table(TOKEN_EVENTS["Transfer"], DEFAULT_PREFIX)
    warehouse.create(table)
    signed_transfers = Dataset(spark, data_dir).signed("Transfer")
    hash_bucket = pmod(xxhash64("block_number", "sign"), lit(REPLAY_BATCHES))
    first_write, *remaining_writes = (
        TableWrite(table, signed_transfers.filter(hash_bucket == i))
        for i in range(REPLAY_BATCHES)
    )
    warehouse.commit([first_write])
    console = SqlConsole(warehouse)
    for write in remaining_writes:
        warehouse.commit([write])
    return console.query(query)


def sql_pool_prices(
    spark: SparkSession, data_dir: str, query: str = POOL_PRICES_SQL
) -> DataFrame:
    """Compute each pool's daily flows, volumes and closing price in exact SQL from raw log words, with no event table."""
    pool_logs = logs.normalize_raw_logs(Dataset(spark, data_dir).table("airdrop_logs"))
    pool_logs.withColumn("day", utc_day("block_time")).createOrReplaceTempView(
        "pool_logs"
    )
    return run_exact_sql(spark, query)


def load_json_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load another indexer's JSON lines into a typed transfer table, quarantining invalid lines."""
    warehouse = create_warehouse(spark)
    json_load.load_transfers(
        warehouse, Dataset(spark, data_dir).table("json_transfers")
    )
    return warehouse.stored(json_load.LOADED).select(
        "line_id", *TOKEN_EVENTS["Transfer"].column_types, "month", "sign"
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live transfers as JSON lines, and read them back to show that the round trip preserves precision."""
    export_dir = new_scratch_path(spark, "export")
    event = TOKEN_EVENTS["Transfer"]
    json_lines.write_json_lines(Dataset(spark, data_dir).transfers(), event, export_dir)
    return json_lines.read_json_lines(spark, event, export_dir).select(
        "line", "block_number", "log_index", "value"
    )


def rollback_to_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the event tables to the indexer's saved cursor and return the cancelled events."""
    dataset = Dataset(spark, data_dir)
    warehouse, tables = _copy_event_tables(dataset)
    copy_commit_seq = warehouse.commit_seq
    recovery.rollback(warehouse, tables, dataset.cursor(DEFAULT_STREAM))
    cancel_rows = union_stored_tables(
        *(warehouse.appended(table, after=copy_commit_seq) for table in tables)
    )
    return cancel_rows.groupBy("event_name", *ENVELOPE, "params").agg(
        count("*").alias("cancel_rows")
    )


def compact_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event tables by dropping rows that cancel out, and report monthly row counts before and after."""
    warehouse, tables = _copy_event_tables(Dataset(spark, data_dir))
    before_df = union_stored_tables(*map(warehouse.stored, tables))
    warehouse.compact(tables)
    after_df = union_stored_tables(*map(warehouse.stored, tables))
    group_keys = ["event_name", "month"]
    sign = col("sign")
    after_counts = after_df.groupBy(*group_keys).agg(
        count("*").alias("rows_after"),
        count_if(sign < 0).alias("cancel_rows_after"),
        count_distinct(when(sign > 0, struct(*ENVELOPE, "params"))).alias(
            "events_after"
        ),
    )
    return (
        before_df.groupBy(*group_keys)
        .agg(count("*").alias("rows_before"))
        .join(after_counts, group_keys, "left")
        .fillna(0)
    )


def upsert_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store balances as of the indexer's cursor, upsert changes from newer logs, and report what changed."""
    dataset = Dataset(spark, data_dir)
    balances = BalanceTable(create_warehouse(spark))
    if cursor := dataset.cursor(DEFAULT_STREAM):
        balances.merge(dataset.transfers(), cursor.block_number)
    before_df = balances.read()
    balances.merge_logs(dataset.logs(), dataset.token_entry("Transfer"))
    return merge_report(before_df, balances.read())
