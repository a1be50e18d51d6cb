"""Plans that run the indexer in batch or streaming mode and return the resulting table contents."""

from __future__ import annotations

from functools import reduce
from itertools import chain, zip_longest
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
)

from chaintally.functions.names import snake_case
from chaintally.functions.sqltext import case_by, literal
from chaintally.functions.times import utc_day
from chaintally.jobs import recovery
from chaintally.jobs.backfill import backfill
from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer, index_networks
from chaintally.operators import changelog, deliveries, logs
from chaintally.operators.contracts import filter_by_contracts
from chaintally.operators.running import Reach, count, running, span
from chaintally.plans.defaults import (
    NETWORK,
    REPLAY_BATCHES,
    START_HEIGHT,
    create_warehouse,
    create_token_store,
    create_watched_indexer,
)
from chaintally.schemas import ENVELOPE
from chaintally.session import new_scratch_path
from chaintally.sources.blocks import read_blocks
from chaintally.sources.dataset import Dataset
from chaintally.sources.delivery_archive import DeliveryArchive
from chaintally.sources.settings import events_from_file
from chaintally.sources.warehouse import Cursor, Warehouse
from chaintally.streaming.aggregates import EventView
from chaintally.streaming.indexer import (
    index_archive_stream,
    index_block_stream,
    update_views,
)
from chaintally.streaming.live_views import BalancesView
from chaintally.streaming.records import BlockRecordPublisher
from chaintally.streaming.replay import (
    CrashingWarehouse,
    CrashingConsumer,
    replay_blocks,
)

# Event ABI for the token launch contracts: pool, payer, relay, grants and motions.
LAUNCH_ABI = Path(__file__).parents[1] / "abis" / "launch.json"


def _read_mainnet_feed(dataset: Dataset) -> DataFrame:
    return dataset.table("block_feed").filter(col("network") == NETWORK)


def _cursor_columns(cursor: Cursor | None) -> dict[str, Column]:
    return {
        "cursor_block": lit(cursor and cursor.block_number).cast("long"),
        "cursor_hash": lit(cursor and cursor.block_hash).cast("string"),
    }


def _read_live_events(store: EventStore) -> DataFrame:
    signed_events = store.signed_stack().select(
        "event_name", *ENVELOPE, "params", "sign"
    )
    return (
        changelog.nets(signed_events)
        .filter("net > 0")
        .withColumnRenamed("net", "net_sign")
    )


def index_token_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-index the watched contracts' token events from JSON block files and return the stored rows."""
    dataset = Dataset(spark, data_dir)
    blocks_dir = new_scratch_path(spark, "blocks")
    _read_mainnet_feed(dataset).write.json(blocks_dir)
    indexer = create_watched_indexer(dataset, create_warehouse(spark))
    indexer.apply(read_blocks(spark, blocks_dir))
    return indexer.store.signed_stack().select(
        "table_name", *ENVELOPE, "month", "params", "sign"
    )


def stream_index_token_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the block stream, handling replays and reorgs, and return the live events."""
    dataset = Dataset(spark, data_dir)
    indexer = create_watched_indexer(dataset, create_warehouse(spark))
    for stream in replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES):
        index_block_stream(indexer, stream).awaitTermination()
    return _read_live_events(indexer.store)


def index_from_height(
    spark: SparkSession, data_dir: str, start_height: int = START_HEIGHT
) -> DataFrame:
    """Backfill the history below a start height, follow the block stream from there on, and list the live events."""
    dataset = Dataset(spark, data_dir)
    store = create_token_store(dataset, create_warehouse(spark))
    backfill(
        store,
        dataset.table("raw_logs").filter(col("block_number") < start_height),
        dataset.watched,
    )
    indexer = Indexer(store, NETWORK, dataset.watched, from_block=start_height)
    for stream in replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES):
        index_block_stream(indexer, stream).awaitTermination()
    return _read_live_events(store)


def stream_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave two streams writing to the same event tables: one for watched contracts, one for all others."""
    dataset = Dataset(spark, data_dir)
    store = create_token_store(dataset, create_warehouse(spark))
    watched_indexer = Indexer(
        store, NETWORK, dataset.watched, stream_id="watched_events"
    )
    other_indexer = Indexer(
        store, NETWORK, dataset.watched.others(), stream_id="other_events"
    )
    # The second stream reads a separate replay and lags the first by one batch.
    leading_replay, lagging_replay = (
        replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES) for _ in range(2)
    )
    for streams in zip_longest(leading_replay, chain([None], lagging_replay)):
        for indexer, stream in zip(
            (watched_indexer, other_indexer), streams, strict=True
        ):
            if stream is not None:
                index_block_stream(indexer, stream).awaitTermination()

    def read_indexer_events(indexer: Indexer) -> DataFrame:
        events = filter_by_contracts(
            _read_live_events(store), indexer.contracts
        ).withColumns(_cursor_columns(indexer.cursor))
        return events.select(lit(indexer.stream_id).alias("stream_id"), "*").drop(
            "block_time", "cursor_hash"
        )

    return read_indexer_events(watched_indexer).union(
        read_indexer_events(other_indexer)
    )


def stream_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain two user-defined aggregate views while streaming: one attached from the start and one added later."""
    dataset = Dataset(spark, data_dir)
    indexer = Indexer(create_token_store(dataset, create_warehouse(spark)), NETWORK)

    def register_view(name: str, event_name: str, group_key: Column) -> EventView:
        keys = {"contract": col("contract"), "group_key": group_key}
        view = EventView(indexer.store, name, event_name, keys, measures=["value"])
        view.register()
        return view

    views = [
        register_view(
            "transfers_by_day", "Transfer", utc_day("block_time").cast("string")
        ),
        register_view("approvals_by_spender", "Approval", col("spender")),
    ]
    for batch_index, stream in enumerate(
        replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES)
    ):
        index_block_stream(
            indexer, stream, views if batch_index else views[:1]
        ).awaitTermination()
    update_views(indexer.store, views)

    def read_view(view: EventView) -> DataFrame:
        measures = "signed_count AS events", "value_sum.text AS total", "avg_value"
        return spark.table(view.name).selectExpr(
            f"{literal(view.name)} AS view_name", *view.keys, *measures
        )

    return reduce(DataFrame.union, map(read_view, views))


def stream_block_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by streaming per-block records to a consumer that stores them but fails one acknowledgement."""
    dataset = Dataset(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    feed = _read_mainnet_feed(dataset)
    block_logs = deliveries.with_header(feed).select(
        "delivery_id", "block_number", "block_time", "logs"
    )
    consumer = CrashingConsumer(
        create_warehouse(spark),
        dict(logs.decode_nested(block_logs, dataset.token_events).dtypes),
    )

    def run_publisher(stream: DataFrame) -> None:
        publisher = BlockRecordPublisher(
            Warehouse(spark, warehouse_dir),
            dataset.token_events,
            consumer,
            NETWORK,
            dataset.watched,
        )
        publisher.start(stream).awaitTermination()

    for stream in replay_blocks(feed, REPLAY_BATCHES):
        try:
            run_publisher(stream)
        except StreamingQueryException as exc:
            if CrashingConsumer.MESSAGE not in str(exc):
                raise
            run_publisher(stream)
    return consumer.records()


def stream_resume_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a streaming indexer crash between two table writes, then restart it and count its events."""
    dataset = Dataset(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse = CrashingWarehouse(spark, warehouse_dir, good_commits=1)
    for stream in replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES):
        try:
            index_block_stream(
                create_watched_indexer(dataset, warehouse), stream
            ).awaitTermination()
        except StreamingQueryException as exc:
            if CrashingWarehouse.MESSAGE not in str(exc):
                raise
            # Restart from persisted state only, as a new process would.
            warehouse = Warehouse(spark, warehouse_dir)
            index_block_stream(
                create_watched_indexer(dataset, warehouse), stream
            ).awaitTermination()
    indexer = create_watched_indexer(dataset, warehouse)
    return (
        changelog.nets(indexer.store.signed_stack())
        .groupBy("event_name", "month")
        .agg(count_if(col("net") > 0).alias("events"), F.sum("net").alias("net_sign"))
        .filter("events > 0")
        .withColumns(_cursor_columns(indexer.cursor))
    )


def _find_median_orphan(feed: DataFrame) -> int | None:
    """Return the lower median delivery ID of the orphaned (non-canonical) blocks, or None if there are none."""
    headers = deliveries.with_header(feed).select(
        "network", "delivery_id", "block_number", "block_hash"
    )
    orphans = headers.join(
        deliveries.get_canonical_deliveries(headers).select("block_hash"),
        "block_hash",
        "anti",
    )
    window_counts = {"place": count(), "orphans": count(Reach.WHOLE_GROUP)}
    ranked_orphans = running(
        orphans,
        ["network"],
        ["delivery_id"],
        span("delivery_id"),
        all_hot=True,
        **window_counts,
    )
    return (
        ranked_orphans.filter("place = (orphans + 1) DIV 2")
        .agg(F.min("delivery_id"))
        .first()[0]
    )


def stream_rewind_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the full block stream, rewind to a cursor on an orphaned fork, resume, and return both phases' events."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    feed = _read_mainnet_feed(dataset)
    indexer = Indexer(create_token_store(dataset, warehouse), NETWORK)

    def snapshot_events(phase: str) -> DataFrame:
        events = _read_live_events(indexer.store).withColumns(
            _cursor_columns(indexer.cursor)
        )
        return events.select(lit(phase).alias("phase"), "*").drop(
            "block_time", "cursor_block"
        )

    first_id, last_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if first_id is None:
        return snapshot_events("resumed")
    rewind_id = (
        first_id if (orphan_id := _find_median_orphan(feed)) is None else orphan_id
    )
    archive = DeliveryArchive(spark, new_scratch_path(spark, "deliveries"))
    for end_id in (rewind_id, (rewind_id + last_id) // 2, last_id):
        archive.extend(archive.unarchived(feed).filter(col("delivery_id") <= end_id))

    index_archive_stream(indexer, archive, chunks_per_batch=1)
    (rewind_commit_seq,) = (
        warehouse.cursor_history()
        .filter(col("position") == rewind_id)
        .select("commit_seq")
        .first()
    )
    recovery.rewind(warehouse, warehouse.cursor(indexer.stream_id, rewind_commit_seq))
    rewound_events = snapshot_events("rewound")
    index_archive_stream(indexer, archive)
    return rewound_events.union(snapshot_events("resumed"))


def stream_indexed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the block stream while updating a balance view for every indexed or retracted transfer."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    indexer = create_watched_indexer(dataset, warehouse)
    balances = BalancesView(warehouse)
    for stream in replay_blocks(_read_mainnet_feed(dataset), REPLAY_BATCHES):
        index_block_stream(indexer, stream, [balances]).awaitTermination()
    return balances.read()


def _get_table_sizes(indexer: Indexer) -> DataFrame:
    """Return one row of statistics per event table for the indexer's network, including empty tables."""
    event_names = explode(lit([event.name for event in indexer.store.events]))
    placeholder_rows = indexer.store.warehouse.spark.range(1, numPartitions=1).select(
        event_names.alias("event_name")
    )
    return (
        placeholder_rows.unionByName(
            indexer.store.signed_stack(), allowMissingColumns=True
        )
        .groupBy(lit(indexer.network).alias("network"), "event_name")
        .agg(
            F.count("sign").alias("events"),
            count_distinct("contract").alias("contracts"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .withColumns(_cursor_columns(indexer.cursor))
    )


def index_each_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all contracts into separate tables per network, and report each table's size."""
    dataset = Dataset(spark, data_dir)
    indexers = index_networks(
        dataset.table("block_feed"),
        new_scratch_path(spark, "networks"),
        dataset.token_events,
    )
    if not indexers:
        return _get_table_sizes(
            create_watched_indexer(dataset, create_warehouse(spark))
        ).limit(0)
    return reduce(DataFrame.union, map(_get_table_sizes, indexers))


def backfill_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the typed token event tables from the flat log export, and return their union by column name."""
    dataset = Dataset(spark, data_dir)
    store = create_token_store(dataset, create_warehouse(spark))
    backfill(store, dataset.table("raw_logs"))
    event_dfs = [
        store.warehouse.stored(table).withColumn("event_name", lit(event.name))
        for event, table in store.tables.items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), event_dfs
    )
    ordered_events = [dataset.token_entry("Transfer"), *store.events]
    param_columns = dict.fromkeys(
        column for event in ordered_events for column in event.columns
    )
    return combined_df.select("event_name", *ENVELOPE, "month", *param_columns, "sign")


def index_any_abi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and backfill a table for each event in the ABI catalog, and return one row per stored parameter."""
    dataset = Dataset(spark, data_dir)
    store = EventStore(create_warehouse(spark), dataset.catalog.events())
    backfill(store, dataset.table("raw_logs"))
    param_names_by_table = {
        table.name: f"array({', '.join(literal(snake_case(param.name)) for param in event.params)})"
        for event, table in store.tables.items()
    }
    param_name_expr = (
        f"({case_by('table_name', param_names_by_table)})[position] AS param_name"
    )
    param_values = store.signed_stack().select(
        "*", posexplode("params").alias("position", "value")
    )
    return param_values.selectExpr(
        *changelog.POSITION_KEY,
        "position",
        "contract",
        "table_name",
        param_name_expr,
        "value",
    )


def index_json_abi(
    spark: SparkSession, data_dir: str, abi_file: Path = LAUNCH_ABI
) -> DataFrame:
    """Index the events in a JSON ABI file, including arbitrarily nested types, and return one row per stored value."""
    store = EventStore(create_warehouse(spark), events_from_file(abi_file))
    backfill(store, Dataset(spark, data_dir).table("airdrop_logs"))
    long_format_dfs = (
        logs.to_long_format(store.warehouse.stored(table), event)
        for event, table in store.tables.items()
    )
    return reduce(DataFrame.union, long_format_dfs).select(
        *changelog.POSITION_KEY, "path", "contract", "event_name", "value"
    )


def restart_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll a crashed writer's tables back to its cursor, catch up from raw logs, and return the live events."""
    dataset = Dataset(spark, data_dir)
    store = create_token_store(dataset, create_warehouse(spark))
    recovery.adopt(store, dataset)
    recovery.restart(store, dataset.table("raw_logs"))
    return changelog.live(
        store.signed_stack().select("event_name", *ENVELOPE, "params", "sign")
    )
