import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from chaintally.jobs.backfill import backfill
from chaintally.jobs.event_store import QUARANTINE, EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.jobs.recovery import rollback
from chaintally.operators.contracts import ContractSet
from chaintally.sources.blocks import read_blocks, stream_blocks
from chaintally.sources.dataset import Dataset
from chaintally.sources.views import run_exact_sql
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.aggregates import EventView
from chaintally.streaming.indexer import index_block_stream, index_batch
from chaintally.streaming.live_views import BalancesView
from chaintally.streaming.replay import CrashingWarehouse
from tests.chain import (
    CATALOG,
    FEBRUARY,
    TOKEN,
    TRANSFER,
    A,
    B,
    delivery,
    make_df,
    log,
    raw_log,
)
from tests.compare import collect_sorted_rows
from tests.indexing import CLAIM, make_indexer, live_values, make_payment_delivery


def test_apply_is_idempotent(spark, warehouse):
    sidenet_delivery = make_payment_delivery(4, 5, 9, network="sidenet")
    blocks_df = make_df(
        spark,
        "block_feed",
        [
            make_payment_delivery(1, 10, 1),
            make_payment_delivery(2, 11, 2),
            make_payment_delivery(3, 11, 3),
            sidenet_delivery,
        ],
    )
    indexer = make_indexer(warehouse)
    for _ in range(2):
        indexer.apply(blocks_df)
        assert (
            live_values(indexer),
            warehouse.commit_seq,
            indexer.cursor.position,
        ) == ([1, 3], 1, 3)


def test_indexer_for_another_network_cannot_retract_events(spark, warehouse):
    blocks_df = make_df(
        spark,
        "block_feed",
        [
            make_payment_delivery(1, 10, 1),
            make_payment_delivery(2, 5, 2, network="sidenet"),
        ],
    )
    indexer = make_indexer(warehouse)
    indexer.apply(blocks_df)
    with pytest.raises(ValueError, match="indexes mainnet"):
        Indexer(indexer.store, "sidenet", stream_id="another").apply(blocks_df)


def test_batch_spanning_many_blocks_writes_sorted_files(splitting, tmp_path):
    indexer = make_indexer(Warehouse(splitting, str(tmp_path)))
    heights = [*range(0, 40_000, 1000), 20_000]
    indexer.apply(
        make_df(
            splitting,
            "block_feed",
            [make_payment_delivery(n, height, n) for n, height in enumerate(heights)],
        )
    )
    assert live_values(indexer) == [*range(20), 40]
    assert (paths := list(tmp_path.rglob("month=*/*.parquet")))
    for path in paths:
        block_numbers = pq.ParquetFile(path).read()["block_number"].to_pylist()
        assert block_numbers == sorted(block_numbers)


def test_delivery_without_logs_retracts_events_and_updates_cursor(spark, warehouse):
    indexer = make_indexer(warehouse)
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [
                make_payment_delivery(1, 10, 1),
                make_payment_delivery(2, 11, 2),
                make_payment_delivery(3, 15, 3),
            ],
        )
    )
    indexer.apply(make_df(spark, "block_feed", [delivery(4, 11, None)]))
    assert (live_values(indexer), indexer.cursor.block_number) == ([1], 11)
    assert indexer.store.signed_stack().filter("sign = -1").count() == 4
    indexer.apply(make_df(spark, "block_feed", [delivery(5, 12, [])]))
    assert (live_values(indexer), indexer.cursor.block_number) == ([1], 12)


def test_rollback_to_earlier_cursor_allows_reindexing_deliveries(spark, warehouse):
    indexer = make_indexer(warehouse)
    feed = [make_payment_delivery(1, 10, 1), make_payment_delivery(2, 11, 2)]
    indexer.apply(make_df(spark, "block_feed", feed[:1]))
    indexer.apply(make_df(spark, "block_feed", feed))
    rollback(
        warehouse,
        list(indexer.store.tables.values()),
        warehouse.cursor(indexer.stream_id, commit_seq=1),
    )
    assert (live_values(indexer), indexer.cursor.position) == ([1], 1)
    indexer.apply(make_df(spark, "block_feed", feed))
    assert live_values(indexer) == [1, 2]


def test_indexing_from_start_block_preserves_backfilled_history(spark, warehouse):
    indexer = make_indexer(warehouse, from_block=11)
    historical_logs = [
        raw_log(event_log, 10, index)
        for index, event_log in enumerate([log(TRANSFER, A, B, 7), log(CLAIM, A, 7)])
    ]
    backfill(indexer.store, make_df(spark, "raw_logs", historical_logs))
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [make_payment_delivery(1, 11, 1), make_payment_delivery(2, 9, 2)],
        )
    )
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [make_payment_delivery(3, 10, 3), make_payment_delivery(4, 12, 4)],
        )
    )
    assert live_values(indexer) == [1, 4, 7]


def test_second_stream_does_not_affect_first_stream_events_or_cursor(spark, warehouse):
    def make_two_contract_delivery(delivery_id, height, value):
        other_contract_logs = [
            log(TRANSFER, A, B, 100 + value, contract=A),
            log(CLAIM, A, 100 + value, contract=A),
        ]
        return delivery(
            delivery_id,
            height,
            [log(TRANSFER, A, B, value), log(CLAIM, A, value), *other_contract_logs],
        )

    feed = [
        make_two_contract_delivery(1, 10, 1),
        make_two_contract_delivery(2, 11, 2),
        make_two_contract_delivery(3, 11, 3),
    ]
    tracked_contracts = ContractSet.of(spark, [TOKEN])
    first_indexer = make_indexer(warehouse, contracts=tracked_contracts)
    second_indexer = make_indexer(
        warehouse, contracts=tracked_contracts.others(), stream_id="b"
    )
    first_indexer.apply(make_df(spark, "block_feed", feed))
    second_indexer.apply(make_df(spark, "block_feed", feed[:1]))
    assert (live_values(first_indexer), first_indexer.cursor.position) == (
        [1, 3, 101],
        3,
    )
    rollback_cursor = second_indexer.cursor
    second_indexer.apply(make_df(spark, "block_feed", feed))
    assert live_values(first_indexer) == [1, 3, 101, 103]
    rollback(
        warehouse,
        list(second_indexer.store.tables.values()),
        rollback_cursor,
        second_indexer.contracts,
    )
    assert (live_values(first_indexer), first_indexer.cursor.position) == (
        [1, 3, 101],
        3,
    )


def test_streaming_files_with_out_of_order_mtimes_matches_single_batch(
    spark, warehouse, tmp_path
):
    heights = [10, 11, 12, 13, 12, 13, 14, 15, 14, 16]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for mtime_offset, first_id in enumerate([6, 0, 8, 2, 4]):
        lines = [
            json.dumps(
                make_payment_delivery(delivery_id, heights[delivery_id], delivery_id)
            )
            for delivery_id in (first_id, first_id + 1)
        ]
        (input_dir / f"{first_id}.json").write_text("\n".join(lines))
        os.utime(input_dir / f"{first_id}.json", (FEBRUARY, FEBRUARY + mtime_offset))
    indexer = make_indexer(warehouse)
    index_block_stream(
        indexer, stream_blocks(spark, str(input_dir), files_per_batch=1)
    ).awaitTermination()
    assert (live_values(indexer), indexer.cursor.position, warehouse.commit_seq) == (
        [0, 1, 4, 5, 8, 9],
        9,
        5,
    )


def test_undecodable_log_is_reported_and_quarantined_once_across_replays(
    spark, warehouse, caplog
):
    truncated_log = log(TRANSFER, A, B, 1) | {"data": "0x00"}
    indexer = make_indexer(warehouse, contracts=ContractSet.of(spark, [TOKEN]))
    for first_id in (1, 3):
        blocks = [
            delivery(first_id, 10, [truncated_log, truncated_log | {"address": A}]),
            make_payment_delivery(first_id + 1, 11, 2),
        ]
        indexer.apply(make_df(spark, "block_feed", blocks))
    assert live_values(indexer) == [2]
    quarantined_df = warehouse.stored(QUARANTINE).select(
        "block_number", "reason", "data"
    )
    assert quarantined_df.collect() == [(10, "short_data", "0x00")]
    assert "Transfer short_data: 1" in caplog.text


def test_overloaded_events_use_separate_tables(warehouse):
    overload = CATALOG.entry("collectible", "Transfer")
    store = EventStore(warehouse, [TRANSFER, overload], "evt")
    assert [table.name for table in store.tables.values()] == [
        "evt_transfer",
        f"evt_transfer_{overload.entry_id}",
    ]


def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(warehouse, *new_deliveries):
        if new_deliveries:
            (input_dir / f"{new_deliveries[0]['delivery_id']}.json").write_text(
                "\n".join(map(json.dumps, new_deliveries))
            )
        indexer = make_indexer(warehouse)
        index_block_stream(
            indexer, stream_blocks(spark, str(input_dir))
        ).awaitTermination()
        return indexer

    crashing_warehouse = CrashingWarehouse(spark, warehouse_dir, good_commits=1)
    run_stream(
        crashing_warehouse,
        make_payment_delivery(1, 10, 1),
        make_payment_delivery(2, 11, 2),
    )
    with pytest.raises(StreamingQueryException):
        run_stream(
            crashing_warehouse,
            make_payment_delivery(3, 11, 3),
            make_payment_delivery(4, 12, 4),
        )
    post_crash_indexer = make_indexer(Warehouse(spark, warehouse_dir))
    assert len(post_crash_indexer.store.warehouse.unused_folders()) == 1
    assert (live_values(post_crash_indexer), post_crash_indexer.cursor.position) == (
        [1, 2],
        2,
    )

    for _ in range(2):
        restarted_indexer = run_stream(Warehouse(spark, warehouse_dir))
        assert (
            live_values(restarted_indexer),
            restarted_indexer.store.warehouse.cursor_history().count(),
        ) == ([1, 3, 4], 2)


def test_view_attached_later_catches_up_and_applies_retractions(spark, warehouse):
    indexer = make_indexer(warehouse)
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [make_payment_delivery(1, 10, 1), make_payment_delivery(2, 11, 20)],
        )
    )
    view = BalancesView(warehouse)
    index_batch(indexer, make_df(spark, "block_feed", []), [view])
    assert collect_sorted_rows(view.read()) == [(TOKEN, A, "-21"), (TOKEN, B, "21")]

    # Simulate the job stopping after this batch is indexed but before the view is updated.
    indexer.apply(make_df(spark, "block_feed", [make_payment_delivery(3, 11, 300)]))
    warehouse.compact(warehouse.tables())
    index_batch(indexer, make_df(spark, "block_feed", []), [view])
    assert collect_sorted_rows(view.read()) == [(TOKEN, A, "-301"), (TOKEN, B, "301")]


def test_custom_view_backfills_from_stored_rows_and_applies_retractions(
    spark, warehouse
):
    indexer = make_indexer(warehouse)
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [
                make_payment_delivery(1, 10, 1),
                make_payment_delivery(2, 11, 20),
                make_payment_delivery(3, 12, 5),
            ],
        )
    )
    view = EventView(
        indexer.store,
        "claims_by_parity",
        "Claim",
        {"parity": col("block_number") % 2},
        ["amount"],
    )
    index_batch(indexer, make_df(spark, "block_feed", []), [view])
    assert collect_sorted_rows(view.read()) == [(0, 2, "6", 3.0), (1, 1, "20", 20.0)]
    view.register()
    for _ in range(2):
        index_batch(indexer, make_df(spark, "block_feed", [delivery(4, 11)]), [view])
    assert run_exact_sql(spark, "SELECT * FROM claims_by_parity").collect() == [
        (0, 1, "1", 1.0)
    ]


def test_json_and_parquet_block_files_return_same_rows(spark, awkward, tmp_path):
    parquet_df = read_blocks(
        spark, Dataset(spark, awkward).path("block_feed"), "parquet"
    )
    parquet_df.write.json(str(tmp_path / "blocks"))
    assert collect_sorted_rows(
        read_blocks(spark, str(tmp_path / "blocks"))
    ) == collect_sorted_rows(parquet_df)
