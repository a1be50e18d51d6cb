"""Tests for rewinding to an earlier cursor, resuming a source from the cursor and validating stream scopes."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.jobs.recovery import rewind, rollback
from chaintally.operators.contracts import ContractSet
from chaintally.sources.blocks import stream_blocks
from chaintally.sources.dataset import Dataset
from chaintally.sources.delivery_archive import DeliveryArchive
from chaintally.sources.warehouse import Cursor, Warehouse
from chaintally.streaming.indexer import index_archive_stream, index_block_stream
from chaintally.streaming.job import with_rewind_guard
from tests.chain import FEBRUARY, TOKEN, TRANSFER, A, B, delivery, make_df, log
from tests.compare import collect_sorted_rows
from tests.indexing import CLAIM, make_indexer, live_values, make_payment_delivery


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def write_deliveries(path, *deliveries):
    path.write_text("\n".join(map(json.dumps, deliveries)))


def reopen_indexer(warehouse, **settings):
    return make_indexer(Warehouse(warehouse.spark, warehouse.folder.root), **settings)


def collect_batches(stream_df, checkpoint_dir):
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    query = writer.start(checkpointLocation=str(checkpoint_dir))
    query.processAllAvailable()
    query.stop()
    return batches


def test_file_stream_reindexes_rolled_back_events(spark, warehouse, inbox):
    def index_delivery(delivery_id):
        write_deliveries(
            inbox / f"{delivery_id}.json",
            make_payment_delivery(delivery_id, 9 + delivery_id, delivery_id),
        )
        indexer = reopen_indexer(warehouse)
        index_block_stream(indexer, stream_blocks(spark, str(inbox))).awaitTermination()
        return indexer

    first_cursor = index_delivery(1).cursor
    store = index_delivery(2).store
    rollback(store.warehouse, list(store.tables.values()), first_cursor)
    assert live_values(index_delivery(3)) == [1, 2, 3]


def test_rewind_crosses_reorg_in_both_directions_and_is_idempotent(spark, warehouse):
    indexer = make_indexer(warehouse)
    indexer.apply(
        make_df(
            spark,
            "block_feed",
            [make_payment_delivery(1, 10, 1), make_payment_delivery(2, 11, 2)],
        )
    )
    pre_reorg_cursor = indexer.cursor
    indexer.apply(
        make_df(spark, "block_feed", [make_payment_delivery(3, 11, 3, fork=1)])
    )
    post_reorg_cursor = indexer.cursor
    for _ in range(2):
        rewind(warehouse, pre_reorg_cursor)
        assert (live_values(indexer), indexer.cursor, warehouse.commit_seq) == (
            [1, 2],
            pre_reorg_cursor,
            3,
        )
    rewind(warehouse, post_reorg_cursor)
    assert (live_values(indexer), indexer.cursor) == ([1, 3], post_reorg_cursor)


def test_rewind_and_rollback_guard_against_data_loss(spark, warehouse):
    indexer = make_indexer(warehouse)
    for number in (1, 2):
        indexer.apply(
            make_df(
                spark, "block_feed", [make_payment_delivery(number, number, number)]
            )
        )
    first_cursor = warehouse.cursor(indexer.stream_id, 1)
    tables = list(indexer.store.tables.values())
    other_stream_cursor = Cursor("other", 1, "0x", FEBRUARY + 1)
    with pytest.raises(ValueError, match="not a saved cursor"):
        rewind(warehouse, other_stream_cursor)
    with pytest.raises(
        ValueError, match="would take events from the stream token_events"
    ):
        rollback(warehouse, tables, other_stream_cursor)
    guarded_handler = with_rewind_guard(warehouse, indexer.stream_id, print)
    rewind(warehouse, first_cursor)
    with pytest.raises(RuntimeError, match="rewound while it ran"):
        guarded_handler(None, 0)
    warehouse.compact(tables)
    with pytest.raises(ValueError, match="compacted since"):
        rewind(warehouse, first_cursor)


def test_archive_stream_resumes_from_cursor_without_reading_earlier_chunks(
    spark, warehouse, inbox
):
    archive = DeliveryArchive(spark, str(inbox))
    write_deliveries(
        inbox / "start_2.json",
        make_payment_delivery(1, 10, 1),
        make_payment_delivery(2, 11, 2),
    )
    archive.extend(
        make_df(
            spark,
            "block_feed",
            [make_payment_delivery(5, 11, 5, fork=1), make_payment_delivery(6, 12, 6)],
        )
    )
    indexer = make_indexer(warehouse)
    index_archive_stream(indexer, archive, chunks_per_batch=1)
    assert (live_values(indexer), warehouse.commit_seq) == ([1, 5, 6], 2)
    rewind(warehouse, warehouse.cursor(indexer.stream_id, 1))

    # Corrupt the first chunk so that rereading it would fail, and write the last chunk before its predecessor.
    (inbox / "start_2.json").write_text("unreadable")
    write_deliveries(inbox / "7_8.json", make_payment_delivery(8, 14, 8))
    with pytest.raises(
        StreamingQueryException, match="before the chunk 7_8.json are missing"
    ):
        index_archive_stream(reopen_indexer(warehouse), archive)
    write_deliveries(inbox / "6_7.json", make_payment_delivery(7, 13, 7))
    indexer = reopen_indexer(warehouse)
    assert indexer.position == 6
    query = index_archive_stream(indexer, archive, poll="1 second")
    deadline = time.monotonic() + 120
    while indexer.position != 8 and query.isActive and time.monotonic() < deadline:
        time.sleep(0.1)
    query.processAllAvailable()
    query.stop()
    assert live_values(indexer) == [1, 5, 6, 7, 8]


def test_archive_streams_json_and_parquet_chunks_after_given_delivery_id(
    spark, awkward, inbox, tmp_path
):
    feed_df = Dataset(spark, awkward).table("block_feed")
    archive = DeliveryArchive(spark, str(inbox))
    ids = sorted(row.delivery_id for row in feed_df.select("delivery_id").collect())
    archive.extend(feed_df.filter(f"delivery_id <= {ids[150]}").repartition(3), "json")
    archive.extend(archive.unarchived(feed_df))
    with pytest.raises(ValueError, match="cannot follow"):
        archive.extend(feed_df)
    batch_predicates = [
        f"delivery_id > {ids[20]} AND delivery_id <= {ids[150]}",
        f"delivery_id > {ids[150]}",
    ]
    batches = collect_batches(
        archive.stream(after=ids[20], chunks_per_batch=1), tmp_path / "offsets"
    )
    assert batches == [
        collect_sorted_rows(feed_df.filter(predicate)) for predicate in batch_predicates
    ]


def test_archive_source_supports_multiple_sessions(spark, inbox):
    assert all(
        DeliveryArchive(session, str(inbox)).stream().isStreaming
        for session in (spark.newSession(), spark)
    )


def test_stream_fails_on_delivery_outside_chunk_id_range(spark, warehouse, inbox):
    (inbox / "start_0").mkdir()
    write_deliveries(inbox / "0_2.json", make_payment_delivery(3, 10, 1))
    with pytest.raises(StreamingQueryException, match="outside the range"):
        index_archive_stream(
            make_indexer(warehouse),
            DeliveryArchive(spark, str(inbox)),
            chunks_per_batch=1,
        )


def test_batch_extending_chain_tip_reads_no_event_files(spark, warehouse, tmp_path):
    indexer = make_indexer(warehouse)
    indexer.apply(make_df(spark, "block_feed", [make_payment_delivery(1, 10, 1)]))
    for path in tmp_path.glob("warehouse/evt_*/**/*.parquet"):
        path.write_text("unreadable")
    indexer.apply(make_df(spark, "block_feed", [make_payment_delivery(2, 11, 2)]))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        indexer.apply(make_df(spark, "block_feed", [make_payment_delivery(3, 11, 3)]))


def test_streams_cannot_overlap_or_change_their_scope(spark, warehouse):
    other_contract_logs = [
        log(TRANSFER, A, B, 2, contract=A),
        log(CLAIM, A, 2, contract=A),
    ]
    blocks_df = make_df(
        spark,
        "block_feed",
        [make_payment_delivery(1, 10, 1), delivery(2, 11, other_contract_logs)],
    )
    first_scope, combined_scope, second_scope = (
        ContractSet.of(spark, addresses) for addresses in ([TOKEN], [TOKEN, A], [A])
    )
    make_indexer(warehouse, contracts=first_scope).apply(blocks_df)

    for overlapping_scope in (None, combined_scope, second_scope.others()):
        with pytest.raises(ValueError, match="second and token_events overlap"):
            make_indexer(
                warehouse, contracts=overlapping_scope, stream_id="second"
            ).apply(blocks_df)
    reconfigured_indexers = {
        "contracts,": reopen_indexer(warehouse, contracts=combined_scope),
        "start height,": make_indexer(warehouse, contracts=first_scope, from_block=5),
        "events and contracts,": Indexer(
            EventStore(warehouse, [TRANSFER], "evt"), "mainnet"
        ),
    }
    for setting, indexer in reconfigured_indexers.items():
        with pytest.raises(ValueError, match=f"cannot change its {setting}"):
            indexer.apply(blocks_df)

    make_indexer(
        warehouse, contracts=ContractSet.of(spark, [TOKEN, "0x" + "D" * 40])
    ).apply(blocks_df)
    second_indexer = make_indexer(warehouse, contracts=second_scope, stream_id="second")
    second_indexer.apply(blocks_df)
    assert live_values(second_indexer) == [1, 2]
