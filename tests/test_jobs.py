"""Tests for backfill, recovery, the balance table and JSON import/export. Malformed inputs are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from chaintally.abi import TOKEN_EVENTS, Entry
from chaintally.jobs import json_load, recovery
from chaintally.jobs.backfill import backfill
from chaintally.jobs.balance_table import BalanceTable
from chaintally.jobs.event_store import QUARANTINE, EventStore
from chaintally.jobs.indexer import DEFAULT_STREAM
from chaintally.operators import changelog, ledger, logs
from chaintally.plans.audits import sync_lag
from chaintally.sources import json_lines
from chaintally.sources.dataset import Dataset
from chaintally.sources.warehouse import Cursor
from tests.chain import (
    CATALOG,
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    ZERO,
    A,
    B,
    C,
    address,
    digest,
    make_df,
    log,
    params,
    raw_log,
    stored,
    transfers,
    write_dataset,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def store(warehouse):
    return EventStore(warehouse, [TOKEN_EVENTS["Claim"], TRANSFER], "evt")


def export(spark, blocks):
    """Build a raw log export with one valid transfer and one undecodable log per block."""
    contents = [log(TRANSFER, A, B, 1), log(TRANSFER, A, B, 1) | {"data": None}]
    rows = [
        raw_log(content, block, index)
        for block in blocks
        for index, content in enumerate(contents)
    ]
    return make_df(spark, "raw_logs", rows)


def live_blocks(store):
    return sorted(
        row.block_number for row in changelog.live(store.signed_stack()).collect()
    )


def test_backfill_deduplicates_overlapping_and_late_exports(spark, store):
    for blocks, expected_commits in ([2, 4, 4], 1), ([2, 4], 1), ([1, 2, 3], 2):
        backfill(store, export(spark, blocks))
        assert store.warehouse.commit_seq == expected_commits
    assert live_blocks(store) == [1, 2, 3, 4]
    assert (
        store.signed_stack().count() == store.warehouse.stored(QUARANTINE).count() == 4
    )
    assert store.warehouse.cursor(DEFAULT_STREAM) == Cursor(
        DEFAULT_STREAM, 4, digest(4), FEBRUARY + 4
    )


@pytest.fixture
def crashed(spark, store, tmp_path):
    """Return a store with its cursor at block 2, block 3 at the same timestamp and a later, duplicated block 5."""
    block_offsets = [(1, 1), (2, 2), (3, 2), (5, 5), (5, 5)]
    rows = [
        stored("Transfer", A, B, 1, block=block, second=FEBRUARY + offset)
        for block, offset in block_offsets
    ]
    cursors = [(DEFAULT_STREAM, 1, 2, digest(2), FEBRUARY + 2)]
    recovery.adopt(
        store,
        Dataset(spark, write_dataset(tmp_path, evt_transfer=rows, sync_status=cursors)),
    )
    return store


def test_rollback_keeps_events_at_cursor_timestamp_and_is_idempotent(crashed):
    warehouse = crashed.warehouse
    tables = list(crashed.tables.values())
    for initial_cursor in (
        None,
        Cursor("new", 0, None, None),
        Cursor("new", 0, None, 0),
    ):
        recovery.rollback(warehouse, tables, initial_cursor)
    assert live_blocks(crashed) == [1, 2, 3, 5]
    for _ in range(2):
        recovery.rollback(warehouse, tables, warehouse.cursor(DEFAULT_STREAM))
        assert (
            live_blocks(crashed),
            crashed.signed_stack().count(),
            warehouse.commit_seq,
        ) == ([1, 2, 3], 7, 2)


def test_restart_is_append_only_and_idempotent(spark, crashed):
    old_files = set(crashed.signed_stack().inputFiles())
    for _ in range(2):
        recovery.restart(crashed, export(spark, [2, 4, 5]))
        assert (live_blocks(crashed), crashed.warehouse.commit_seq) == (
            [1, 2, 3, 4, 5],
            3,
        )
    assert old_files < set(crashed.signed_stack().inputFiles())
    assert crashed.warehouse.cursor(DEFAULT_STREAM).block_number == 5


@pytest.mark.parametrize(
    "cursors",
    [[], [(DEFAULT_STREAM, 1, 0, None, None)], [(DEFAULT_STREAM, 1, 0, None, 0)]],
)
def test_restarting_new_stream_twice_keeps_events_after_last_log(
    spark, store, tmp_path, cursors
):
    rows = [stored("Transfer", A, B, 1, block=9)]
    recovery.adopt(
        store,
        Dataset(spark, write_dataset(tmp_path, evt_transfer=rows, sync_status=cursors)),
    )
    for _ in range(2):
        recovery.restart(store, export(spark, [2, 4]))
        assert (live_blocks(store), store.warehouse.commit_seq) == ([2, 4, 9], 2)


def test_sync_lag_runs_against_warehouse(spark, store):
    backfill(store, export(spark, [2]))
    export(spark, [2, 4, 5]).write.parquet(
        store.warehouse.folder.path("raw_logs.parquet")
    )
    assert sync_lag(spark, store.warehouse.folder.root).collect() == [
        (DEFAULT_STREAM, 2, 4, 2, 0)
    ]


def test_every_event_is_written_once(spark, store, monkeypatch):
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, **options):
        original_parquet(writer, path, **options)
        written_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    claim_df = make_df(
        spark, "raw_logs", [raw_log(log(TOKEN_EVENTS["Claim"], A, 1), 0, 9)]
    )
    backfill(store, export(spark, range(3000)).dropna().union(claim_df).repartition(16))
    assert [
        store.warehouse.stored(table).count() for table in store.tables.values()
    ] == [1, 3000]
    assert written_row_counts == [3001]


def test_event_params_can_share_names_across_types_and_with_quarantine_columns(
    spark, warehouse
):
    counted = Entry.declare(
        0, "x", "event", "Counted", params("uint8 data, uint8 commitSeq")
    )
    flagged = Entry.declare(
        1, "x", "event", "Flagged", params("string reason, bool data")
    )
    contents = [log(counted, 7, 8), log(flagged, "why", True)]
    contents += [content | {"data": "0x"} for content in contents]
    store = EventStore(warehouse, [counted, flagged])
    backfill(
        store,
        make_df(
            spark,
            "raw_logs",
            [raw_log(content, 1, index) for index, content in enumerate(contents)],
        ),
    )
    values = [
        warehouse.current(table).select(*event.columns).collect()
        for event, table in store.tables.items()
    ]
    assert values == [[("7", "8")], [("why", True)]]
    assert (
        warehouse.stored(QUARANTINE).select("reason", "data").collect()
        == [("short_data", "0x")] * 2
    )


def test_single_account_merge_prunes_other_buckets(spark, warehouse):
    balances = BalanceTable(warehouse)
    balances.merge(
        transfers(
            spark, [(ZERO, account, 5) for account in (A, *map(address, range(1, 60)))]
        ),
        100,
    )
    (bucket,) = (
        warehouse.stored(balances.table)
        .filter(col("account") == A)
        .select("bucket")
        .first()
    )
    other_files = [
        path
        for path in Path(warehouse.folder.root).rglob("*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    for path in other_files:
        path.write_text("unreadable")
    (row,) = balances.upserts(
        ledger.account_legs(transfers(spark, [(ZERO, A, 2)]))
    ).rows.collect()
    assert len(other_files) > 10 and row.balance == "7"


def test_adopt_rejects_non_empty_store(spark, crashed, tmp_path):
    with pytest.raises(ValueError, match="no events yet"):
        recovery.adopt(crashed, Dataset(spark, str(tmp_path)))


def test_merge_inserts_updates_and_deletes_balances_idempotently(spark, warehouse):
    transfer_args = [
        (ZERO, A, MAX_UINT256),
        (ZERO, B, 5),
        (A, B, MAX_UINT256),
        (B, C, 2),
    ]
    rows = [
        raw_log(log(TRANSFER, *args), block) for block, args in enumerate(transfer_args)
    ]
    balances = BalanceTable(warehouse)
    for batch in (rows[:2], rows * 2, rows):
        balances.merge_logs(
            logs.normalize_raw_logs(make_df(spark, "raw_logs", batch)), TRANSFER
        )
    assert collect_sorted_rows(balances.read()) == [
        (TOKEN, B, str(MAX_UINT256 + 3)),
        (TOKEN, C, "2"),
    ]
    assert (warehouse.commit_seq, warehouse.cursor("balances").block_number) == (2, 3)


def test_every_json_line_is_loaded_or_rejected_with_a_reason(spark, warehouse):
    valid = {
        "from": A,
        "to": B,
        "value": MAX_UINT256,
        "contract": TOKEN,
        "blockNumber": 1,
        "transactionHash": digest(1),
    }
    valid |= {"timestamp": FEBRUARY, "logIndex": 0}
    invalid_fields = {
        "bad_value": {"value": MAX_UINT256 + 1},
        "bad_timestamp": {"timestamp": "soon"},
        "bad_to": {"To": None},
    }
    payloads = {
        reason: json.dumps(valid | fields) for reason, fields in invalid_fields.items()
    } | {"not_an_object": "[]"}
    lines = enumerate([json.dumps(valid), *payloads.values()])
    json_load.load_transfers(warehouse, make_df(spark, "json_transfers", lines))
    assert warehouse.current(json_load.LOADED).select("line_id", "value").collect() == [
        (0, str(MAX_UINT256))
    ]
    assert (
        dict(
            warehouse.current(json_load.REJECTED).select("reason", "payload").collect()
        )
        == payloads
    )


def test_json_export_round_trips_arbitrary_event(spark, tmp_path):
    noted = CATALOG.entry("diary", "Noted")
    content = log(
        noted, digest(1), 'two "lines"\nof 🪙', MAX_UINT256, True, [digest(2)]
    )
    events_df = logs.decode_event(
        logs.normalize_raw_logs(make_df(spark, "raw_logs", [raw_log(content, 1)])),
        noted,
    )
    json_lines.write_json_lines(events_df, noted, str(tmp_path / "export"))
    reloaded_df = json_lines.read_json_lines(spark, noted, str(tmp_path / "export"))
    assert collect_sorted_rows(
        reloaded_df.select(*events_df.columns)
    ) == collect_sorted_rows(events_df)
