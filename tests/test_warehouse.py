from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from chaintally.operators import ranges
from chaintally.sources.tables import KeyedTable, Table, TotalsTable, event_table
from chaintally.sources.views import register_warehouse
from chaintally.sources.warehouse import Cursor, Warehouse, TableWrite
from chaintally.streaming.replay import CrashingWarehouse
from tests.chain import FEBRUARY, TRANSFER, A, B, make_df, stored
from tests.compare import collect_sorted_rows, count_scanned_rows

EVENTS = event_table(TRANSFER, "evt")
OTHERS = event_table(TRANSFER, "other")


def events(spark, blocks, sign=1):
    rows = [
        stored("Transfer", A, B, 1, block=block, second=FEBRUARY - 5 + block, sign=sign)
        for block in blocks
    ]
    return make_df(spark, "evt_transfer", rows)


def reopen(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.root)


def live_blocks(warehouse, table=EVENTS):
    return sorted(
        row.block_number for row in reopen(warehouse).current(table).collect()
    )


@pytest.fixture(autouse=True)
def tables(warehouse):
    warehouse.create(EVENTS, OTHERS)


def test_new_table_is_empty_typed_and_visible_after_reopen(warehouse):
    assert dict(warehouse.stored(EVENTS).dtypes) == EVENTS.stored_columns
    assert warehouse.current(EVENTS).isEmpty()
    assert warehouse.cursor_history().isEmpty()
    assert [table.to_json() for table in reopen(warehouse).tables()] == [
        EVENTS.to_json(),
        OTHERS.to_json(),
    ]


def test_rejects_table_redefinition_and_path_like_names(warehouse):
    warehouse.create(EVENTS)
    with pytest.raises(ValueError, match="different definition"):
        warehouse.create(Table(EVENTS.name, {"other": "int"}))
    with pytest.raises(ValueError, match="table name"):
        Table("../escape", {"other": "int"})


def test_files_are_compressed_partitioned_by_month_and_ordered_by_block(
    spark, warehouse
):
    warehouse.commit([TableWrite(EVENTS, events(spark, [9, 2, 7, 4, 5]))])
    files = {
        path.parent.name: pq.ParquetFile(path)
        for path in Path(warehouse.folder.root).rglob("*.parquet")
    }
    blocks = {
        month: file.read()["block_number"].to_pylist() for month, file in files.items()
    }
    assert blocks == {"month=202401": [2, 4], "month=202402": [5, 7, 9]}
    assert files["month=202401"].metadata.row_group(0).column(0).compression == "ZSTD"


def test_failed_write_leaves_batch_and_cursor_uncommitted(spark, warehouse):
    warehouse.commit([TableWrite(EVENTS, events(spark, [1]))], Cursor("s", 1))
    failing_df = events(spark, [2]).withColumn("value", raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            [TableWrite(EVENTS, events(spark, [2])), TableWrite(OTHERS, failing_df)],
            Cursor("s", 2),
        )
    assert (live_blocks(warehouse), reopen(warehouse).cursor("s")) == (
        [1],
        Cursor("s", 1),
    )
    assert len(list(Path(warehouse.folder.root).rglob("*.parquet"))) == 1

    warehouse.commit([TableWrite(EVENTS, events(spark, [2]))], Cursor("s", 2))
    assert warehouse.stored(EVENTS).count() == 2
    assert collect_sorted_rows(
        warehouse.cursor_history().select("commit_seq", "block_number")
    ) == [(1, 1), (2, 2)]


def test_partial_writes_from_crash_stay_invisible_after_later_commits(spark, warehouse):
    with pytest.raises(InterruptedError):
        writes = [TableWrite(table, events(spark, [1])) for table in (EVENTS, OTHERS)]
        CrashingWarehouse(spark, warehouse.folder.root, good_commits=0).commit(writes)
    for block in (2, 3):
        reopen(warehouse).commit([TableWrite(EVENTS, events(spark, [block]))])
    assert (
        live_blocks(warehouse),
        reopen(warehouse).appended(EVENTS, after=0).count(),
    ) == ([2, 3], 2)
    assert reopen(warehouse).unused_folders() == [
        warehouse.folder.path("evt_transfer/commit_seq=1")
    ]


def test_stale_writer_cannot_overwrite_newer_commit(spark, warehouse):
    stale_writer = reopen(warehouse)
    warehouse.commit([TableWrite(EVENTS, events(spark, [1]))])
    with pytest.raises(FileExistsError):
        stale_writer.commit([TableWrite(EVENTS, events(spark, [2]))])
    assert live_blocks(warehouse) == [1]
    stale_writer.refresh()
    stale_writer.commit([TableWrite(EVENTS, events(spark, [3]))])
    assert live_blocks(warehouse) == [1, 3]


def test_compaction_preserves_live_rows_and_earlier_snapshots(spark, warehouse):
    warehouse.commit([TableWrite(EVENTS, events(spark, [1, 2, 2, 8]))])
    warehouse.commit([TableWrite(EVENTS, events(spark, [8, 9], sign=-1))])
    snapshot_df = warehouse.stored(EVENTS)
    for _ in range(2):
        warehouse.compact([EVENTS, OTHERS])
        assert collect_sorted_rows(
            warehouse.stored(EVENTS).select("block_number", "sign")
        ) == [(1, 1), (2, 1), (2, 1), (9, -1)]
    assert (live_blocks(warehouse), snapshot_df.count()) == ([1, 2], 6)
    assert warehouse.appended(EVENTS, after=1).count() == 2


def test_interrupted_compaction_leaves_tables_unchanged(spark, warehouse, monkeypatch):
    warehouse.commit(
        [TableWrite(EVENTS, events(spark, [1, 2]).union(events(spark, [2], sign=-1)))]
    )

    def fail_write(*_):
        raise OSError("stopped")

    monkeypatch.setattr(warehouse.folder, "create_json", fail_write)
    with pytest.raises(OSError, match="stopped"):
        warehouse.compact([EVENTS])
    assert (live_blocks(warehouse), reopen(warehouse).stored(EVENTS).count()) == (
        [1],
        3,
    )


def test_block_range_read_skips_unrelated_files(spark, warehouse):
    for start_block in (10, 20, 2**30):
        warehouse.commit(
            [TableWrite(EVENTS, events(spark, [start_block, start_block + 1]))]
        )
    block_ranges = ranges.compute_covering_ranges(events(spark, [11, 2**30]))
    df = reopen(warehouse).stored(EVENTS, block_ranges)
    assert block_ranges == [(11, 11), (2**30, 2**30)]
    assert (count_scanned_rows(df), df.count()) == (4, 2)


def test_key_lookup_across_all_buckets_skips_unrelated_pages(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", 100)
    warehouse = Warehouse(session, str(tmp_path))
    table = KeyedTable(
        "keyed", {"id": "bigint", "n": "int"}, ("id",), bucket_keys=("id",), buckets=4
    )
    warehouse.create(table)
    warehouse.commit(
        [TableWrite(table, session.range(100_000).withColumn("n", lit(1)))]
    )
    pruned_df = warehouse.stored_near(table, session.range(50))
    assert (
        set(range(50)) <= {row.id for row in pruned_df.collect()}
        and count_scanned_rows(pruned_df) < 10_000
    )


def test_covering_ranges_split_at_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    df = make_df(
        spark,
        "block_number long",
        [(million << 20,) for million in (0, 1, 2, 50, 51, 53, 900)],
    )
    assert ranges.compute_covering_ranges(df) == [
        (0, 2 << 20),
        (50 << 20, 53 << 20),
        (900 << 20, 900 << 20),
    ]


def test_status_file_size_does_not_grow_with_commit_history(spark, warehouse):
    for commit_seq in range(1, 61):
        writes = (
            [TableWrite(EVENTS, events(spark, [commit_seq]))]
            if commit_seq in (7, 50, 52)
            else []
        )
        warehouse.commit(writes, Cursor("s", commit_seq))
    sizes = [
        path.stat().st_size
        for path in sorted(Path(warehouse.folder.path("sync_status")).glob("*.json"))
    ]
    assert (
        live_blocks(warehouse),
        reopen(warehouse).commit_seq,
        len(set(sizes[9:])),
    ) == ([7, 50, 52], 60, 1)
    assert warehouse.cursor("s", commit_seq=23) == Cursor("s", 23)


def test_upserts_and_totals_survive_compaction(spark, warehouse):
    upsert_table = KeyedTable("keyed", {"key": "string", "n": "bigint"}, ("key",))
    totals_table = TotalsTable(
        "totals",
        {"key": "string", "n": "bigint", "top": "bigint"},
        ("key",),
        maxima=("top",),
    )
    warehouse.create(upsert_table, totals_table)
    for batch in (
        [("a", 5), ("b", 2), ("c", 1)],
        [("a", 1), ("b", -2), ("c", -4)],
        [("c", 9)],
    ):
        batch_df = make_df(spark, "key string, n bigint", batch).selectExpr(
            "*", "n AS top", "n < 0 AS deleted"
        )
        warehouse.commit(
            [TableWrite(upsert_table, batch_df), TableWrite(totals_table, batch_df)]
        )
        warehouse.compact([upsert_table, totals_table])
    assert warehouse.stored(totals_table).count() == 2
    assert collect_sorted_rows(warehouse.current(upsert_table)) == [("a", 1), ("c", 9)]
    assert collect_sorted_rows(warehouse.current(totals_table)) == [
        ("a", 6, 5),
        ("c", 6, 9),
    ]
    assert collect_sorted_rows(warehouse.stored(upsert_table).select("key")) == [
        ("a",),
        ("c",),
    ]


def test_sql_views_expose_live_and_signed_rows(spark, warehouse):
    warehouse.commit(
        [TableWrite(EVENTS, events(spark, [1, 2]).union(events(spark, [2], sign=-1)))],
        Cursor("s", 2),
    )
    register_warehouse(warehouse)
    assert [
        spark.table(view).count()
        for view in ("evt_transfer", "evt_transfer_signed", "sync_status")
    ] == [1, 3, 1]
