"""Tests for views backed by Spark state stores. Each batch runs in a new job to exercise restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from chaintally.sources.files import Folder
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.stateful import LiveChanges, StatefulBalances, StatefulView
from tests.chain import MAX_UINT256, ZERO, A, B, C, make_df, stored
from tests.compare import collect_sorted_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends (account, value, sign) mints and returns the stream and a reopened warehouse."""
    session = spark.newSession()
    input_path = str(tmp_path / "inbox")
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def append_batch(*mints):
        rows = [
            stored("Transfer", ZERO, account, value, block=1, sign=sign)
            for account, value, sign in mints
        ]
        signed_df = make_df(session, "evt_transfer", rows)
        signed_df.write.parquet(input_path, "append")
        return session.readStream.schema(signed_df.schema).parquet(
            input_path
        ), Warehouse(session, str(tmp_path / "warehouse"))

    return append_batch


def inject_failure_after(monkeypatch, target, method_name, when=lambda *_: True):
    """Patch a method to raise after it runs, simulating a crash before Spark checkpoints the batch."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        if when(*args):
            raise InterruptedError("stopped")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_totals_survive_restarts_replays_and_retractions_without_table_reads(
    arrive, monkeypatch
):
    def run_batch(*mints):
        stream, warehouse = arrive(*mints)
        view = StatefulView(
            warehouse,
            "received",
            stream.schema,
            {"account": col("to_address")},
            ["value"],
        )
        original_files = {
            path: path.read_bytes()
            for path in Path(warehouse.folder.path("received")).rglob("*.parquet")
        }
        for path in original_files:
            path.write_text("unreadable")
        try:
            view.start(stream).awaitTermination()
        finally:
            for path, content in original_files.items():
                path.write_bytes(content)
        return view

    assert collect_sorted_rows(
        run_batch((A, MAX_UINT256, 1), (A, MAX_UINT256, 1), (B, 7, 1), (C, 1, 1))
        .read()
        .drop("avg_value")
    ) == [
        (A, 2, str(2 * MAX_UINT256)),
        (B, 1, "7"),
        (C, 1, "1"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, Warehouse, "commit")
        run_batch((A, MAX_UINT256, -1), (B, 7, -1))
    view = run_batch((A, MAX_UINT256, -1), (A, 3, 1), (A, 4, 1))
    assert collect_sorted_rows(view.read()) == [(A, 2, "7", 3.5), (C, 1, "1", 1.0)]
    assert view.warehouse.stored(view.table).count() == 3 + 2 + 1


def test_balances_count_events_once_despite_reordering_and_replay(arrive, monkeypatch):
    def run_batch(*mints):
        stream, warehouse = arrive(*mints)
        changes = LiveChanges(warehouse, "transfers", stream.schema)
        balances = StatefulBalances(warehouse)
        changes.start(stream).awaitTermination()
        balances.start(changes.stream()).awaitTermination()
        return collect_sorted_rows(balances.read().drop("contract"))

    assert run_batch((A, 5, 1), (A, 5, 1), (B, 7, -1)) == [(A, "5")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(
            patch,
            Folder,
            "move",
            when=lambda _, name, new_name: new_name.startswith("_changes"),
        )
        run_batch((A, 5, -1), (B, 7, 1), (C, 2, 1))
    assert run_batch((C, 2, 1)) == [(A, "5"), (C, "2")]
    assert run_batch((A, 5, -1), (B, 7, 1), (C, 2, -1)) == [(B, "7"), (C, "2")]
