"""Tests for late and retracted events in state store views. The job restarts for every batch."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from chaintally.operators.governance import DELEGATE_KEY
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.live_views import daily_changes
from chaintally.streaming.stateful import LiveChanges
from chaintally.streaming.stateful_history import StatefulActiveBalance, StatefulLatest
from tests.chain import FEBRUARY, MAX_UINT256, ZERO, A, B, C, make_df, stored
from tests.compare import collect_sorted_rows
from tests.test_stateful_views import inject_failure_after


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends signed rows to a stream and returns the stream and a reopened warehouse."""
    session = spark.newSession()
    input_path = str(tmp_path / "inbox")
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def append_batch(table, rows):
        signed_df = make_df(session, table, rows).select(
            *(name for name in rows[0] if name != "event_name")
        )
        signed_df.coalesce(1).write.parquet(input_path, "append")
        return session.readStream.schema(signed_df.schema).parquet(
            input_path
        ), Warehouse(session, str(tmp_path / "warehouse"))

    return append_batch


@pytest.fixture
def tables_read(monkeypatch):
    """Record the names of tables read through `Warehouse.stored`."""
    names, original = [], Warehouse.stored

    def record_read(warehouse, table):
        names.append(table.name)
        return original(warehouse, table)

    monkeypatch.setattr(Warehouse, "stored", record_read)
    return names


def test_votes_read_history_only_while_latest_event_is_retracted(arrive, tables_read):
    def run_batch(*changes):
        rows = [
            stored("DelegateVotesChanged", delegate, 0, votes, block=block, sign=sign)
            for delegate, block, votes, sign in changes
        ]
        stream, warehouse = arrive("evt_other", rows)
        view = StatefulLatest(
            warehouse, "votes", "DelegateVotesChanged", DELEGATE_KEY, buckets=1
        )
        tables_read.clear()
        LiveChanges(warehouse, "changes", stream.schema).feed(view, stream)
        return list(tables_read), dict(
            collect_sorted_rows(view.read().select("delegate", "new_balance"))
        )

    # A has two events at the same position, and C's retraction arrives before its insert.
    assert run_batch((A, 5, 20, 1), (A, 5, 21, 1), (B, 1, 7, 1), (C, 1, 1, -1)) == (
        [],
        {A: "21", B: "7"},
    )
    assert run_batch((A, 5, 21, -1), (A, 2, 10, 1), (B, 1, 7, -1), (C, 1, 1, 1)) == (
        ["votes_history"],
        {A: "20"},
    )
    assert run_batch((A, 5, 20, -1), (A, 1, 3, 1), (B, 1, 7, 1)) == (
        ["votes_history"],
        {A: "10", B: "7"},
    )
    assert run_batch((A, 6, 30, 1), (A, 2, 10, -1), (B, 0, 4, 1), (C, 1, 1, 1)) == (
        [],
        {A: "30", B: "7", C: "1"},
    )


def recompute_view(net_counts) -> list[tuple]:
    """Return the active account count and total closing balance for each February day with activity."""
    live_transfers = [
        transfer for transfer, net_count in net_counts.items() if net_count > 0
    ]
    legs = [
        (day, account, sign * value)
        for day, *parties, value in live_transfers
        for account, sign in zip(parties, (-1, 1))
    ]
    active = {(day, account) for day, account, _ in legs if account != ZERO}
    return [
        (
            day + 1,
            count,
            str(
                sum(
                    delta
                    for leg_day, account, delta in legs
                    if leg_day <= day and (day, account) in active
                )
            ),
        )
        for day, count in sorted(Counter(day for day, _ in active).items())
    ]


def test_active_balances_match_recompute_after_each_batch_without_table_reads(
    arrive, tables_read, monkeypatch
):
    rng, net_counts = random.Random(0), Counter()
    transfers = [
        (
            rng.randrange(6),
            *rng.choices([ZERO, A, B, C], k=2),
            rng.choice([0, 5, MAX_UINT256]),
        )
        for _ in range(25)
    ]

    def run_batch(signed_transfers):
        rows = []
        for (day, *transfer_args), sign in signed_transfers:
            net_counts[day, *transfer_args] += sign
            rows.append(
                stored(
                    "Transfer",
                    *transfer_args,
                    block=day,
                    second=FEBRUARY + day * 86400,
                    sign=sign,
                )
            )
        stream, warehouse = arrive("evt_transfer", rows)
        view = StatefulActiveBalance(warehouse)
        tables_read.clear()
        LiveChanges(warehouse, "days", stream.schema, daily_changes).feed(view, stream)
        assert tables_read == []
        return collect_sorted_rows(
            view.read().selectExpr("day(day)", "active_accounts", "balance_sum")
        )

    def make_random_batch():
        return [
            (transfer, rng.choice([1, 1, -1]))
            for transfer in rng.choices(transfers, k=30)
        ]

    assert run_batch(make_random_batch()) == recompute_view(net_counts) != []
    with (
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="stopped"),
    ):
        inject_failure_after(patch, Warehouse, "commit")
        run_batch(make_random_batch())
    assert run_batch(make_random_batch()) == recompute_view(net_counts)
    assert run_batch([(transfer, -1) for transfer in net_counts.elements()]) == []
