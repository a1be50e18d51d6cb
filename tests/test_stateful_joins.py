"""Tests for the state store join view, compared with a full recompute. The job restarts for every batch."""

import random

import pytest

from chaintally.sources.views import run_exact_sql
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.stateful_joins import StatefulDelegatedBalances
from tests.chain import MAX_UINT256, ZERO, A, B, C, address, make_df, stored
from tests.compare import collect_sorted_rows
from tests.test_join_views import recompute_view

TABLES = {"Transfer": "evt_transfer", "DelegateChanged": "evt_other"}


@pytest.fixture
def take_in(spark, tmp_path, monkeypatch):
    """Ingest signed events, restart the view, compare it with a recompute, and return the state tables it read."""
    session = spark.newSession()
    all_events = []
    tables_read = set()
    original = Warehouse.stored
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def reopen_view():
        return StatefulDelegatedBalances(
            Warehouse(session, str(tmp_path / "warehouse")), "backing", buckets=2
        )

    def record_read(warehouse, table):
        tables_read.add(table.name)
        return original(warehouse, table)

    def append_to_stream(name, signed_events):
        rows = [
            stored(event_name, *values, block=block, sign=sign)
            for (block, event_name, values), sign in signed_events
            if event_name == name
        ]
        batch_df = make_df(session, TABLES[name], rows)
        batch_df.coalesce(1).write.parquet(str(tmp_path / name), "append")
        return session.readStream.schema(batch_df.schema).parquet(str(tmp_path / name))

    def run_batch(signed_events):
        all_events.extend(signed_events)
        tables_read.clear()
        reopen_view().follow(
            *(append_to_stream(name, signed_events) for name in TABLES)
        )
        assert collect_sorted_rows(
            run_exact_sql(session, "SELECT * FROM backing")
        ) == recompute_view(all_events)
        return tables_read - {"backing"}

    reopen_view().register()
    monkeypatch.setattr(Warehouse, "stored", record_read)
    return run_batch


def test_inserts_and_retractions_on_either_side_match_full_recompute(take_in):
    rng = random.Random(0)
    accounts = [ZERO, *map(address, range(1, 14))]

    def make_signed_events(name, values):
        events = [
            (rng.randrange(9), name, (*rng.choices(accounts, k=2), rng.choice(values)))
            for _ in range(50)
        ]
        rows = [
            (event, sign)
            for event in events
            for sign in rng.choice([[1], [1, -1], [1, 1], [-1], [1, -1, 1]])
        ]
        return rng.sample(rows, len(rows))

    transfers = make_signed_events("Transfer", [0, 5, MAX_UINT256])
    delegations = make_signed_events("DelegateChanged", accounts[:4])
    for batch in (
        transfers[::3] + delegations[::2],
        transfers[1::3] + delegations[1::2],
        transfers[2::3],
    ):
        take_in(batch)


def test_transfers_skip_table_reads_unless_latest_delegation_was_retracted(take_in):
    older = (1, "DelegateChanged", (A, ZERO, B))
    newer = (2, "DelegateChanged", (A, B, C))
    take_in([(older, 1), (newer, 1)])
    assert (
        take_in([((3, "Transfer", (ZERO, A, 10)), 1), ((4, "Transfer", (A, B, 3)), 1)])
        == set()
    )
    take_in([(newer, -1)])
    assert take_in([((5, "Transfer", (A, C, 1)), 1)]) == {"backing_chosen"}
