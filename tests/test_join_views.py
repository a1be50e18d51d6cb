"""Compare the incremental join view over transfers and delegations with a full recompute."""

import random
from collections import Counter

from chaintally.abi import TOKEN_EVENTS
from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.jobs.recovery import rewind
from chaintally.sources.views import run_exact_sql
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.indexer import index_batch, update_views
from chaintally.streaming.join_views import DelegatedBalancesView
from tests.chain import (
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    ZERO,
    A,
    B,
    C,
    address,
    delivery,
    make_df,
    log,
    stored,
)
from tests.compare import collect_sorted_rows

DELEGATION = TOKEN_EVENTS["DelegateChanged"]


def recompute_view(changelog_rows):
    """Recompute the view from the full changelog, given as ((block, name, values), sign) pairs."""
    net_counts = Counter()
    balances = Counter()
    delegations = {}
    for event, sign in changelog_rows:
        net_counts[event] += sign
    for _, name, (first, second, third) in sorted(+net_counts):
        if name == "Transfer":
            balances[first] -= third
            balances[second] += third
        elif first != ZERO:
            delegations[first] = third
    delegators = {
        delegate: [a for a in delegations if delegations[a] == delegate]
        for delegate in {*delegations.values()} - {ZERO}
    }
    return sorted(
        (TOKEN, delegate, len(accounts), str(sum(balances[a] for a in accounts)))
        for delegate, accounts in delegators.items()
    )


def test_view_matches_full_recompute_after_each_batch_from_either_table(
    spark, warehouse
):
    rng = random.Random(0)
    accounts = [ZERO, *map(address, range(1, 9))]

    def generate_changelog(name, sample_last_value):
        events = [
            (rng.randrange(9), name, (*rng.choices(accounts, k=2), sample_last_value()))
            for _ in range(30)
        ]
        rows = [
            (event, sign)
            for event in events
            for sign in rng.choice([[1], [1, -1], [1, 1], [-1], [1, -1, 1]])
        ]
        return rng.sample(rows, len(rows))

    def make_events_df(table, rows):
        return make_df(
            spark,
            table,
            [
                stored(name, *values, block=block, sign=sign)
                for (block, name, values), sign in rows
            ],
        )

    transfers = generate_changelog("Transfer", lambda: rng.choice([0, 5, MAX_UINT256]))
    delegations = generate_changelog(
        "DelegateChanged", lambda: rng.choice(accounts[:4])
    )
    DelegatedBalancesView(warehouse, buckets=2).register()
    batches = [
        ([], delegations[::3]),
        (transfers[::2], []),
        (transfers[1::2], delegations[1::3]),
        ([], delegations[2::3]),
    ]
    applied_rows = []
    for batch_id, (transfer_rows, delegation_rows) in enumerate(batches):
        batch_df = make_events_df("evt_transfer", transfer_rows).unionByName(
            make_events_df("evt_other", delegation_rows), allowMissingColumns=True
        )
        for _ in range(2):
            DelegatedBalancesView(
                Warehouse(spark, warehouse.folder.root), buckets=2
            ).apply(batch_df, batch_id)
        applied_rows += transfer_rows + delegation_rows
        assert collect_sorted_rows(
            run_exact_sql(spark, "SELECT * FROM delegated_balances")
        ) == recompute_view(applied_rows)


def test_view_tracks_indexer_through_reorg_of_both_tables_and_rewind(spark, warehouse):
    indexer = Indexer(EventStore(warehouse, [TRANSFER, DELEGATION], "evt"), "mainnet")
    view = DelegatedBalancesView(warehouse, buckets=2)
    first_block = delivery(
        1, 10, [log(TRANSFER, ZERO, A, 10), log(DELEGATION, A, ZERO, B)]
    )
    orphaned_block = delivery(
        2,
        11,
        [log(TRANSFER, A, C, 4), log(DELEGATION, A, B, C), log(DELEGATION, B, ZERO, C)],
    )
    index_batch(
        indexer, make_df(spark, "block_feed", [first_block, orphaned_block]), [view]
    )
    pre_reorg_cursor = indexer.cursor
    assert collect_sorted_rows(view.read()) == [(TOKEN, C, 2, "6")]
    index_batch(
        indexer,
        make_df(
            spark, "block_feed", [delivery(3, 11, [log(TRANSFER, A, C, 1)], fork=1)]
        ),
        [view],
    )
    assert collect_sorted_rows(view.read()) == [(TOKEN, B, 1, "9")]
    rewind(warehouse, pre_reorg_cursor)
    update_views(indexer.store, [view])
    assert collect_sorted_rows(view.read()) == [(TOKEN, C, 2, "6")]
