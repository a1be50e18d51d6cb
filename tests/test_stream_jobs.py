"""Tests for streaming jobs. Each micro-batch is applied to a new job instance and then replayed."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from chaintally.abi import TOKEN_EVENTS
from chaintally.operators.logs import normalize_raw_logs
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.aggregates import HourlyEventCounts, MaterializedView
from chaintally.streaming.alerts import ApprovalAlerts, union_approvals_and_senders
from chaintally.streaming.confirmed import ConfirmedEvents
from chaintally.streaming.live_views import ActiveBalanceView, BalancesView, VotesView
from tests.chain import (
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    ZERO,
    A,
    B,
    C,
    delivery,
    digest,
    make_df,
    log,
    raw_log,
    stored,
)
from tests.compare import collect_sorted_rows


def states(warehouse, job_factory, batches, *columns):
    """Apply each batch twice and return a snapshot of the job's output after each replay."""
    snapshots = []
    for batch_id, batch_df in enumerate(batches):
        for _ in range(2):
            job = job_factory(Warehouse(warehouse.spark, warehouse.folder.root))
            job.apply(batch_df, batch_id)
        snapshots.append(collect_sorted_rows(job.read().select(*columns)))
    return snapshots


def mint(account, value, sign=1, day=0):
    return stored(
        "Transfer",
        ZERO,
        account,
        value,
        block=day * 2**21,
        second=FEBRUARY + day * 86400,
        sign=sign,
    )


def test_balances_reflect_net_signs_in_any_arrival_order(spark, warehouse):
    batches = [
        [mint(A, 5), mint(A, 5), mint(B, 7, -1)],
        [mint(A, 5, -1), mint(B, 7)],
        [mint(A, 5, -1), mint(B, 7)],
    ]
    batch_dfs = [make_df(spark, "evt_transfer", batch) for batch in batches]
    assert states(warehouse, BalancesView, batch_dfs, "account", "balance") == [
        [(A, "5")],
        [(A, "5")],
        [(B, "7")],
    ]


def test_late_or_retracted_transfer_updates_later_daily_averages(spark, warehouse):
    batches = [
        [mint(A, 1, day=1), mint(B, 3, day=1)],
        [mint(A, 10)],
        [mint(A, 10, -1), mint(B, 3, -1, day=1)],
    ]
    batch_dfs = [make_df(spark, "evt_transfer", batch) for batch in batches]
    first_day = date(2024, 2, 1)
    second_day = date(2024, 2, 2)
    assert states(
        warehouse,
        ActiveBalanceView,
        batch_dfs,
        "day",
        "active_accounts",
        "avg_active_wallet_balance",
    ) == [
        [(second_day, 2, 2.0)],
        [(first_day, 1, 10.0), (second_day, 2, 7.0)],
        [(second_day, 1, 1.0)],
    ]


def test_retracted_votes_revert_to_previous_event_or_are_deleted(spark, warehouse):
    def make_votes_df(block, sign):
        return make_df(
            spark,
            "evt_other",
            [stored("DelegateVotesChanged", A, 0, block * 10, block=block, sign=sign)],
        )

    batches = [
        make_votes_df(2, 1),
        make_votes_df(1, 1),
        make_votes_df(2, -1),
        make_votes_df(1, -1),
        make_votes_df(1, 1),
    ]
    assert states(warehouse, VotesView, batches, "votes") == [
        [("20",)],
        [("20",)],
        [("10",)],
        [],
        [("10",)],
    ]


def test_materialized_view_supports_arbitrary_keys_and_measures(spark, warehouse):
    batches = [
        [("ab", 4, str(MAX_UINT256), 1), ("ac", -2, "1", 1), ("z", 1, "1", 1)],
        [("z", 1, "1", -1)],
    ]
    batch_dfs = [
        make_df(spark, "name string, n int, wide string, sign tinyint", batch)
        for batch in batches
    ]

    def open_view(reopened_warehouse):
        keys = {"initial": expr("left(name, 1)")}
        return MaterializedView(
            reopened_warehouse, "by_initial", batch_dfs[0].schema, keys, ["n", "wide"]
        )

    row_a = ("a", 2, "2", str(MAX_UINT256 + 1), 1.0)
    row_z = ("z", 1, "1", "1", 1.0)
    snapshots = states(
        warehouse,
        open_view,
        batch_dfs,
        "initial",
        "signed_count",
        "n_sum",
        "wide_sum",
        "avg_n",
    )
    assert snapshots == [[row_a, row_z], [row_a]]


def test_hourly_counts_include_late_logs_and_skip_duplicates(spark, warehouse):
    batches = [
        [raw_log(log(TRANSFER, A, B, 1), block) for block in blocks]
        for blocks in ([9, 9], [], [9, 3])
    ]
    batch_dfs = [
        normalize_raw_logs(make_df(spark, "raw_logs", batch)) for batch in batches
    ]
    snapshots = states(
        warehouse,
        lambda reopened_warehouse: HourlyEventCounts(reopened_warehouse, [TRANSFER]),
        batch_dfs,
        "*",
    )
    assert snapshots == [
        [(TOKEN, "Transfer", datetime(2024, 2, 1), event_count, 9)]
        for event_count in (1, 1, 2)
    ]


def test_pending_deliveries_survive_restarts_and_confirmed_events_are_final(
    spark, warehouse
):
    heights = [{1: 10, 2: 11}, {3: 11, 4: 12}, {5: 13}, {6: 2}]
    batches = [
        [
            delivery(seq, height, [log(TRANSFER, A, B, seq)])
            for seq, height in batch.items()
        ]
        for batch in heights
    ]
    batch_dfs = [make_df(spark, "block_feed", batch) for batch in batches]
    snapshots = states(
        warehouse,
        lambda reopened_warehouse: ConfirmedEvents(
            reopened_warehouse, TRANSFER, None, 3
        ),
        batch_dfs,
        "value",
        "released_by",
    )
    assert snapshots == [[], [], [("1", 5)], [("1", 5)]]


def test_each_approval_alerts_once_whichever_join_side_arrives_first(spark, warehouse):
    approval = TOKEN_EVENTS["Approval"]

    def make_batch(spenders: dict, senders: dict):
        logs = [
            raw_log(log(approval, A, spender, MAX_UINT256), block)
            for block, spender in spenders.items()
        ]
        transactions = [
            {
                "block_number": block,
                "transaction_hash": digest(0),
                "from_address": sender,
            }
            for block, sender in senders.items()
        ]
        input_dfs = normalize_raw_logs(make_df(spark, "raw_logs", logs)), make_df(
            spark, "raw_transactions", transactions
        )
        return union_approvals_and_senders(*input_dfs, approval)

    labels_df = make_df(spark, "account string, label string", [(C, "exchange")])
    batches = [
        make_batch({1: B, 3: C}, {2: B, 3: A}),
        make_batch({2: B}, {1: A}),
        make_batch({1: B}, {1: A, 2: B}),
    ]
    snapshots = states(
        warehouse,
        lambda reopened_warehouse: ApprovalAlerts(reopened_warehouse, labels_df),
        batches,
        "block_number",
        "relayed",
    )
    assert snapshots == [[], [(1, False), (2, True)], [(1, False), (2, True)]]


def test_confirmed_events_reject_out_of_order_delivery(spark, warehouse):
    job = ConfirmedEvents(warehouse, TRANSFER, None, 3)
    job.apply(make_df(spark, "block_feed", [delivery(5, 10)]), 0)
    with pytest.raises(ValueError, match="delivery 4 arrived after 5"):
        job.apply(make_df(spark, "block_feed", [delivery(4, 9)]), 1)
