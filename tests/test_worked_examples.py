"""Test plans against hand-computed expected results on a small synthetic blockchain dataset."""

from datetime import date

import pytest

from chaintally.abi import TOKEN_EVENTS
from chaintally.plans import all_plans
from tests import chain
from tests.chain import (
    CATALOG,
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    ZERO,
    A,
    B,
    C,
    address,
    digest,
    log,
    raw_log,
    stored,
)
from tests.compare import collect_sorted_rows

DAY, OTHER = 86400, address(0xE)
UNKNOWN = digest(0xFEED)
# The first of February 2024 is a Thursday.
MONDAY = date(2024, 1, 29)
NEXT_MONDAY = date(2024, 2, 5)


def event(name, *values, contract=TOKEN):
    return log(TOKEN_EVENTS[name], *values, contract=contract)


def sent(block, sender, to, function, *args):
    abi_entry = CATALOG.entry("token", function)
    return (
        digest(0),
        block,
        0,
        sender,
        to,
        abi_entry.sig_hash,
        abi_entry.sig_hash + chain.abi_encode(abi_entry.param_types, args),
    )


def make_call_result(call_id, block, function, args, *results):
    result_types = CATALOG.entry("token", function).result_types
    return (
        call_id,
        "0x" + "D" * 40,
        block,
        function,
        args,
        "0x" + chain.abi_encode(result_types, results) if results else None,
    )


def exported_logs():
    logs_by_block = {
        1: [event("Transfer", ZERO, A, 10, contract="0x" + "D" * 40)],
        2: [event("Transfer", A, B, 4), event("Transfer", A, B, 1, contract=OTHER)],
        20: [
            event("Transfer", B, C, MAX_UINT256),
            event("Transfer", B, C, 1) | {"data": "0x"},
        ],
        21: [event("Approval", A, B, MAX_UINT256)],
        22: [
            event("DelegateChanged", B, ZERO, C),
            event("DelegateVotesChanged", C, 0, 4),
        ],
        23: [event("Approval", B, C, 0)],
        24: [
            event("Claim", A, 0),
            event("MerkleRootChanged", digest(7)),
            event("OwnershipTransferred", A, ZERO),
        ],
        25: [
            {"address": contract, "topics": [UNKNOWN], "data": None}
            for contract in (TOKEN, OTHER)
        ],
        26: [{"address": TOKEN, "topics": None, "data": "0x"}],
        27: [event("Approval", C, A, 1)],
    }
    rows = [
        raw_log(log_entry, block, index)
        for block, block_logs in logs_by_block.items()
        for index, log_entry in enumerate(block_logs)
    ]
    return rows + rows[:1]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    signature = 27, digest(1), digest(2)
    end_of_week_ts = FEBRUARY + 4 * DAY - 1
    cancelled_transfer_rows = [
        stored("Transfer", A, C, 99, block=3, sign=sign) for sign in (1, -1)
    ]
    claims = [
        event("Claim", A, 2),
        event("Claim", B, 3, contract=OTHER),
        event("Claim", C, 4),
    ]
    return chain.write_dataset(
        tmp_path_factory.mktemp("worked"),
        watched_contracts=[
            (raw_address, None)
            for raw_address in (TOKEN, "0x" + "D" * 40, OTHER[2:], None)
        ],
        raw_logs=exported_logs(),
        raw_transactions=[
            *[sent(2, A, TOKEN, "transfer", B, 4)] * 2,
            sent(21, C, TOKEN, "permit", A, B, MAX_UINT256, 0, *signature),
            sent(22, A, TOKEN, "delegateBySig", C, 3, 0, *signature),
            sent(23, A, TOKEN, "permit", B, C, 0, 0, *signature),
            sent(27, A, TOKEN, "permit", C, A, 1, 0, *signature),
        ],
        block_feed=[
            chain.delivery(1, 10, [event("Transfer", A, B, 1)]),
            chain.delivery(2, 10, claims, fork=1),
            chain.delivery(3, 9, None, network="sidenet"),
        ],
        evt_transfer=[
            *[stored("Transfer", ZERO, A, 10, block=1)] * 2,
            stored("Transfer", A, B, 4, block=2),
            *cancelled_transfer_rows,
            stored("Transfer", A, ZERO, 6, block=4, second=end_of_week_ts),
            stored("Transfer", C, B, 1, block=5, second=end_of_week_ts + 1),
        ],
        evt_other=[
            stored("DelegateChanged", A, ZERO, A, block=0),
            *(
                stored("DelegateChanged", A, A, delegate, block=0, index=1)
                for delegate in (C, B)
            ),
            *(
                stored("DelegateChanged", account, ZERO, B, block=0, index=2)
                for account in (B, C)
            ),
            stored("DelegateChanged", B, B, None, block=0, index=3),
            stored("DelegateVotesChanged", B, 0, 9, block=0, index=4),
            stored("DelegateVotesChanged", B, 8, 10, block=0, index=5),
            stored("DelegateVotesChanged", A, 1, 10, block=0, index=6),
            stored("Claim", A, 0, block=0, index=7),
            *(
                stored("Claim", B, MAX_UINT256, block=0, index=index)
                for index in (8, 9)
            ),
            stored("OwnershipTransferred", ZERO, A, block=0, index=10),
            stored("OwnershipTransferred", A, ZERO, block=0, index=11),
            stored("MerkleRootChanged", digest(5), block=0, index=12, contract=OTHER),
        ],
        state_probes=[
            (1, TOKEN, "0x" + "A" * 40, 0),
            (2, TOKEN, B, -1),
            (3, TOKEN, None, 0),
            (4, TOKEN, C, 9),
        ],
        account_labels=[
            (A, label, chain.utc_datetime(5)) for label in ("trader", "bot")
        ]
        + [(A, None, chain.utc_datetime(9))],
        contract_calls=[
            make_call_result(1, 2, "balanceOf", [A], 6),
            make_call_result(2, 4, "totalSupply", None, 10),
            make_call_result(3, 1, "totalSupply", [], 10),
            make_call_result(4, 1, "name", [], "Old"),
            make_call_result(5, 1, "name", [], "New"),
            make_call_result(6, 9, "name", []),
            make_call_result(7, 21, "nonces", [A], 8),
        ],
        sync_status=[
            ("moved back", 1, 30, None, FEBRUARY + 30),
            ("moved back", 2, 24, None, FEBRUARY + 2),
        ]
        + [("fresh", 0, 0, None, 0)],
    )


EXAMPLES = {
    "route_watched_logs": (
        "block_number log_index",
        [
            (1, 0),
            (2, 0),
            (20, 0),
            (20, 1),
            (21, 0),
            (22, 0),
            (22, 1),
            (23, 0),
            (24, 0),
            (24, 1),
            (24, 2),
            (27, 0),
        ],
    ),
    "join_log_transactions": (
        "block_number has_transaction tx_from",
        [(block, False, None) for block in (1, 20, 20, 24, 24, 24)]
        + [(21, True, C), *((block, True, A) for block in (2, 2, 22, 22, 23, 27))],
    ),
    "flatten_block_logs": (
        "delivery_id log_index contract tx_from",
        [(1, 0, TOKEN, A), (2, 0, TOKEN, A), (2, 1, OTHER, A), (2, 2, TOKEN, None)],
    ),
    "events_by_block": (
        "delivery_id claim.params transfer.params",
        [(1, [], [[A, B, "1"]]), (2, [[A, "2"], [C, "4"]], []), (3, [], [])],
    ),
    "decode_approvals": (
        "owner spender value",
        [(A, B, str(MAX_UINT256)), (B, C, "0"), (C, A, "1")],
    ),
    "decode_claims": ("claimant amount", [(A, "0")]),
    "decode_delegations": ("delegator from_delegate to_delegate", [(B, ZERO, C)]),
    "decode_vote_changes": ("delegate previous_balance new_balance", [(C, "0", "4")]),
    "decode_root_changes": ("log_index merkle_root", [(1, digest(7))]),
    "decode_ownership_changes": ("previous_owner new_owner", [(A, ZERO)]),
    "decode_coverage": (
        "*",
        [(TOKEN, True, 15, 1, 2, 11, 1), (OTHER, False, 2, 0, 1, 1, 0)],
    ),
    "unknown_topics": ("*", [(UNKNOWN, 2, 2, 25, 25, OTHER)]),
    "transfers_by_entry_point": (
        "*",
        [
            (TOKEN, "direct", "transfer", 1, "4", 1),
            (TOKEN, "unknown", "none", 2, str(MAX_UINT256 + 10), 0),
            (OTHER, "indirect", "transfer", 1, "1", 1),
        ],
    ),
    # A's permit precedes the node's nonces() result, B signed with nonce 3 and then signed a permit,
    # and C has no anchor block.
    "signature_nonces": (
        "account min_nonce anchor_block later_uses",
        [(A, "8", 21, 0), (B, "5", 22, 1), (C, "1", None, 1)],
    ),
    "contract_constants": (
        "*",
        [(TOKEN, "name", ["New"], 1, True), (TOKEN, "totalSupply", ["10"], 4, False)],
    ),
    "current_delegates": (
        "account delegate changes",
        [(A, C, 3), (B, B, 1), (C, B, 1)],
    ),
    "past_delegates": ("probe_id from_block", [(1, 0), (2, None), (3, None), (4, 0)]),
    "claim_status": (
        "account is_claimed claims amount",
        [(A, True, 1, "0"), (B, True, 2, str(2 * MAX_UINT256)), (C, False, 0, "0")],
    ),
    "current_owner_and_root": (
        "*",
        [(TOKEN, ZERO, 0, None, None), (OTHER, None, None, digest(5), 0)],
    ),
    "delegate_leaderboard": (
        "delegate votes vote_rank share delegators",
        [(A, "10", 1, 0.5, 0), (B, "10", 2, 0.5, 2)],
    ),
    "vote_chain_breaks": (
        "delegate event_no previous_block expected previous_balance",
        [(A, 1, None, "0", "1"), (B, 2, 0, "9", "8")],
    ),
    "reconcile_delegated_votes": (
        "delegate reported delegated difference",
        [(A, "10", "0", "10"), (B, "10", "4", "6"), (C, "0", "0", "0")],
    ),
    "reconcile_node_answers": (
        "call_id indexed_value agrees",
        [(1, "6", True), (2, "4", False), (3, "10", True)],
    ),
    "reconcile_tables_with_logs": (
        "problem block_number contract",
        [("missing", 2, OTHER), ("extra", 4, TOKEN), ("extra", 5, TOKEN)],
    ),
    "sync_lag": ("*", [("moved back", 24, 4, 3, 2), ("fresh", 0, 16, 10, 0)]),
    "time_weighted_balances": (
        f"account held_seconds bigint(round(avg_balance*{29 * DAY}))",
        [
            (A, 4 * DAY - 2, 10 + 6 * (4 * DAY - 3)),
            (B, 29 * DAY - 2, 4 * (29 * DAY - 2) + 25 * DAY),
        ],
    ),
    "cohort_retention": (
        "cohort_week weeks_since active_accounts cohort_size retention",
        [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5), (NEXT_MONDAY, 0, 1, 1, 1.0)],
    ),
    "daily_token_activity": (
        "day(day) transfers volume senders receivers minted burned supply",
        [
            (1, 2, "14", 1, 2, "10", "0", "10"),
            (4, 1, "6", 1, 0, "0", "6", "4"),
            (5, 1, "1", 1, 1, "0", "0", "4"),
        ],
    ),
    "flows_between_labels": (
        "week from_label to_label volume",
        [
            (MONDAY, "zero_address", "bot", "10"),
            (MONDAY, "bot", "unlabelled", "4"),
            (MONDAY, "bot", "zero_address", "6"),
            (NEXT_MONDAY, "unlabelled", "unlabelled", "1"),
        ],
    ),
    "index_each_network": (
        "network events contracts first_block cursor_hash",
        [("mainnet", 3, 2, 10, digest(101))]
        + [("mainnet", 0, 0, None, digest(101))] * 6
        + [("sidenet", 0, 0, None, digest(90))] * 7,
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(spark, folder, name):
    columns, expected = EXAMPLES[name]
    result_df = all_plans()[name](spark, folder).selectExpr(*columns.split())
    assert sorted(
        collect_sorted_rows(result_df.toDF(*map(str, range(len(result_df.columns))))),
        key=repr,
    ) == sorted(expected, key=repr)
