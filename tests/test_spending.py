"""Tests for allowances after spends, compared with a sequential replay."""

import random

import pytest

from chaintally.abi import TOKEN_EVENTS, AbiCatalog, Entry
from chaintally.plans.state import allowance_after_spends, remaining_allowances
from tests import chain
from tests.airdrop import encode_relay_call, sent
from tests.chain import (
    CATALOG,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    A,
    B,
    C,
    address,
    log,
    raw_log,
)
from tests.test_batched_calls import encode_aggregate_call

APPROVAL = TOKEN_EVENTS["Approval"]
TRANSFER_FROM = Entry.declare(
    99, "token", "write", "transferFrom", chain.params("address, address, uint256")
)


def encode_transfer_from(owner, amount) -> str:
    return TRANSFER_FROM.sig_hash + chain.abi_encode(
        TRANSFER_FROM.param_types, [owner, C, amount]
    )


def dataset(folder, logs, transactions) -> str:
    entries = chain.catalog_rows(AbiCatalog([*CATALOG.entries, TRANSFER_FROM]))
    return chain.write_dataset(
        folder,
        abi_entries=entries,
        raw_logs=logs * 2,
        raw_transactions=transactions * 2,
    )


def test_allowance_history_handles_spend_approvals_and_unmatched_transfers(
    spark, tmp_path
):
    def transfer_log(amount, **kwargs):
        return log(TRANSFER, A, C, amount, **kwargs)

    blocks = [
        (encode_transfer_from(A, 1), [transfer_log(1)]),
        (None, [log(APPROVAL, A, B, 10)]),
        (
            encode_transfer_from(A, 4),
            [
                log(APPROVAL, A, B, 7),
                transfer_log(4),
                transfer_log(4),
                log(APPROVAL, A, B, 6),
                log(APPROVAL, A, C, 2),
            ],
        ),
        (encode_transfer_from(A, 9), [transfer_log(8), transfer_log(9, contract=B)]),
        (encode_transfer_from(A, 9)[:-2], [transfer_log(9)]),
        (encode_transfer_from(A, 9), [transfer_log(9)]),
        (encode_transfer_from(A, 5), [log(APPROVAL, A, B, MAX_UINT256)]),
        (encode_transfer_from(A, 5), [transfer_log(5)]),
    ]
    logs = [
        raw_log(event, block, index)
        for block, (_, events) in enumerate(blocks)
        for index, event in enumerate(events)
    ]
    calls = [
        sent(block, TOKEN, call_data, sender=B)
        for block, (call_data, _) in enumerate(blocks)
    ]
    rows = sorted(
        allowance_after_spends(spark, dataset(tmp_path, logs, calls))
        .drop("contract", "owner")
        .collect()
    )
    assert rows == [
        (0, 0, B, "spend", "1", None, None, False),
        (1, 0, B, "grant", "10", "10", None, False),
        (2, 1, B, "spend", "4", "6", "6", False),
        (2, 4, C, "grant", "2", "2", None, True),
        (5, 0, B, "spend", "9", "-3", None, False),
        (6, 0, B, "grant", str(MAX_UINT256), str(MAX_UINT256), None, False),
        (7, 0, B, "spend", "5", str(MAX_UINT256), None, True),
    ]


def test_wrapped_spends_use_calling_contract_allowance(spark, tmp_path):
    router, relay = address(1), address(2)
    # The third identical call fails, and the relay's spend logs an Approval with its remaining allowance.
    batch = encode_aggregate_call(
        [
            *[(TOKEN, encode_transfer_from(A, 4))] * 3,
            (relay, encode_relay_call(TOKEN, encode_transfer_from(A, 1))),
            (TOKEN, encode_transfer_from(B, 2)),
        ]
    )
    transfers = [
        log(TRANSFER, owner, C, amount)
        for owner, amount in ((A, 4), (A, 4), (A, 1), (B, 2))
    ]
    blocks = [
        [log(APPROVAL, A, spender, 10) for spender in (router, relay, B)],
        [*transfers, log(APPROVAL, A, relay, 9)],
    ]
    logs = [
        raw_log(event, block, index)
        for block, events in enumerate(blocks)
        for index, event in enumerate(events)
    ]
    rows = remaining_allowances(
        spark, dataset(tmp_path, logs, [sent(1, router, batch, sender=B)])
    ).collect()
    assert sorted(rows) == [
        (TOKEN, A, router, "2", "10", 1, 2, 1, "8"),
        (TOKEN, A, relay, "9", "9", 1, 1, 1, "0"),
        (TOKEN, A, B, "10", "10", 1, 0, 0, "0"),
        (TOKEN, B, router, None, None, 0, 1, 1, None),
    ]


def test_remaining_allowances_match_last_replay_step_without_wrappers(spark, data_root):
    folder = str(data_root / "sf0.01")
    columns = ["contract", "owner", "spender", "allowance", "block_number"]
    last_steps = (
        allowance_after_spends(spark, folder)
        .filter("is_current")
        .select(columns)
        .collect()
    )
    remaining = remaining_allowances(spark, folder).select(*columns, "spends").collect()
    assert sorted(row[:-1] for row in remaining) == sorted(last_steps) and any(
        row.spends for row in remaining
    )
