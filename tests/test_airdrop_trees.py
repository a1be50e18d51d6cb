import pytest

from chaintally.functions.keccak import keccak256
from chaintally.operators.airdrop_trees import build_merkle_tree
from tests.chain import (
    MAX_UINT256,
    TOKEN,
    ZERO,
    A,
    B,
    C,
    address,
    make_df,
    stored,
    word,
)


def expected_rows(contract, balances):
    """Build a reference Merkle tree level by level in pure Python and yield each account's expected row."""
    accounts = sorted(balances)
    levels = [
        [
            keccak256(bytes.fromhex(account[2:] + word(balances[account])))
            for account in accounts
        ]
    ]
    while len(level := levels[-1]) > 1:
        pairs = (sorted(level[start : start + 2]) for start in range(0, len(level), 2))
        levels.append(
            [keccak256(b"".join(pair)) if len(pair) == 2 else pair[0] for pair in pairs]
        )
    for leaf_index, account in enumerate(accounts):
        proof, claim_index = [], 0
        for height, level in enumerate(levels):
            if (sibling_index := leaf_index >> height ^ 1) < len(level):
                proof.append("0x" + level[sibling_index].hex())
                claim_index = 2 * claim_index + (
                    level[leaf_index >> height] > level[sibling_index]
                )
        yield contract, account, str(balances[account]), proof, str(
            claim_index
        ), "0x" + levels[-1][0].hex()


@pytest.mark.parametrize("levels_per_task", [2, 10])
def test_proofs_match_reference_merkle_tree(splitting, levels_per_task):
    balances = {address(7 * i): i**40 for i in range(1, 37)} | {A: MAX_UINT256}
    mints = [*balances.items(), (B, MAX_UINT256), (B, 1)]
    transfers = [
        stored("Transfer", ZERO, *mint, block=block) for block, mint in enumerate(mints)
    ]
    transfers.append(stored("Transfer", B, A, 5, block=99, contract=C))
    rows = build_merkle_tree(
        make_df(splitting, "evt_transfer", transfers).drop("sign"), levels_per_task
    ).collect()
    assert sorted(rows) == [*expected_rows(C, {A: 5}), *expected_rows(TOKEN, balances)]
    assert len({(row.contract, row.claim_index) for row in rows}) == len(rows)
