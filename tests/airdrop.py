"""Airdrop test data: Merkle trees, claims and relayed calls. The forged and malformed cases are synthetic."""

import random

from chaintally.abi import TOKEN_EVENTS
from chaintally.functions.keccak import keccak256
from tests.chain import (
    CATALOG,
    MAX_UINT256,
    TOKEN,
    A,
    B,
    C,
    address,
    digest,
    log,
    abi_encode,
    raw_log,
    word,
)

CLAIM = TOKEN_EVENTS["Claim"]
ROOT_CHANGED = TOKEN_EVENTS["MerkleRootChanged"]
CLAIM_TOKENS = CATALOG.entry("token", "claimTokens")
RELAY_SELECTOR = "0x9a34d65d"


def build_merkle_tree(entries):
    """Return the Merkle root and a mapping from each entry to its proof and leaf position."""
    if len(entries) == 1:
        account, amount = entries[0]
        return keccak256(bytes.fromhex(account[2:] + word(amount))), {
            entries[0]: ([], 0)
        }
    subtrees = sorted(
        [build_merkle_tree(entries[::2]), build_merkle_tree(entries[1::2])]
    )
    paths = {
        entry: ([*proof, "0x" + subtrees[1 - side][0].hex()], position * 2 + side)
        for side, (_, subtree_paths) in enumerate(subtrees)
        for entry, (proof, position) in subtree_paths.items()
    }
    return keccak256(subtrees[0][0] + subtrees[1][0]), paths


def encode_claim_call(amount, proof) -> str:
    return CLAIM_TOKENS.sig_hash + abi_encode(
        CLAIM_TOKENS.param_types, [amount, A, proof]
    )


def encode_relay_call(target, call_data) -> str:
    return RELAY_SELECTOR + abi_encode(
        ["address", "bytes"], [target, bytes.fromhex(call_data[2:])]
    )


def sent(block, to_address, call_data, transaction_index=0, sender=A) -> tuple:
    """Build a row of the flat transaction export."""
    return (
        digest(transaction_index),
        block,
        transaction_index,
        sender,
        to_address,
        None,
        call_data,
    )


def random_airdrops(seed: int) -> tuple[list, list]:
    """Generate logs and transactions for two contracts switching among four Merkle trees, with every kind of invalid claim."""
    rng = random.Random(seed)
    logs = []
    transactions = []
    trees = [
        build_merkle_tree(
            [
                (address(number), MAX_UINT256 >> 20 * number)
                for number in range(1, size + 1)
            ]
        )
        for size in (1, 2, 7, 11)
    ]
    active_trees = dict.fromkeys([TOKEN, B], trees[0])
    for step in range(240):
        block = 100 + step // 3 * 40
        index = step % 3
        contract = rng.choice([TOKEN, TOKEN, B])
        log_address = rng.choice([contract, "0x" + contract[2:].upper()])
        if step > 5 and rng.random() < 0.07:
            root, _ = active_trees[contract] = rng.choice(trees)
            logs.append(
                raw_log(
                    log(ROOT_CHANGED, root.hex(), contract=log_address),
                    block,
                    index,
                    transaction=index,
                )
            )
            continue
        _, paths = rng.choice(trees + [active_trees[contract]] * 6)
        (account, amount), (proof, _) = rng.choice(list(paths.items()))
        to_address = contract
        call_data = encode_claim_call(
            amount, rng.choice([proof] * 9 + [[*proof, digest(step)]])
        )
        while rng.random() < 0.4:
            to_address, call_data = C, encode_relay_call(
                rng.choice([to_address] * 9 + [A]),
                rng.choice([call_data] * 9 + [call_data[:-64]]),
            )
        mutated_inputs = [
            None,
            call_data[:-64],
            call_data + "z",
            "0x" + call_data[2:].upper(),
            call_data + "00",
        ]
        transaction = sent(
            block, to_address, rng.choice([call_data] * 20 + mutated_inputs), index
        )
        transactions += [transaction] * rng.choice([0, *[1, 2] * 8])
        claim_log = log(
            CLAIM, account, amount - (rng.random() < 0.15), contract=log_address
        )
        logs += [raw_log(claim_log, block, index, transaction=index)] * rng.choice(
            [0, *[1, 2] * 5]
        )
    return rng.sample(logs, len(logs)), transactions
