"""Test batched calls against a reference encoder. All calls, including the malformed ones, are synthetic."""

import random

import pytest

from chaintally.abi import get_param_types
from chaintally.operators.multicall import bundle_calls, split_replies
from chaintally.operators.wrapped_calls import (
    AGGREGATE,
    EXECUTE_BATCH,
    MULTICALL,
    RELAY,
    Wrapper,
    decode_wrapped_calls,
    unwrap_calls,
)
from chaintally.plans import decoding
from tests.airdrop import CLAIM_TOKENS, encode_claim_call, sent
from tests.chain import TOKEN, A, B, address, make_df, word
from tests.nested import encode_all

WRAPPERS = (RELAY, AGGREGATE, EXECUTE_BATCH, MULTICALL)


def encode_wrapper_call(wrapper, *values) -> str:
    return wrapper.function.sig_hash + encode_all(
        zip(get_param_types(wrapper.function.params), values, strict=True)
    )


def encode_aggregate_call(calls) -> str:
    return encode_wrapper_call(
        AGGREGATE,
        [
            {"target": target, "allow_failure": True, "call_data": data}
            for target, data in calls
        ],
    )


def random_call_tree(rng, path, trace) -> list[tuple]:
    """Return (trace, path, input) for a random call and all of its nested calls, in execution order."""
    if len(trace) == 3 or (trace and rng.random() < 0.3):
        return [(trace, path, "0x" + rng.randbytes(rng.choice([0, 4, 37])).hex())]
    wrapper = rng.choice(WRAPPERS)
    num_calls = 1 if wrapper is RELAY else rng.randrange(4)
    targets = [
        path[-1] if wrapper is MULTICALL else address(rng.randrange(9))
        for _ in range(num_calls)
    ]
    subtrees = [
        random_call_tree(rng, [*path, target], [*trace, index])
        for index, target in enumerate(targets)
    ]
    inputs = [tree[0][2] for tree in subtrees]
    args_by_wrapper = {
        RELAY: targets + inputs,
        EXECUTE_BATCH: [targets, inputs],
        MULTICALL: [inputs],
    }
    call_data = (
        encode_aggregate_call(zip(targets, inputs))
        if wrapper is AGGREGATE
        else encode_wrapper_call(wrapper, *args_by_wrapper[wrapper])
    )
    return [(trace, path, call_data), *(call for tree in subtrees for call in tree)]


def test_batch_wrappers_match_published_selectors():
    assert [wrapper.function.sig_hash for wrapper in WRAPPERS[1:]] == [
        "0x82ad56cb",
        "0x18dfb3c7",
        "0xac9650d8",
    ]


def test_random_call_trees_unwrap_in_execution_order(spark):
    trees = [random_call_tree(random.Random(block), [A], []) for block in range(60)]
    transactions_df = make_df(
        spark,
        "raw_transactions",
        [sent(block, A, tree[0][2]) for block, tree in enumerate(trees)] * 2,
    )
    rows = (
        unwrap_calls(transactions_df, WRAPPERS)
        .orderBy("block_number", "trace")
        .collect()
    )
    expected = [(block, *call) for block, tree in enumerate(trees) for call in tree]
    assert [
        (row.block_number, row.trace, row.path, row.input) for row in rows
    ] == expected
    assert any(len(trace) == 3 and min(trace) > 0 for _, trace, *_ in expected)


def test_malformed_batches_are_reported_and_not_unwrapped(spark):
    claim = encode_claim_call(1, [])
    valid_batch = encode_wrapper_call(MULTICALL, [claim, claim[:-64]])
    # Nine offsets alias one payload. Nesting such batches would multiply the call count with little extra input.
    offsets = word(32) + word(9) + word(9 * 32) * 9
    aliased_batch = (
        MULTICALL.function.sig_hash + offsets + word(len(claim) // 2 - 1) + claim[2:]
    )
    inputs = [
        valid_batch,
        valid_batch[:-128],
        valid_batch + "z",
        aliased_batch,
        encode_wrapper_call(EXECUTE_BATCH, [A, B], [claim]),
        None,
    ]
    transactions_df = make_df(
        spark,
        "raw_transactions",
        [sent(block, TOKEN, data) for block, data in enumerate(inputs)],
    )
    rows = decode_wrapped_calls(transactions_df, [CLAIM_TOKENS], WRAPPERS).collect()
    assert sorted(
        (row.block_number, row.trace, row.function_name, row.status) for row in rows
    ) == [
        (0, [], "multicall", "ok"),
        (0, [0], "claimTokens", "ok"),
        (0, [1], "claimTokens", "short_data"),
        (1, [], "multicall", "short_data"),
        (2, [], "multicall", "bad_hex"),
        (3, [], "multicall", "bad_batch"),
        (4, [], "executeBatch", "bad_batch"),
        (5, [], None, "unknown"),
    ]


@pytest.mark.parametrize(
    "target, payload",
    [("calls.target", "calls"), ("calls.to", "calls.callData"), (None, "data")],
)
def test_wrapper_requires_address_target_and_bytes_payload(target, payload):
    with pytest.raises(ValueError, match="has no address"):
        Wrapper(AGGREGATE.function, target, payload)


def test_hot_block_is_split_into_full_bundles(splitting):
    calls = [
        (call_id, 7 if call_id < 23 else 8, address(call_id), "0x" + "ab" * call_id)
        for call_id in range(25)
    ]
    invalid_calls = [(30, 7, A, None), (31, 7, "0x12", "0x"), (32, 9, A, "0xzz")]
    calls_df = make_df(
        splitting,
        "call_id long, block_number long, contract string, input string",
        invalid_calls + calls[::-1],
    )
    bundles = {
        (7, 0): calls[:10],
        (7, 1): calls[10:20],
        (7, 2): calls[20:23],
        (8, 0): calls[23:],
    }
    expected = [
        (
            *key,
            [call[0] for call in bundle],
            encode_aggregate_call(call[2:] for call in bundle),
        )
        for key, bundle in bundles.items()
    ]
    assert sorted(bundle_calls(calls_df, size=10).collect()) == expected


def test_sample_calls_round_trip_through_bundles(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    requests_df = decoding.bundle_node_calls(spark, data_dir)
    transactions_df = requests_df.selectExpr(
        "*", "array_join(call_ids, ' ') AS transaction_hash", f"'{A}' AS to_address"
    )
    inner_calls = (
        unwrap_calls(transactions_df, [AGGREGATE]).filter("depth = 1").collect()
    )
    encoded_calls = (
        decoding.encode_calls(spark, data_dir)
        .filter("status = 'ok'")
        .select("call_id", "input")
        .collect()
    )
    assert sorted(
        (int(row.transaction_hash.split()[row.trace[0]]), row.input)
        for row in inner_calls
    ) == sorted(encoded_calls)
    assert encoded_calls


def test_split_replies_maps_outputs_to_call_ids(spark):
    def encode_reply(*results):
        value = [{"success": success, "return_data": data} for success, data in results]
        return "0x" + encode_all(
            zip(get_param_types(AGGREGATE.function.results), [value])
        )

    encoded_five = "0x" + word(5)
    replies = [
        (
            [1, 2, 3],
            encode_reply((True, encoded_five), (False, "0x08c379a0"), (True, "0x")),
        ),
        ([4], None),
        ([5], encode_reply((True, encoded_five))[:-64]),
        ([6, 7], encode_reply((True, encoded_five))),
    ]
    rows = split_replies(
        make_df(spark, "call_ids array<long>, output string", replies)
    ).collect()
    assert sorted(rows) == [
        (1, encoded_five),
        (2, None),
        (3, "0x"),
        (4, None),
        (5, None),
        (6, None),
        (7, None),
    ]
