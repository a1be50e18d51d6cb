"""Test claim verification and wrapped calls against a Python reference. Forged and malformed inputs are synthetic."""

import pytest

from chaintally.abi import Entry
from chaintally.operators.wrapped_calls import (
    RELAY,
    Wrapper,
    decode_wrapped_calls,
    unwrap_calls,
)
from chaintally.plans import audits, decoding, state
from tests import plain
from tests.airdrop import (
    CLAIM,
    CLAIM_TOKENS,
    RELAY_SELECTOR,
    ROOT_CHANGED,
    encode_claim_call,
    encode_relay_call,
    sent,
    build_merkle_tree,
)
from tests.chain import (
    MAX_UINT256,
    TOKEN,
    A,
    B,
    C,
    address,
    make_df,
    log,
    abi_encode,
    params,
    raw_log,
    word,
    write_dataset,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.01")


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def test_wrapped_calls_match_python_reference(spark, folder):
    rows = decoding.decode_wrapped_calls(spark, folder).collect()
    assert sorted_rows(rows) == sorted_rows(plain.wrapped_calls(folder))
    assert any(row.depth and row.function_name == "claimTokens" for row in rows)


def test_claim_verification_matches_python_reference(splitting, folder, awkward):
    rows = audits.verify_airdrop_claims(splitting, folder).collect()
    assert sorted_rows(rows) == sorted_rows(plain.verified_claims(folder)[0])
    statuses = {row.status for row in rows}
    assert "valid" in statuses and (folder != awkward or len(statuses) == 5)


def test_claim_status_ranges_match_python_reference(splitting, folder):
    assert sorted_rows(
        state.claim_status_by_index(splitting, folder).collect()
    ) == sorted_rows(plain.claimed_indexes(folder))


def test_claims_match_hand_computed_results(spark, tmp_path):
    (old_root, _), (new_root, proofs) = build_merkle_tree([(A, 5)]), build_merkle_tree(
        [(A, 5), (B, MAX_UINT256)]
    )
    (proof_a, index_a), (proof_b, index_b) = proofs[A, 5], proofs[B, MAX_UINT256]
    root_logs = [
        raw_log(log(ROOT_CHANGED, root.hex()), block, index=1)
        for block, root in ((1, old_root), (2, new_root), (9, old_root))
    ]
    claims = {
        1: (A, 5, TOKEN, encode_claim_call(5, []), "unknown", None),
        2: (A, 5, TOKEN, encode_claim_call(5, proof_a), "forged", None),
        3: (A, 5, TOKEN, encode_claim_call(5, []), "outdated", "0"),
        4: (A, 6, TOKEN, encode_claim_call(5, proof_a), "wrongly_paid", str(index_a)),
        5: (
            A,
            5,
            C,
            encode_relay_call(
                B, encode_relay_call(TOKEN, encode_claim_call(5, proof_a))
            ),
            "valid",
            str(index_a),
        ),
        6: (
            C,
            MAX_UINT256,
            TOKEN,
            encode_claim_call(MAX_UINT256, proof_b),
            "forged",
            None,
        ),
        7: (
            B,
            MAX_UINT256,
            C,
            encode_claim_call(MAX_UINT256, proof_b),
            "unknown",
            None,
        ),
        8: (
            B,
            MAX_UINT256,
            TOKEN,
            encode_claim_call(MAX_UINT256, proof_b),
            "valid",
            str(index_b),
        ),
    }
    logs = root_logs + [
        raw_log(log(CLAIM, *claim[:2]), block) for block, claim in claims.items()
    ]
    transactions = [sent(block, *claim[2:4]) for block, claim in claims.items()]
    data_dir = write_dataset(
        tmp_path, airdrop_logs=logs * 2, airdrop_transactions=transactions * 2
    )
    rows = sorted(audits.verify_airdrop_claims(spark, data_dir).collect())
    assert [(row.status, row.claim_index) for row in rows] == [
        claim[4:] for claim in claims.values()
    ]
    expected_ranges = [
        (
            TOKEN,
            "0x" + old_root.hex(),
            "0",
            str(MAX_UINT256),
            False,
            True,
            None,
            None,
            None,
        ),
        (
            TOKEN,
            "0x" + new_root.hex(),
            str(index_a),
            str(index_a),
            True,
            False,
            A,
            "6",
            4,
        ),
        (
            TOKEN,
            "0x" + new_root.hex(),
            str(index_b),
            str(index_b),
            True,
            False,
            B,
            str(MAX_UINT256),
            8,
        ),
        (
            TOKEN,
            "0x" + new_root.hex(),
            "2",
            str(MAX_UINT256),
            False,
            False,
            None,
            None,
            None,
        ),
    ]
    assert sorted_rows(
        state.claim_status_by_index(spark, data_dir).collect()
    ) == sorted_rows(expected_ranges)


def test_unwrap_calls_is_not_bound_by_session_recursion_limits(spark):
    session = spark.newSession()
    call_data = encode_claim_call(1, [])
    for conf_key in (
        "spark.sql.cteRecursionLevelLimit",
        "spark.sql.cteRecursionRowLimit",
    ):
        session.conf.set(conf_key, 5)
    for depth in range(120, 0, -1):
        call_data = encode_relay_call(address(depth), call_data)
    rows = unwrap_calls(
        make_df(session, "raw_transactions", [sent(1, address(0), call_data)])
    ).collect()
    assert sorted(row.depth for row in rows) == list(range(121))
    assert (max(rows).path, max(rows).input) == (
        list(map(address, range(121))),
        encode_claim_call(1, []),
    )
    assert session.conf.get("spark.sql.cteRecursionLevelLimit") == "5"


def test_decodes_custom_wrappers_empty_payloads_and_contract_creations(spark):
    execute_abi = Entry.declare(
        0, "wallet", "write", "execute", params("bytes data, uint256 value, address to")
    )
    inner_call = bytes.fromhex(encode_relay_call(TOKEN, encode_claim_call(3, []))[2:])
    # The payload offset points at the target address word (zero), so the payload length decodes as 0.
    empty_payload_call = RELAY_SELECTOR + word(0) * 2
    transactions = [
        sent(
            1,
            None,
            execute_abi.sig_hash
            + abi_encode(execute_abi.param_types, [inner_call, 0, B]),
        ),
        sent(2, C, empty_payload_call),
    ]
    wrappers = [RELAY, Wrapper(execute_abi, target="to", payload="data")]
    rows = sorted(
        decode_wrapped_calls(
            make_df(spark, "raw_transactions", transactions), [CLAIM_TOKENS], wrappers
        ).collect()
    )
    assert [(row.path, row.function_name, row.status) for row in rows] == [
        ([None], "execute", "ok"),
        ([None, B], "relay", "ok"),
        ([None, B, TOKEN], "claimTokens", "ok"),
        ([C], "relay", "ok"),
        ([C, address(0)], None, "unknown"),
    ]
    with pytest.raises(ValueError, match="no address value"):
        Wrapper(execute_abi, target="value", payload="data")
