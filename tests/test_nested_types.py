"""Test ABI encoding and decoding of signed integers, byte strings, arrays and tuples. Malformed logs are synthetic."""

import random

import pytest

from chaintally.abi import Entry, Param, get_param_types
from chaintally.functions.keccak import keccak256
from chaintally.operators import calls, logs
from chaintally.plans.indexing import index_json_abi
from tests.chain import (
    TOKEN,
    A,
    B,
    digest,
    make_df,
    params,
    raw_log,
    word,
    write_dataset,
)
from tests.nested import (
    LAUNCH_EVENTS,
    encode_all,
    members,
    random_log,
    random_value,
    text_form,
)

GRANT_OPENED = LAUNCH_EVENTS[3]
CALL_SCHEMA = "function_name string, args array<string>"


def flatten_paths(path, abi_type, value):
    if not abi_type.fields:
        yield path, str(len(value)) if abi_type.element else text_form(abi_type, value)
    for name, member_type, member_value in members(abi_type, value):
        yield from flatten_paths(f"{path}.{name}", member_type, member_value)


def test_signature_expands_tuple_components():
    signature = b"GrantOpened(uint64,(address,uint128,uint40[2]),bytes8,int16[])"
    assert GRANT_OPENED.sig_hash == "0x" + keccak256(signature).hex()


def test_decodes_hand_encoded_nested_event(spark):
    data = [
        "000000000000000000000000aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
        "0000000000000000000000000000000000000000000000000000000000000100",
        "0000000000000000000000000000000000000000000000000000000000000001",
        "0000000000000000000000000000000000000000000000000000000000000002",
        "0123456789ABCDEFffffffffffffffffffffffffffffffffffffffffffffffff",
        "00000000000000000000000000000000000000000000000000000000000000c0",
        "0000000000000000000000000000000000000000000000000000000000000003",
        "ffffffffffffffffffffffffffffffffffffffffffffffffffffffffffffffff",
        "FFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFF00",
        "8000000000000000000000000000000000000000000000000000000000000000",
    ]
    variants = [
        data,
        data[:-1],
        [*data[:5], word(2**200), *data[6:]],
        [*data[:6], word(2**31), *data[7:]],
    ]
    topics = [GRANT_OPENED.sig_hash, digest(9)]
    contents = [
        {"address": TOKEN, "topics": topics, "data": "0x" + "".join(words)}
        for words in variants
    ]
    logs_df = logs.normalize_raw_logs(
        make_df(spark, "raw_logs", [raw_log(content, 1) for content in contents])
    )
    decoded = (
        logs.decode_event(logs_df, GRANT_OPENED).select(*GRANT_OPENED.columns).collect()
    )
    assert decoded == [
        (
            "9",
            (A, "256", ["1", "2"]),
            "0x0123456789abcdef",
            ["-1", "-256", str(-(2**255))],
        )
    ]
    assert [row.reason for row in logs.rejects(logs_df, [GRANT_OPENED]).collect()] == [
        "short_data"
    ] * 3


def test_random_logs_round_trip_and_truncated_logs_are_excluded(spark, tmp_path):
    rng, rows, expected = random.Random(0), [], []
    for block, event in enumerate(LAUNCH_EVENTS * 30):
        content, values = random_log(rng, event)
        rows += [raw_log(content, block)] * 2 + [
            raw_log(content | {"data": content["data"][:-64]}, block, 1)
        ]
        for (name, param), value in zip(event.columns.items(), values, strict=True):
            flattened = flatten_paths(name, param.stored_type, value)
            expected += [
                (block, 0, path, TOKEN, event.name, text) for path, text in flattened
            ]
    assert sorted(
        index_json_abi(spark, write_dataset(tmp_path, airdrop_logs=rows)).collect()
    ) == sorted(expected)


def test_deeply_nested_arguments_and_results_are_encoded_and_decoded(spark):
    inner = Param(
        "inner", "tuple[2]", components=tuple(params("bytes blob, int8[][] grid"))
    )
    arguments = [
        Param("outer", "tuple[]", components=(inner, Param("ok", "bool"))),
        *params("int256 n, bytes3[2] b"),
    ]
    function = Entry.declare(0, "test", "view", "nest", arguments, arguments)
    rng = random.Random(1)
    types = get_param_types(arguments)
    cases = [[random_value(rng, abi_type) for abi_type in types] for _ in range(40)]
    string_args = [list(map(text_form, types, values)) for values in cases]
    encoded = calls.encode_calls(
        make_df(spark, CALL_SCHEMA, [("nest", args) for args in string_args]),
        [function],
    ).collect()
    hex_payloads = [encode_all(zip(types, values)) for values in cases]
    assert [row.input for row in encoded] == [
        function.sig_hash + payload for payload in hex_payloads
    ]
    outputs_df = make_df(
        spark,
        "function_name string, output string",
        [("nest", "0x" + payload) for payload in hex_payloads],
    )
    assert [
        row.results for row in calls.decode_results(outputs_df, [function]).collect()
    ] == string_args


def test_encode_calls_rejects_values_invalid_for_their_type(spark):
    function = Entry.declare(
        0, "test", "write", "set", params("int8, bytes2, address[2]")
    )
    valid_args = ["-128", "0xAbcd", f"{A},{B}"]
    invalid_args = [
        (0, "128"),
        (0, "-129"),
        (0, "--1"),
        (0, "-"),
        (1, "0xab"),
        (2, A),
        (2, f"{A},"),
    ]
    rows = [
        ("set", valid_args),
        *(
            ("set", [*valid_args[:index], value, *valid_args[index + 1 :]])
            for index, value in invalid_args
        ),
    ]
    statuses = [
        row.status
        for row in calls.encode_calls(
            make_df(spark, CALL_SCHEMA, rows), [function]
        ).collect()
    ]
    assert statuses == ["ok"] + ["bad_value"] * len(invalid_args)


@pytest.mark.parametrize(
    "name",
    ["fixed128x18", "uint7", "bytes33", "tuple", "function[]", "uint8[0]", "uint8[x]"],
)
def test_unsupported_nested_type_is_rejected(name):
    with pytest.raises(ValueError, match="test.Odd uses the unsupported type"):
        Entry.declare(
            0,
            "test",
            "event",
            "Odd",
            [Param("outer", "tuple[]", components=(Param("inner", name),))],
        )
