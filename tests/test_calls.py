import random

from chaintally.functions.abi_types import UINT_BITS
from chaintally.operators import calls
from chaintally.sources.dataset import Dataset
from tests.chain import CATALOG, A, address, digest, make_df, abi_encode, text_form


def random_value(rng, abi_type):
    if abi_type in UINT_BITS:
        return rng.getrandbits(rng.randint(0, UINT_BITS[abi_type]))
    return {
        "address": address(rng.getrandbits(160)),
        "bool": rng.random() < 0.5,
        "bytes32": digest(rng.getrandbits(256)),
        "bytes32[]": [digest(rng.getrandbits(256)) for _ in range(rng.randrange(4))],
        "string": "".join(rng.choices("aé,ゾ🪙 ", k=rng.choice([0, 3, 32, 70]))),
    }[abi_type]


def test_encoded_call_matches_expected_bytes(spark):
    df = make_df(
        spark,
        "function_name string, args array<string>",
        [("claimTokens", ["255", A, digest(7)])],
    )
    assert calls.encode_calls(df, CATALOG.functions()).first().input == (
        "0x76122903"
        "00000000000000000000000000000000000000000000000000000000000000ff"
        "000000000000000000000000aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"
        "0000000000000000000000000000000000000000000000000000000000000060"
        "0000000000000000000000000000000000000000000000000000000000000001"
        "0000000000000000000000000000000000000000000000000000000000000007"
    )


def test_all_sample_catalog_functions_encode_and_decode(spark, data_root):
    functions = Dataset(spark, str(data_root / "sf0.001")).catalog.functions()
    rng = random.Random(1)
    cases = []
    for function in functions * 10:
        args, results = (
            [random_value(rng, p.type) for p in params]
            for params in (function.params, function.results)
        )
        cases.append(
            {
                "function_name": function.name,
                "args": list(map(text_form, args)),
                "input": function.sig_hash + abi_encode(function.param_types, args),
                "results": list(map(text_form, results)),
                "output": "0x" + abi_encode(function.result_types, results),
            }
        )

    def assert_matches_cases(transform, input_schema: str, output_column: str):
        result_df = transform(make_df(spark, input_schema, cases), functions).select(
            "function_name", "status", output_column
        )
        assert result_df.collect() == [
            (case["function_name"], "ok", case[output_column]) for case in cases
        ]

    assert_matches_cases(
        calls.encode_calls, "function_name string, args array<string>", "input"
    )
    assert_matches_cases(calls.decode_calls, "input string", "args")
    assert_matches_cases(
        calls.decode_results, "function_name string, output string", "results"
    )


def test_empty_function_list_treats_all_calls_as_unknown(spark):
    schema = "function_name string, args array<string>, output string, input string"
    df = make_df(spark, schema, [("f", [], "0x", "0x")])
    assert calls.encode_calls(df, []).first().status == "unknown_function"
    assert calls.decode_results(df, []).first().status == "unknown_function"
    assert calls.decode_calls(df, []).isEmpty()
