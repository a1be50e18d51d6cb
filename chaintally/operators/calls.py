"""Decode and encode DataFrames of contract calls and node responses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, struct, when

from chaintally.abi import (
    SELECTOR_LENGTH,
    Entry,
    index_by_hash,
    index_by_name,
    get_param_types,
)
from chaintally.functions import packing, words
from chaintally.functions.abi_types import AbiType
from chaintally.functions.packing import AbiDecoder
from chaintally.functions.sqltext import case_by, is_one_of, literal, string_array_by

# SQL expression that extracts the function selector from `input`.
SELECTOR_SQL = f"lower(substring(input, 1, {SELECTOR_LENGTH}))"


def _decode_status(
    decoder: AbiDecoder, key_col: str, types_by_key: Mapping[str, Sequence[AbiType]]
) -> Column:
    has_enough_data = case_by(
        key_col, {key: decoder.holds(types) for key, types in types_by_key.items()}
    )
    error_cases = f"WHEN NOT {words.is_hex(decoder.source)} THEN 'bad_hex' WHEN NOT {has_enough_data} THEN 'short_data'"
    return expr(f"CASE {error_cases} ELSE 'ok' END")


def _decode_values(
    decoder: AbiDecoder, key_col: str, types_by_key: Mapping[str, Sequence[AbiType]]
) -> Column:
    return _when_ok(
        string_array_by(
            key_col, {key: decoder.read(types) for key, types in types_by_key.items()}
        )
    )


def _when_ok(sql: str) -> Column:
    return when(col("status") == "ok", expr(sql))


def _when_unknown(known_names: Iterable[str]) -> Column:
    return when(~col("function_name").isin(*known_names), "unknown_function")


def label_calls(transactions: DataFrame, functions: Sequence[Entry]) -> DataFrame:
    """Decode `input` and add the `function_name`, `status` and `args` columns.

    `status` is `unknown` (the selector matches none of `functions`), `bad_hex`, `short_data` or `ok`.
    `args` holds the arguments as strings and is null unless the status is `ok`.
    """
    by_selector = index_by_hash(functions)
    param_types = {
        selector: get_param_types(function.params)
        for selector, function in by_selector.items()
    }
    name_sql = case_by(
        "_selector",
        {
            selector: literal(function.name)
            for selector, function in by_selector.items()
        },
    )
    decoder = AbiDecoder("input", SELECTOR_LENGTH)
    is_known = expr(is_one_of("_selector", by_selector))
    return (
        transactions.withColumn("_selector", expr(SELECTOR_SQL))
        .withColumn("function_name", when(is_known, expr(name_sql).cast("string")))
        .withColumn(
            "status",
            when(is_known, _decode_status(decoder, "_selector", param_types)).otherwise(
                "unknown"
            ),
        )
        .withColumn("args", _decode_values(decoder, "_selector", param_types))
        .drop("_selector")
    )


def decode_calls(transactions: DataFrame, functions: Sequence[Entry]) -> DataFrame:
    """Filter to transactions whose `input` calls one of `functions` and decode them with `label_calls`."""
    return label_calls(
        transactions.filter(is_one_of(SELECTOR_SQL, index_by_hash(functions))),
        functions,
    )


def encode_calls(calls: DataFrame, functions: Sequence[Entry]) -> DataFrame:
    """Encode `function_name` and string `args` as calldata, adding the `status` and `input` columns.

    `status` is `unknown_function`, `arg_count`, `bad_value` or `ok`. `input` is null unless the status is `ok`.
    """
    by_name = index_by_name(functions)
    args = {
        name: [f"get(args, {index})" for index in range(len(function.params))]
        for name, function in by_name.items()
    }
    arg_count = case_by(
        "function_name", {name: str(len(values)) for name, values in args.items()}
    )
    checks = {
        name: map(packing.is_valid, get_param_types(function.params), args[name])
        for name, function in by_name.items()
    }
    is_valid_sql = case_by(
        "function_name",
        {
            name: " AND ".join(predicates) or "true"
            for name, predicates in checks.items()
        },
    )
    status = (
        _when_unknown(args)
        .when(expr(f"coalesce(array_size(args), 0) != {arg_count}"), "arg_count")
        .when(expr(is_valid_sql).cast("boolean"), "ok")
        .otherwise("bad_value")
    )
    encoded_parts = {
        name: [
            literal(function.sig_hash),
            *packing.abi_encode(get_param_types(function.params), args[name]),
        ]
        for name, function in by_name.items()
    }
    calldata_sql = f"array_join({string_array_by('function_name', encoded_parts)}, '')"
    return calls.withColumn("status", status).withColumn(
        "input", _when_ok(calldata_sql)
    )


def decode_results(replies: DataFrame, functions: Sequence[Entry]) -> DataFrame:
    """Decode the raw `output` of each `function_name`, adding the `status` and `results` columns.

    `status` is `unknown_function`, `failed` (null output), `bad_hex`, `short_data` or `ok`.
    `results` holds the return values as strings and is null unless the status is `ok`.
    """
    result_types = {
        name: get_param_types(function.results)
        for name, function in index_by_name(functions).items()
    }
    decoder = AbiDecoder("output")
    status = (
        _when_unknown(result_types)
        .when(col("output").isNull(), "failed")
        .otherwise(_decode_status(decoder, "function_name", result_types))
    )
    return replies.withColumn("status", status).withColumn(
        "results", _decode_values(decoder, "function_name", result_types)
    )


def get_latest_constants(replies: DataFrame, functions: Sequence[Entry]) -> DataFrame:
    """Return the latest successfully decoded `results` for each contract and zero-argument view function.

    This is the only source of values that no event emits, such as a token's name, symbol and decimals.
    `has_changed` is true if any earlier response had different results.
    """
    getters = [
        function
        for function in index_by_name(functions).values()
        if function.kind == "view" and not function.params
    ]
    return (
        decode_results(replies, getters)
        .filter("status = 'ok'")
        .groupBy(lower("contract").alias("contract"), "function_name")
        .agg(
            F.max(struct("block_number", "call_id", "results")).alias("latest"),
            (F.min("results") != F.max("results")).alias("has_changed"),
        )
        .select(
            "contract",
            "function_name",
            "latest.results",
            "latest.block_number",
            "has_changed",
        )
    )
