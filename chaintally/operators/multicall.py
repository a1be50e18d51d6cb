"""Batch multiple node calls into one request using the widely deployed `aggregate3` function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from chaintally.abi import get_param_types
from chaintally.functions import packing, words
from chaintally.functions.sqltext import let, literal
from chaintally.operators.running import Reach, count, running_aggregate_by_value
from chaintally.operators.wrapped_calls import AGGREGATE

CALLS_PER_BUNDLE = 100


def bundle_calls(calls: DataFrame, size: int = CALLS_PER_BUNDLE) -> DataFrame:
    """Batch encoded calls (`call_id`, `block_number`, `contract`, `input`) into as few requests as possible.

    A request runs against a single block, so each block's calls are sorted by id and split into bundles of up to
    `size`. Each row has a zero-based `bundle` index, its `call_ids` and the `input` to send, which lets every call
    fail independently. Calls in a hot block are numbered across multiple tasks. Calls without a valid address
    or hex input cannot be sent and are dropped; `encode_calls` reports why an input is missing.
    """
    if size < 1:
        raise ValueError("a bundle must have room for a call")
    valid_calls = calls.filter(
        f"{words.is_hex('contract', words.ADDRESS_DIGITS)} AND {words.is_hex('input')}"
    )
    call_sql = "named_struct('target', contract, 'allow_failure', 'true', 'call_data', input) AS call"
    call_structs = valid_calls.selectExpr("block_number", "call_id", call_sql)
    bundles = (
        running_aggregate_by_value(
            call_structs, ["block_number"], ["call_id"], earlier=count(Reach.BEFORE_ROW)
        )
        .groupBy("block_number", expr(f"coalesce(earlier, 0) DIV {size} AS bundle"))
        .agg(sort_array(collect_list(struct("call_id", "call"))).alias("calls"))
        .selectExpr(
            "block_number",
            "bundle",
            "calls.call_id AS call_ids",
            "to_json(calls.call) AS argument",
        )
    )
    parts = [
        literal(AGGREGATE.function.sig_hash),
        *packing.abi_encode(get_param_types(AGGREGATE.function.params), ["argument"]),
    ]
    return bundles.withColumn("input", expr(f"concat({', '.join(parts)})")).drop(
        "argument"
    )


def split_replies(replies: DataFrame) -> DataFrame:
    """Explode each bundle's `call_ids` and raw `output` into (`call_id`, `output`) rows for `decode_results`.

    `output` is null if the call failed, or if the bundle's reply is missing, malformed or has the wrong result count.
    """
    decoder = packing.AbiDecoder("output")
    result_types = get_param_types(AGGREGATE.function.results)
    (results,) = decoder.values(result_types)
    is_decodable = f"IF({words.is_hex('output')}, {decoder.holds(result_types)}, false)"
    outputs = f"IF({is_decodable}, transform({results}, result -> IF(result.success, result.return_data, NULL)), NULL)"
    validated_outputs = let(
        "_outputs",
        outputs,
        "IF(array_size(_outputs) = array_size(call_ids), _outputs, array())",
    )
    decoded = replies.selectExpr(
        "call_ids AS call_id", f"{validated_outputs} AS output"
    )
    return decoded.selectExpr("inline(arrays_zip(call_id, output))")
