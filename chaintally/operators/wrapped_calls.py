"""Extract and decode nested calls made through relayers, proxies, batches and smart wallets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chaintally.abi import SELECTOR_LENGTH, Entry, Param, get_param_types
from chaintally.functions import words
from chaintally.functions.abi_types import AbiType
from chaintally.functions.names import snake_case
from chaintally.functions.packing import AbiDecoder
from chaintally.functions.sqltext import case_by, is_one_of, let
from chaintally.operators import calls
from chaintally.operators.transactions import TRANSACTION_KEY
from chaintally.scratch import ScratchTables

_INPUT = AbiDecoder("input", SELECTOR_LENGTH)
_ABSENT_TYPE = AbiType("absent")
# Allowed (target, payload) ABI types for a wrapper.
_SUPPORTED_TYPE_PAIRS = {
    ("address", "bytes"),
    ("address", "bytes[]"),
    ("address[]", "bytes[]"),
}


@dataclass(frozen=True)
class Wrapper:
    """A function that calls the address in its `target` parameter with the calldata in its `payload` parameter.

    Either may be a tuple field, as in `calls.target`. Without a `target`, the contract calls itself.
    A *batch* has an array of payloads and sends each to the target at the same index, or to a single shared target.
    """

    function: Entry
    target: str | None
    payload: str

    def __post_init__(self) -> None:
        if (
            self._argument(self.target)[1],
            self._argument(self.payload)[1],
        ) not in _SUPPORTED_TYPE_PAIRS:
            raise ValueError(
                f"{self.function.name} has no address {self.target} and bytes {self.payload}"
            )

    @property
    def is_batch(self) -> bool:
        """Whether the wrapper can make multiple calls."""
        return self._argument(self.payload)[1] == "bytes[]"

    def calls_made(self) -> str:
        """Return SQL for the array of inner calls (`target`, `input`) in a decodable call.

        The array is null if a batch's target and payload counts differ, or if overlapping payloads add up to more than
        the batch's own length. A few kilobytes of such batches, nested, could expand to billions of calls.
        """
        (target, target_type), (payload, _) = self._argument(
            self.target
        ), self._argument(self.payload)
        if not self.is_batch:
            return f"array(named_struct('target', {target}, 'input', {payload}))"
        targets = (
            target
            if target_type == "address[]"
            else f"array_repeat({target}, size(_inputs))"
        )
        total_length = "aggregate(_inputs, 0L, (_length, _input) -> _length + octet_length(_input))"
        is_valid = (
            f"size(_targets) = size(_inputs) AND {total_length} < octet_length(input)"
        )
        inner_calls = "zip_with(_targets, _inputs, (_target, _input) -> named_struct('target', _target, 'input', _input))"
        return let(
            "_inputs",
            payload,
            let("_targets", targets, f"IF({is_valid}, {inner_calls}, NULL)"),
        )

    def _argument(self, name: str | None) -> tuple[str, str]:
        """Return the SQL expression and ABI type name for a parameter or field of a decodable call."""
        if name is None:
            return "element_at(path, -1)", "address"
        (param_name, *fields), params = name.split("."), self.function.params
        values = zip(params, _INPUT.values(get_param_types(params)), strict=True)
        sql, abi_type = {
            param.name: (value, param.abi_type) for param, value in values
        }.get(param_name, ("NULL", _ABSENT_TYPE))
        array_suffix = ""
        while abi_type.element or fields:
            if abi_type.element:
                abi_type = abi_type.element
                array_suffix = array_suffix + "[]"
            else:
                field = snake_case(fields.pop(0))
                sql = f"{sql}.`{field}`"
                abi_type = dict(abi_type.fields).get(field, _ABSENT_TYPE)
        return sql, abi_type.kind + array_suffix


RELAY = Wrapper(
    Entry(
        -1,
        "relay",
        "write",
        "relay",
        "0x9a34d65d",
        (Param("target", "address"), Param("input", "bytes")),
    ),
    target="target",
    payload="input",
)

# Common batch wrappers: the Multicall3 contract, smart wallets, and contracts that call themselves.
_CALL_FIELDS = (
    Param("target", "address"),
    Param("allowFailure", "bool"),
    Param("callData", "bytes"),
)
_RESULT_FIELDS = (Param("success", "bool"), Param("returnData", "bytes"))
_CALLS = Param("calls", "tuple[]", components=_CALL_FIELDS)
_RESULTS = Param("results", "tuple[]", components=_RESULT_FIELDS)
_TARGETS = Param("targets", "address[]")
_PAYLOADS = Param("data", "bytes[]")
AGGREGATE = Wrapper(
    Entry.declare(-1, "batch", "write", "aggregate3", [_CALLS], [_RESULTS]),
    "calls.target",
    "calls.callData",
)
EXECUTE_BATCH = Wrapper(
    Entry.declare(-1, "batch", "write", "executeBatch", [_TARGETS, _PAYLOADS]),
    "targets",
    "data",
)
MULTICALL = Wrapper(
    Entry.declare(-1, "batch", "write", "multicall", [_PAYLOADS]), None, "data"
)
COMMON_WRAPPERS = (RELAY, AGGREGATE, EXECUTE_BATCH, MULTICALL)


def _index_by_selector(wrappers: Sequence[Wrapper]) -> dict[str, Wrapper]:
    return {wrapper.function.sig_hash: wrapper for wrapper in reversed(wrappers)}


def _extract_inner_calls(
    outer_calls: DataFrame, wrappers: Sequence[Wrapper]
) -> DataFrame:
    """Recursively extract all calls nested in `outer_calls`. The query terminates because inputs shrink at each level."""
    by_selector = _index_by_selector(wrappers)
    is_wrapper = is_one_of(calls.SELECTOR_SQL, by_selector)
    is_decodable = case_by(
        calls.SELECTOR_SQL,
        {
            key: _INPUT.holds(get_param_types(w.function.params))
            for key, w in by_selector.items()
        },
    )
    inner_calls = case_by(
        calls.SELECTOR_SQL, {key: w.calls_made() for key, w in by_selector.items()}
    )
    passthrough_columns = ", ".join(
        f"`{name}`"
        for name in outer_calls.columns
        if name not in ("path", "trace", "input")
    )
    # Decode in a single step: each additional step with the decoder would consume more analyser iterations.
    query = f"""
        WITH RECURSIVE found AS (
            SELECT * FROM {{sent}} WHERE {is_wrapper}
            UNION ALL
            SELECT {passthrough_columns}, path || array(made.target), trace || array(place), made.input FROM found
            LATERAL VIEW posexplode(IF({is_wrapper} AND {words.is_hex("input")}, IF({is_decodable}, {inner_calls}, NULL), NULL))
                each_call AS place, made)
        SELECT * FROM found WHERE size(trace) > 0"""
    return outer_calls.sparkSession.sql(query, sent=outer_calls)


def unwrap_calls(
    transactions: DataFrame,
    wrappers: Sequence[Wrapper] = (RELAY,),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct transaction and per nested call, with `depth`, `target`, `path`, `trace` and `input`.

    `path` lists the lower-case targets from the transaction's own target, which may be null, down to the call's.
    `trace` holds the zero-based index within each enclosing wrapper, so it sorts calls in execution order.
    Only transactions that call a wrapper enter the recursion, and each level expands only the remaining
    wrapper calls. There is no depth or row limit, but each level costs one more Spark job. The `carried`
    columns are copied from the transaction to each of its calls.
    """
    root_columns = [
        "CAST(array(lower(to_address)) AS array<string>) AS path",
        "CAST(array() AS array<int>) AS trace",
    ]
    root_calls = transactions.selectExpr(
        *TRANSACTION_KEY, *carried, *root_columns, "input"
    ).distinct()
    with ScratchTables(transactions.sparkSession) as scratch:
        all_calls = (
            root_calls.union(scratch.result(_extract_inner_calls(root_calls, wrappers)))
            if wrappers
            else root_calls
        )
    position_columns = [
        "size(path) - 1 AS depth",
        "element_at(path, -1) AS target",
        "path",
        "trace",
    ]
    return all_calls.selectExpr(*TRANSACTION_KEY, *carried, *position_columns, "input")


def decode_wrapped_calls(
    transactions: DataFrame,
    functions: Sequence[Entry],
    wrappers: Sequence[Wrapper] = (RELAY,),
) -> DataFrame:
    """Apply `unwrap_calls` and replace each call's input with its `function_name`, `status` and `args`.

    `status` is `unknown`, `bad_hex`, `short_data`, `bad_batch` (see `Wrapper.calls_made`; `args` is still set) or `ok`,
    based on the call's own input. Only wrappers with status `ok` yield nested calls.
    """
    known_functions = [*(wrapper.function for wrapper in wrappers), *functions]
    labelled = calls.label_calls(unwrap_calls(transactions, wrappers), known_functions)
    if batches := {
        key: w.calls_made()
        for key, w in _index_by_selector(wrappers).items()
        if w.is_batch
    }:
        batch_status = (
            f"IF({case_by(calls.SELECTOR_SQL, batches)} IS NULL, 'bad_batch', 'ok')"
        )
        status = f"IF(status = 'ok' AND {is_one_of(calls.SELECTOR_SQL, batches)}, {batch_status}, status)"
        labelled = labelled.withColumn("status", expr(status))
    return labelled.drop("input")


def find_function_calls(
    transactions: DataFrame, function: Entry, wrappers: Sequence[Wrapper] = (RELAY,)
) -> DataFrame:
    """Return decodable calls to `function` at any depth, with `contract` (the target), `trace`, `input` and `args`.

    `caller` is the immediate caller: the transaction sender for a top-level call, otherwise the enclosing wrapper.
    """
    all_calls = unwrap_calls(transactions, wrappers, carried=["from_address"])
    decoded_calls = calls.decode_calls(all_calls, [function]).filter(
        col("status") == "ok"
    )
    caller = "IF(depth = 0, lower(from_address), path[depth - 1]) AS caller"
    return decoded_calls.selectExpr(
        *TRANSACTION_KEY, "target AS contract", "trace", caller, "input", "args"
    )
