"""Filter, route and decode logs.

A *log* DataFrame has the envelope columns, `topics` and `data`. Decoded events have two formats: *stacked*,
where all event types share `event_name` and a string array `params`, and *typed*, with a single
event type and one column per parameter. Decoding never shuffles and also works on streaming DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from chaintally.abi import Entry, index_by_hash
from chaintally.functions import words
from chaintally.functions.abi_types import AbiType
from chaintally.functions.log_sql import LogSql
from chaintally.functions.names import snake_case
from chaintally.functions.sqltext import ascii_slice, let, literal, string_array_by
from chaintally.operators.contracts import ContractSet
from chaintally.schemas import ENVELOPE

log = logging.getLogger(__name__)


def normalize_raw_logs(raw_logs: DataFrame) -> DataFrame:
    """Normalize logs from a flat export: lowercase the contract address and convert the block time to a timestamp."""
    derived_cols = {
        "contract": lower("address"),
        "block_time": timestamp_seconds("block_timestamp"),
    }
    return raw_logs.withColumns(derived_cols).select(*ENVELOPE, "topics", "data")


def is_known_event(events: Sequence[Entry]) -> Column:
    """Return whether a log's first topic matches one of `events`. Never null."""
    return expr(f"coalesce({LogSql(events).matches()}, false)")


def fault(events: Sequence[Entry]) -> Column:
    """Return the reason a known log cannot be decoded, or null if it is valid.

    Reports the first failure among `topic_count` (not the number of indexed parameters plus one), `bad_hex`
    (a topic is not one word, or the data is not whole bytes) and `short_data` (a value is out of bounds).
    """
    return expr(LogSql(events).fault())


def route(logs: DataFrame, events: Sequence[Entry]) -> DataFrame:
    """Keep the known logs and add the `entry_id` and `event_name` of the first event matching their topic."""
    sql = LogSql(events)
    return logs.filter(sql.matches()).withColumns(
        {
            "entry_id": expr(sql.per_event(lambda event: str(event.entry_id))).cast(
                "long"
            ),
            "event_name": expr(sql.per_event(lambda event: literal(event.name))).cast(
                "string"
            ),
        }
    )


def try_decode(logs: DataFrame, events: Sequence[Entry]) -> DataFrame:
    """Decode known logs to stacked format. Valid logs get `params`; rejected ones get `reason`, `topics` and `data`."""
    is_rejected = col("reason").isNotNull()
    output_cols = {
        "params": when(~is_rejected, expr(LogSql(events).params())),
        "topics": when(is_rejected, col("topics")),
        "data": when(is_rejected, col("data")),
    }
    return (
        route(logs, events).withColumn("reason", fault(events)).withColumns(output_cols)
    )


def decode(logs: DataFrame, events: Sequence[Entry]) -> DataFrame:
    """Decode logs matching `events` to stacked format, dropping malformed ones."""
    decodable = route(logs, events).filter(fault(events).isNull())
    return decodable.withColumn("params", expr(LogSql(events).params())).drop(
        "topics", "data"
    )


def decode_event(logs: DataFrame, event: Entry) -> DataFrame:
    """Decode logs matching `event` to typed format, dropping malformed ones."""
    passthrough_cols = [name for name in logs.columns if name not in ("topics", "data")]
    return decode(logs, [event]).selectExpr(*passthrough_cols, *typed_params_sql(event))


def rejects(logs: DataFrame, events: Sequence[Entry]) -> DataFrame:
    """Return the known logs that fail to decode, with the rejection `reason`."""
    return (
        route(logs, events)
        .withColumn("reason", fault(events))
        .filter("reason IS NOT NULL")
    )


def report_rejects(rejected: DataFrame) -> None:
    """Log a warning with the number of rejected logs per event and reason, if there are any."""
    if counts := rejected.groupBy("event_name", "reason").count().collect():
        summary = ", ".join(
            f"{event_name} {reason}: {count}"
            for event_name, reason, count in sorted(counts)
        )
        log.warning("setting aside logs that cannot be decoded (%s)", summary)


def typed_params_sql(event: Entry) -> list[str]:
    """Build SQL expressions that select the typed columns of `event` from a stacked DataFrame."""
    columns = enumerate(event.columns.items())
    return [
        f"{param.stored_type.from_text(f'params[{index}]')} AS `{name}`"
        for index, (name, param) in columns
    ]


def stacked_params_sql(events: Sequence[Entry]) -> str:
    """Build SQL for `params` from the typed columns of one event, or of several distinguished by `event_name`."""
    params_by_event = {
        event.name: [
            param.stored_type.to_text(f"`{name}`")
            for name, param in event.columns.items()
        ]
        for event in events
    }
    return f"{string_array_by('event_name', params_by_event)} AS params"


def _path_values_sql(abi_type: AbiType, value: str, path: str, depth: int) -> str:
    """Build SQL that recursively flattens a typed value into an array of (`path`, `value`) structs."""
    if abi_type.fields:
        field_exprs = (
            _path_values_sql(
                field,
                f"{value}.`{name}`",
                f"concat({path}, {literal(f'.{name}')})",
                depth,
            )
            for name, field in abi_type.fields
        )
        return f"concat({', '.join(field_exprs)})"
    output_value = f"array_size({value})" if abi_type.element else value
    entry_sql = f"array(named_struct('path', {path}, 'value', string({output_value})))"
    if not abi_type.element:
        return entry_sql
    item, index = f"_item{depth}", f"_index{depth}"
    element_sql = _path_values_sql(
        abi_type.element, item, f"concat({path}, '.', {index})", depth + 1
    )
    return f"concat({entry_sql}, flatten(transform({value}, ({item}, {index}) -> {element_sql})))"


def to_long_format(typed_events: DataFrame, event: Entry) -> DataFrame:
    """Flatten typed events to one row per scalar or array at any depth, with a `path` like `actions.0.target` and a `value`.

    The row for an array holds its length. Tuples have no row of their own.
    """
    param_exprs = [
        _path_values_sql(
            param.stored_type, f"`{name}`", literal(snake_case(param.name) or name), 0
        )
        for name, param in event.columns.items()
    ]
    entries_sql = (
        f"concat({', '.join(param_exprs)})"
        if param_exprs
        else "CAST(NULL AS array<struct<path: string, value: string>>)"
    )
    return typed_events.selectExpr(
        *ENVELOPE, f"{literal(event.name)} AS event_name", f"inline({entries_sql})"
    )


def to_stacked_format(
    typed_events: DataFrame, event: Entry, *extra_exprs: str
) -> DataFrame:
    """Convert typed rows of `event` to stacked format, appending any SQL expressions in `extra_exprs`."""
    passthrough_cols = [
        name for name in typed_events.columns if name not in event.columns
    ]
    return typed_events.selectExpr(
        f"{literal(event.name)} AS event_name",
        *passthrough_cols,
        stacked_params_sql([event]),
        *extra_exprs,
    )


def prune_nested(
    blocks: DataFrame, events: Sequence[Entry], contracts: ContractSet | None = None
) -> DataFrame:
    """Filter each block's `logs` array to known events from `contracts`, preserving all blocks and the log order.

    Blocks are scanned once. Only a large contract list needs a shuffle, to regroup the logs after the join.
    """
    matches = LogSql(events, "log").matches()
    known_logs = expr(f"filter(coalesce(logs, array()), log -> {matches})")
    if contracts is None:
        return blocks.withColumn("logs", known_logs)
    if contracts.few is not None:
        return blocks.withColumn(
            "logs",
            F.filter(
                known_logs,
                lambda log_entry: contracts.contains(lower(log_entry["address"])),
            ),
        )
    header_cols = blocks.drop("logs").columns
    selected_log = when(
        isnotnull("log") & (isnull("_listed") == contracts.inverted),
        struct("place", "log"),
    )
    return (
        blocks.select(*header_cols, posexplode_outer(known_logs).alias("place", "log"))
        .join(
            contracts.listed.distinct().toDF("_listed"),
            lower("log.address") == col("_listed"),
            "left",
        )
        .groupBy(*header_cols)
        .agg(sort_array(collect_list(selected_log))["log"].alias("logs"))
    )


def decode_nested(
    blocks: DataFrame, events: Sequence[Entry], contracts: ContractSet | None = None
) -> DataFrame:
    """Replace each block's `logs` with one array of decoded logs per event, preserving the log order."""
    event_arrays = {}
    for event in sorted(index_by_hash(events).values(), key=events.index):
        sql = LogSql([event], "log")
        decodable = f"filter(logs, log -> {sql.matches()} AND {sql.fault()} IS NULL)"
        decoded = f"""named_struct(
            'log_index', log.logIndex, 'contract', lower(log.address),
            'transaction_hash', log.transactionHash, 'params', {sql.params()})"""
        event_arrays[snake_case(event.name)] = expr(
            f"transform({decodable}, log -> {decoded})"
        )
    return (
        prune_nested(blocks, events, contracts).withColumns(event_arrays).drop("logs")
    )


def extract_data_words(logs: DataFrame) -> DataFrame:
    """Deduplicate logs and explode well-formed `data` into one row per complete word, as a decimal string."""
    last_word_index = f"int((octet_length(data) - 2) DIV {words.WORD_DIGITS}) - 1"
    word = ascii_slice("data", f"3 + position * {words.WORD_DIGITS}", words.WORD_DIGITS)
    values = f"transform(sequence(0, {last_word_index}), position -> {let('word', word, words.word_to_decimal('word'))})"
    return (
        logs.filter(f"{last_word_index} >= 0 AND {words.is_hex('data')}")
        .select("block_number", "log_index", col("data").cast("binary"))
        .distinct()
        .selectExpr(
            "block_number", "log_index", f"posexplode({values}) AS (position, value)"
        )
    )
