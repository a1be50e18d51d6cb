"""Parse JSON events exported by another indexer, one object per `payload`.

Keys are normalized to snake_case, duplicate keys resolve to the last value, and integers keep full precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)

from chaintally.functions import times, words
from chaintally.functions.names import snake_case_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Validation rules that a transfer must pass to fit the table schema, in evaluation order.
_TRANSFER_RULES = {
    "contract": words.is_hex("contract", words.ADDRESS_DIGITS),
    "from": words.is_hex("`from`", words.ADDRESS_DIGITS),
    "to": words.is_hex("`to`", words.ADDRESS_DIGITS),
    "transaction_hash": words.is_hex("transaction_hash", words.WORD_DIGITS),
    "block_number": words.is_uint("block_number", 32),
    "log_index": words.is_uint("log_index", 16),
    "value": words.is_uint("value", 256),
    "timestamp": "(block_time IS NOT NULL)",
}


def _with_members(lines: DataFrame) -> DataFrame:
    """Add `members`, the payload parsed as a string map, or null unless it is exactly one JSON object."""
    # `from_json` ignores anything after the first value. To detect trailing content, append a
    # sentinel that the payload cannot predict and check that it is parsed as the next element.
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"end":"'), sentinel, lit('"}]')
    )
    parsed = lines.withColumn(
        "members",
        from_json(wrapped_payload, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    return parsed.withColumn(
        "members", when(get("members", 1)["end"] == sentinel, get("members", 0))
    )


def with_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `is_object` and one string column for each snake_case key in `field_names`."""
    lookup_cols = {
        "is_object": col("members").isNotNull(),
        "_keys": reverse(transform(map_keys("members"), snake_case_column)),
        "_values": reverse(map_values("members")),
    }

    def get_field(name: str) -> Column:
        return get("_values", array_position("_keys", name).cast("int") - 1)

    fields = {name: get_field(name) for name in field_names}
    return (
        _with_members(lines)
        .withColumns(lookup_cols)
        .withColumns(fields)
        .drop("members", "_keys", "_values")
    )


def count_key_usage(lines: DataFrame) -> DataFrame:
    """Return each top-level key with its normalized column name and the number of lines containing it."""
    return (
        _with_members(lines)
        .select(explode(array_distinct(map_keys("members"))).alias("raw_key"))
        .groupBy("raw_key")
        .agg(count("*").alias("lines"))
        .select("raw_key", snake_case_column("raw_key").alias("column_name"), "lines")
    )


def parse_line_timestamps(lines: DataFrame) -> DataFrame:
    """Parse each line's `timestamp` into a timestamp, epoch seconds and month; all null if parsing fails."""
    return (
        with_fields(lines, ["timestamp"])
        .withColumn("unix_time", times.parse_unix_time(col("timestamp")))
        .withColumn("block_time", timestamp_seconds("unix_time"))
        .select(
            "line_id",
            "block_time",
            "unix_time",
            times.utc_month("block_time").alias("month"),
        )
    )


def validate_transfers(lines: DataFrame) -> DataFrame:
    """Add the typed transfer columns and a rejection `reason` that is null only if all of them are valid."""
    parsed = with_fields(lines, list(_TRANSFER_RULES))
    rejection_cases = " ".join(
        f"WHEN NOT {rule} THEN 'bad_{name}'" for name, rule in _TRANSFER_RULES.items()
    )
    return parsed.withColumn(
        "block_time", timestamp_seconds(times.parse_unix_time(col("timestamp")))
    ).selectExpr(
        *lines.columns,
        f"CASE WHEN NOT is_object THEN 'not_an_object' {rejection_cases} END AS reason",
        "TRY_CAST(block_number AS bigint) AS block_number",
        "lower(transaction_hash) AS transaction_hash",
        "lower(contract) AS contract",
        "TRY_CAST(log_index AS int) AS log_index",
        "block_time",
        "lower(`from`) AS from_address",
        "lower(`to`) AS to_address",
        f"{words.strip_leading_zeros('value')} AS value",
    )
