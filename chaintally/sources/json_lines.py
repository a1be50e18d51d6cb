"""Exchange typed events with other databases as JSON Lines.

Each line contains the event parameters under their snake_case ABI names, followed by the envelope fields.
Wide integers are written as strings so that readers do not parse them as floats. Timestamps are ISO 8601 in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from chaintally.abi import KEYWORD_COLUMNS, Entry

_ENVELOPE_KEYS = {
    "contract": "contract",
    "block_number": "block_number",
    "transaction_hash": "transaction_hash",
    "block_time": "timestamp",
    "log_index": "log_index",
}
_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def _keys(event: Entry) -> dict[str, str]:
    """Map each column name to its JSON key, in output order."""
    keyword_by_column = {column: keyword for keyword, column in KEYWORD_COLUMNS.items()}
    return {
        column: keyword_by_column.get(column, column) for column in event.columns
    } | _ENVELOPE_KEYS


def write_json_lines(events_df: DataFrame, event: Entry, path: str) -> None:
    """Write typed rows of `event` to a new directory as JSON Lines."""
    renamed_df = events_df.select(
        *(col(column).alias(key) for column, key in _keys(event).items())
    )
    renamed_df.write.options(**_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, event: Entry, path: str) -> DataFrame:
    """Read an export, returning each raw `line` along with the typed columns parsed from it."""
    json_keys = _keys(event)
    schema = ", ".join(
        f"`{key}` {event.column_types[column]}" for column, key in json_keys.items()
    )
    lines_df = (
        spark.read.schema("line string")
        .text(path)
        .withColumn("row", from_json("line", schema, _OPTIONS))
    )
    return lines_df.select(
        "line", *(col("row")[key].alias(column) for column, key in json_keys.items())
    )
