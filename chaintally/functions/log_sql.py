"""SQL expressions that match, validate and decode a log against a list of ABI events.

The first topic (topic0) identifies the event. Indexed parameters are stored in the remaining topics,
and non-indexed parameters are ABI-encoded in `data`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from chaintally.abi import Entry, index_by_hash
from chaintally.functions import words
from chaintally.functions.abi_types import AbiType
from chaintally.functions.packing import AbiDecoder, decode_word
from chaintally.functions.sqltext import (
    ascii_slice,
    case_by,
    is_one_of,
    string_array_by,
)


class LogSql:
    """SQL builder for a log whose `topics` and `data` are top-level columns or fields of the struct `log_struct`."""

    def __init__(self, events: Sequence[Entry], log_struct: str | None = None):
        self._events = index_by_hash(events)
        self._topics, self._data = (
            f"{log_struct}.{field}" if log_struct else field
            for field in ("topics", "data")
        )
        self._topic0 = self._topic(0)

    def _topic(self, index: int) -> str:
        return f"get({self._topics}, {index})"

    def matches(self) -> str:
        """Return a SQL predicate that checks topic0 against the known events. The other expressions assume a match."""
        return is_one_of(self._topic0, self._events)

    def per_event(self, build_branch: Callable[[Entry], str]) -> str:
        """Return SQL that selects the `build_branch` expression of the first event matching topic0."""
        return case_by(
            self._topic0,
            {topic: build_branch(event) for topic, event in self._events.items()},
        )

    def fault(self) -> str:
        """Return SQL for the log's validation error, or null if it can be decoded. Safe to evaluate on any input."""
        topic_count = f"size({self._topics})"
        max_topics = max(map(_topic_count, self._events.values()), default=1)
        hex_checks = [words.is_hex(self._data)] + [
            f"({topic_count} <= {index} OR {words.is_hex(self._topic(index), words.WORD_DIGITS)})"
            for index in range(1, max_topics)
        ]
        length_check = self.per_event(
            lambda event: AbiDecoder(self._data).holds(_non_indexed_types(event))
        )
        return f"""CASE
            WHEN {topic_count} != {self.per_event(lambda event: str(_topic_count(event)))} THEN 'topic_count'
            WHEN NOT ({" AND ".join(hex_checks)}) THEN 'bad_hex'
            WHEN NOT {length_check} THEN 'short_data' END"""

    def params(self) -> str:
        """Return SQL that decodes a valid log's parameters into an array of values in text form."""
        return string_array_by(
            self._topic0,
            {topic: self._values(event) for topic, event in self._events.items()},
        )

    def _values(self, event: Entry) -> list[str]:
        data_values = iter(AbiDecoder(self._data).read(_non_indexed_types(event)))
        topics = (
            ascii_slice(self._topic(index), 3)
            for index in range(1, _topic_count(event))
        )
        return [
            (
                decode_word(param.abi_type, next(topics))
                if param.indexed
                else next(data_values)
            )
            for param in event.params
        ]


def _topic_count(event: Entry) -> int:
    return 1 + sum(param.indexed for param in event.params)


def _non_indexed_types(event: Entry) -> list[AbiType]:
    return [param.abi_type for param in event.params if not param.indexed]
