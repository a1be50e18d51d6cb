"""The types of ABI values, and the columns and text that hold them.

In *text form*, hex is `0x` and lower case, integers are exact decimal digits, flags are `true` or
`false`, and strings stay as they are. An array of one-word values is its elements joined by commas,
and any other array or tuple is JSON.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from chaintally.functions.words import WORD_BYTES

UINT_BITS = {f"uint{bits}": bits for bits in range(8, 257, 8)}
INT_BITS = {f"int{bits}": bits for bits in range(8, 257, 8)}
FIXED_BYTES = {f"bytes{size}": size for size in range(1, WORD_BYTES + 1)}
WORD_TYPES = frozenset({"address", "bool", *UINT_BITS, *INT_BITS, *FIXED_BYTES})
BYTE_STRINGS = ("string", "bytes")

_ARRAY_PATTERN = re.compile(r"(.+)\[([1-9][0-9]*)?\]")


@dataclass(frozen=True)
class AbiType:
    """An elementary type, an `array` of `length` (or any number of) `element`s, or a `tuple` of `fields`."""

    kind: str
    element: AbiType | None = None
    length: int | None = None
    fields: tuple[tuple[str, AbiType], ...] = ()

    @classmethod
    def named(cls, name: str, fields: Sequence[tuple[str, AbiType]] = ()) -> AbiType:
        """The type that a JSON ABI calls `name`, such as `tuple[2][]`, where `fields` are those of its tuple."""
        if array := _ARRAY_PATTERN.fullmatch(name):
            return cls(
                "array",
                cls.named(array[1], fields),
                int(array[2]) if array[2] else None,
            )
        if name == "tuple" and fields:
            return cls(name, fields=tuple(fields))
        if name in WORD_TYPES or name in BYTE_STRINGS:
            return cls(name)
        raise ValueError(f"the unsupported type {name!r}")

    @property
    def is_word(self) -> bool:
        """Whether it is a single value in one word."""
        return self.kind in WORD_TYPES

    @property
    def is_dynamic(self) -> bool:
        """Whether its size varies, so that it stands behind an offset."""
        if self.element:
            return self.length is None or self.element.is_dynamic
        return self.kind in BYTE_STRINGS or any(
            field.is_dynamic for _, field in self.fields
        )

    @property
    def head_bytes(self) -> int:
        """The bytes that it takes up in place."""
        if self.is_word or self.is_dynamic:
            return WORD_BYTES
        if self.element:
            return self.length * self.element.head_bytes
        return sum(field.head_bytes for _, field in self.fields)

    def sql_type(self, flags: str = "boolean") -> str:
        """The type of its column. Integers of every width stay decimal text, as a log can fill the whole word."""
        if self.element:
            return f"array<{self.element.sql_type(flags)}>"
        if self.fields:
            return f"struct<{', '.join(f'`{name}`: {field.sql_type(flags)}' for name, field in self.fields)}>"
        return flags if self.kind == "bool" else "string"

    def to_text(self, value: str) -> str:
        """SQL for the text form of a value of `sql_type`."""
        if self.element and self.element.is_word:
            return f"array_join(CAST({value} AS array<string>), ',')"
        return (
            f"to_json({value})"
            if self.element or self.fields
            else f"CAST({value} AS string)"
        )

    def from_text(self, text: str, flags: str = "boolean") -> str:
        """SQL for the inverse of `to_text`."""
        if self.element and self.element.is_word:
            text = f"IF({text} = '', array(), split({text}, ','))"
        elif self.element or self.fields:
            return f"from_json({text}, '{self.sql_type(flags)}')"
        return f"CAST({text} AS {self.sql_type(flags)})"
