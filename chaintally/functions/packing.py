"""SQL text that reads and writes ABI-packed values, which are exchanged in text form."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from chaintally.functions import words
from chaintally.functions.abi_types import (
    BYTE_STRINGS,
    FIXED_BYTES,
    INT_BITS,
    UINT_BITS,
    AbiType,
)
from chaintally.functions.sqltext import ascii_slice, let, literal
from chaintally.functions.words import ADDRESS_DIGITS, WORD_BYTES, WORD_DIGITS

# Gives SQL for a value of some type whose content starts at a byte position. The depth keeps variable names apart.
Reader = Callable[[AbiType, str, int], str]


def decode_word(abi_type: AbiType, word: str) -> str:
    """The text form of a one-word value. Any other type in one word is only its hash."""
    if abi_type.kind == "address":
        return f"concat('0x', lower({ascii_slice(word, -ADDRESS_DIGITS)}))"
    if abi_type.kind == "bool":
        return f"IF({words.fits_in_digits(word, 0)}, 'false', 'true')"
    if abi_type.kind in UINT_BITS:
        return words.word_to_decimal(word)
    if abi_type.kind in INT_BITS:
        return words.signed_word_to_decimal(word)
    size = FIXED_BYTES.get(abi_type.kind, WORD_BYTES)
    return f"concat('0x', lower({word if size == WORD_BYTES else ascii_slice(word, 1, 2 * size)}))"


@dataclass(frozen=True)
class AbiDecoder:
    """The values packed in the hex string `source`, after its first `prefix` characters."""

    source: str
    prefix: int = len("0x")

    def holds(self, types: Sequence[AbiType]) -> str:
        """Whether no value, offset or length of these types reaches past the end."""
        return self._holds_all(types, "0", 0)

    def values(self, types: Sequence[AbiType]) -> list[str]:
        """Each value as a column of its type, valid where `holds` is true."""
        return self._members(self._value, types, "0", 0)

    def read(self, types: Sequence[AbiType]) -> list[str]:
        """The text form of each value, valid where `holds` is true."""
        return list(map(AbiType.to_text, types, self.values(types)))

    @property
    def _size(self) -> str:
        return f"((octet_length({self.source}) - {self.prefix}) DIV 2)"

    def _digits(self, offset: str, size: int | str = WORD_BYTES) -> str:
        return ascii_slice(
            self.source, f"{self.prefix + 1} + 2 * ({offset})", f"2 * ({size})"
        )

    def _count_at(self, offset: str) -> str:
        """An offset or length. One beyond the payload becomes its size: still too far, but safe to add."""
        word = self._digits(offset)
        number = f"TRY_CAST(conv({ascii_slice(word, -8)}, 16, 10) AS bigint)"
        return (
            f"least(IF({words.fits_in_digits(word, 8)}, {number}, NULL), {self._size})"
        )

    def _member(
        self, reader: Reader, abi_type: AbiType, base: str, slot: int | str, depth: int
    ) -> str:
        """Apply `reader` to the member of a tuple or array at `base` whose head is `slot` bytes in."""
        head, start = f"{base} + {slot}", f"_start{depth}"
        if not abi_type.is_dynamic:
            return reader(abi_type, head, depth + 1)
        return let(
            start,
            f"{base} + {self._count_at(head)}",
            reader(abi_type, start, depth + 1),
        )

    def _members(
        self, reader: Reader, types: Sequence[AbiType], base: str, depth: int
    ) -> list[str]:
        slots = accumulate((member.head_bytes for member in types), initial=0)
        return [
            self._member(reader, member, base, slot, depth)
            for member, slot in zip(types, slots, strict=False)
        ]

    def _array_layout(self, array: AbiType, start: str) -> tuple[int | str, str]:
        """An array's length, and where its elements begin."""
        return (
            (array.length, start)
            if array.length
            else (self._count_at(start), f"{start} + {WORD_BYTES}")
        )

    def _elements(self, reader: Reader, array: AbiType, start: str, depth: int) -> str:
        (length, base), index = self._array_layout(array, start), f"_index{depth}"
        each = self._member(
            reader, array.element, base, f"{index} * {array.element.head_bytes}", depth
        )
        return f"transform(array_repeat(0, int({length})), (_zero{depth}, {index}) -> {each})"

    def _holds_all(self, types: Sequence[AbiType], base: str, depth: int) -> str:
        heads = f"{base} + {sum(member.head_bytes for member in types)} <= {self._size}"
        tails = zip(
            types, self._members(self._holds_content, types, base, depth), strict=True
        )
        return f"({' AND '.join([heads, *(check for member, check in tails if member.is_dynamic)])})"

    def _holds_content(self, abi_type: AbiType, start: str, depth: int) -> str:
        if not abi_type.is_dynamic:
            return "true"
        if abi_type.fields:
            return self._holds_all(
                [field for _, field in abi_type.fields], start, depth
            )
        if abi_type.kind in BYTE_STRINGS:
            return f"{start} + {WORD_BYTES} + {self._count_at(start)} <= {self._size}"
        length, base = self._array_layout(abi_type, start)
        heads = f"{base} + {length} * {abi_type.element.head_bytes}L <= {self._size}"
        if not abi_type.element.is_dynamic:
            return heads
        checks = self._elements(self._holds_content, abi_type, start, depth)
        return f"IF({heads}, NOT array_contains({checks}, false), false)"

    def _value(self, abi_type: AbiType, start: str, depth: int) -> str:
        if abi_type.element:
            return self._elements(self._value, abi_type, start, depth)
        if abi_type.fields:
            names, types = zip(*abi_type.fields, strict=True)
            values = zip(
                names, self._members(self._value, types, start, depth), strict=True
            )
            return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in values)})"
        if abi_type.is_word:
            return abi_type.from_text(decode_word(abi_type, self._digits(start)))
        content = self._digits(f"{start} + {WORD_BYTES}", self._count_at(start))
        if abi_type.kind == "string":
            return f"make_valid_utf8(CAST(unhex({content}) AS string))"
        return f"concat('0x', lower({content}))"


def is_valid(abi_type: AbiType, text: str) -> str:
    """Whether `text` is the text form of a value of this type, with hex in either case. Never null."""
    return _is_valid(abi_type, abi_type.from_text(text, flags="string"), 0)


def _is_valid(abi_type: AbiType, value: str, depth: int) -> str:
    kind, item = abi_type.kind, f"_item{depth}"
    if abi_type.element:
        right_length = (
            f"array_size({value}) = {abi_type.length}" if abi_type.length else "true"
        )
        elements = (
            f"forall({value}, {item} -> {_is_valid(abi_type.element, item, depth + 1)})"
        )
        return f"coalesce({right_length} AND {elements}, false)"
    if abi_type.fields:
        return " AND ".join(
            _is_valid(field, f"{value}.`{name}`", depth)
            for name, field in abi_type.fields
        )
    if kind in UINT_BITS:
        return words.is_uint(value, UINT_BITS[kind])
    if kind in INT_BITS:
        return words.is_int(value, INT_BITS[kind])
    if kind in FIXED_BYTES:
        return words.is_hex(value, 2 * FIXED_BYTES[kind])
    return {
        "address": words.is_hex(value, ADDRESS_DIGITS),
        "bytes": words.is_hex(value),
        "bool": f"coalesce({value} IN ('true', 'false'), false)",
        "string": f"({value} IS NOT NULL)",
    }[kind]


def abi_encode(types: Sequence[AbiType], texts: Sequence[str]) -> list[str]:
    """The pieces of lower-case hex that hold valid `texts`: a head for each, then the dynamic contents."""
    values = [
        abi_type.from_text(text, flags="string")
        for abi_type, text in zip(types, texts, strict=True)
    ]
    return _encode_values(types, values, 0)


def _encode_values(
    types: Sequence[AbiType], values: Sequence[str], depth: int
) -> list[str]:
    heads, tails = [], []
    offset = str(sum(abi_type.head_bytes for abi_type in types))
    for abi_type, value in zip(types, values, strict=True):
        if abi_type.is_dynamic:
            heads.append(_encode_count(offset))
            tails.append(_encode_content(abi_type, value, depth))
            offset += f" + octet_length({tails[-1]}) DIV 2"
        else:
            heads.append(_encode_content(abi_type, value, depth))
    return heads + tails


def _encode_count(count: str) -> str:
    return f"lpad(lower(hex({count})), {WORD_DIGITS}, '0')"


def _encode_content(abi_type: AbiType, value: str, depth: int) -> str:
    if abi_type.element:
        return _encode_array(abi_type, value, depth)
    if abi_type.fields:
        names, types = zip(*abi_type.fields, strict=True)
        return f"concat({', '.join(_encode_values(types, [f'{value}.`{name}`' for name in names], depth))})"
    if abi_type.kind in UINT_BITS:
        return words.decimal_to_word(value)
    if abi_type.kind in INT_BITS:
        return words.signed_decimal_to_word(value)
    if abi_type.kind == "bool":
        return _encode_count(f"IF({value} = 'true', 1, 0)")
    digits = f"lower({f'hex({value})' if abi_type.kind == 'string' else ascii_slice(value, 3)})"
    if abi_type.is_word:
        return f"{'lpad' if abi_type.kind == 'address' else 'rpad'}({digits}, {WORD_DIGITS}, '0')"
    size = f"octet_length({digits})"
    return f"concat({_encode_count(f'{size} DIV 2')}, {digits}, repeat('0', pmod(-{size}, {WORD_DIGITS})))"


def _encode_array(array: AbiType, value: str, depth: int) -> str:
    item = f"_item{depth}"
    contents = f"transform({value}, {item} -> {_encode_content(array.element, item, depth + 1)})"
    length = "''" if array.length else _encode_count(f"array_size({value})")
    offsets = f"""aggregate(
        _contents,
        named_struct('next', {WORD_BYTES}L * array_size(_contents), 'words', ''),
        (done, content) -> named_struct(
            'next', done.next + octet_length(content) DIV 2, 'words', concat(done.words, {_encode_count("done.next")})),
        done -> done.words)"""
    heads = offsets if array.element.is_dynamic else "''"
    return let(
        "_contents", contents, f"concat({length}, {heads}, array_join(_contents, ''))"
    )
