"""SQL expression builders that validate hex strings and convert 32-byte words to and from decimal."""

from __future__ import annotations

from chaintally.functions.sqltext import ascii_slice, let

WORD_BYTES = 32
WORD_DIGITS = 2 * WORD_BYTES
ADDRESS_DIGITS = 40
MAX_UINT256 = str(2**256 - 1)
_HEX = "0123456789abcdef"

# Radix conversion splits large numbers into eight-digit chunks so that sums of products fit in a bigint.
_CHUNK_DIGITS = 8
_CHUNKS_PER_WORD = {16: 8, 10: 10}


def is_hex(value: str, num_digits: int | None = None) -> str:
    """Check that `value` is `0x` plus `num_digits` hex digits (by default, any whole number of bytes). Never null."""
    size = f"octet_length({value})"
    length_check = (
        f"{size} % 2 = 0" if num_digits is None else f"{size} = {num_digits + 2}"
    )
    return f"(startswith({value}, '0x') AND {length_check} AND unhex({ascii_slice(value, 3)}) IS NOT NULL)"


def strip_leading_zeros(digits: str) -> str:
    """Strip leading zeros from a decimal string, keeping at least one digit."""
    return f"regexp_replace({digits}, '^0+(?=.)', '')"


def is_uint(value: str, bits: int) -> str:
    """Check that `value` contains only ASCII digits and is less than 2**bits. Never null."""
    limit = str(2**bits)
    digits = f"TRIM(LEADING '0' FROM {value})"
    size = f"octet_length({digits})"
    in_range = (
        f"{size} < {len(limit)} OR {size} = {len(limit)} AND {digits} < '{limit}'"
    )
    return f"coalesce({value} != '' AND NOT {value} RLIKE '[^0-9]' AND ({in_range}), false)"


def is_int(value: str, bits: int) -> str:
    """Check that `value` is a decimal string that fits a two's complement integer of width `bits`. Never null."""
    magnitude = f"regexp_replace({value}, '^-', '')"
    return f"coalesce({is_uint(magnitude, bits - 1)} OR {value} RLIKE r'^-0*{2 ** (bits - 1)}\\z', false)"


def fits_in_digits(word: str, num_digits: int) -> str:
    """Check that all but the last `num_digits` hex digits of a word are zero."""
    return f"startswith({word}, '{'0' * (WORD_DIGITS - num_digits)}')"


def _change_radix(digits: str, source_radix: int, target_radix: int) -> str:
    """Convert a number below 2**256 from `source_radix` to zero-padded digits in `target_radix`.

    Uses long multiplication: each source chunk is multiplied by its place value, precomputed as chunks in
    the target radix. The columns are then summed with carry propagation, least significant first.
    """
    num_chunks = _CHUNKS_PER_WORD[source_radix]
    base = target_radix**_CHUNK_DIGITS
    place_values = [
        source_radix ** (_CHUNK_DIGITS * position) for position in range(num_chunks)
    ]

    def sum_column(index: int) -> str:
        factors = enumerate(value // base**index % base for value in place_values)
        return (
            " + ".join(
                f"chunk[{position}] * {factor}L"
                for position, factor in factors
                if factor
            )
            or "0L"
        )

    chunk = ascii_slice("padded", f"place * -{_CHUNK_DIGITS}", _CHUNK_DIGITS)
    chunk_value = f"TRY_CAST({f'conv({chunk}, 16, 10)' if source_radix == 16 else chunk} AS bigint)"
    padded = f"concat('{'0' * _CHUNK_DIGITS * num_chunks}', {digits})"
    little_endian_chunks = let(
        "padded",
        padded,
        f"transform(sequence(1, {num_chunks}), place -> {chunk_value})",
    )
    output_chunk = (
        f"{'hex' if target_radix == 16 else 'string'}((sum + done.carry) % {base}L)"
    )
    result = f"""aggregate(
        array({", ".join(map(sum_column, range(_CHUNKS_PER_WORD[target_radix])))}),
        named_struct('carry', 0L, 'digits', ''),
        (done, sum) -> named_struct(
            'carry', (sum + done.carry) DIV {base}L,
            'digits', concat(lpad({output_chunk}, {_CHUNK_DIGITS}, '0'), done.digits)),
        done -> done.digits)"""
    return let("chunk", little_endian_chunks, result)


def word_to_decimal(word: str) -> str:
    """Convert an unsigned big-endian word of 64 hex digits to a decimal string."""
    high, low = (f"conv({ascii_slice(word, start, 16)}, 16, 10)" for start in (33, 49))
    combined = f"CAST({high} AS bigint) * {2**64} + CAST({low} AS decimal(20,0))"
    return f"""CASE
        WHEN {fits_in_digits(word, 16)} THEN {low}
        WHEN {fits_in_digits(word, 31)} THEN CAST({combined} AS string)
        WHEN {word} = '{"f" * WORD_DIGITS}' THEN '{MAX_UINT256}'
        ELSE TRIM(LEADING '0' FROM {_change_radix(word, 16, 10)}) END"""


def decimal_to_word(digits: str) -> str:
    """Convert an unsigned decimal string below 2**256 to 64 lowercase hex digits."""
    fast_path = f"lpad(conv({digits}, 10, 16), {WORD_DIGITS}, '0')"
    return f"lower(IF(octet_length({digits}) < 20, {fast_path}, {_change_radix(digits, 10, 16)}))"


def _negate_word(word: str) -> str:
    """Return the two's complement of a lowercase word: negate the lowest nonzero digit and invert those above it."""
    inverted = f"translate({ascii_slice('top', 1, 'octet_length(top) - 1')}, '{_HEX}', '{_HEX[::-1]}')"
    negated = f"translate({ascii_slice('top', -1)}, '{_HEX[1:]}', '{_HEX[:0:-1]}')"
    return let(
        "top",
        f"TRIM(TRAILING '0' FROM {word})",
        f"rpad(concat({inverted}, {negated}), {WORD_DIGITS}, '0')",
    )


def signed_word_to_decimal(word: str) -> str:
    """Convert a two's complement word to a signed decimal string."""
    magnitude = let(
        "magnitude",
        f"IF(signed < '8', signed, {_negate_word('signed')})",
        word_to_decimal("magnitude"),
    )
    return let(
        "signed", f"lower({word})", f"concat(IF(signed < '8', '', '-'), {magnitude})"
    )


def signed_decimal_to_word(text: str) -> str:
    """Convert a signed decimal string to a two's complement word. Inverse of `signed_word_to_decimal`."""
    magnitude = decimal_to_word(f"TRIM(LEADING '-' FROM {text})")
    return let(
        "magnitude",
        magnitude,
        f"IF(startswith({text}, '-'), {_negate_word('magnitude')}, magnitude)",
    )
