"""SQL functions for math on amounts (see `sql_amounts`) and conversion to and from on-chain and display formats.

    word_at(data, n)              word at zero-based index n of hex data; null if the data is too short or not hex
    amount_from_hex(hex)          parse '0x' followed by up to 64 hex digits; null for any other input
    amount_from_signed_hex(hex)   like `amount_from_hex`, for a two's complement word
    amount_to_hex(a)              encode as a word, in two's complement if negative; raises if it exceeds 256 bits
    amount_parse(text, decimals)  inverse of `amount_format`; raises on precision loss
    amount_to_double(a)           convert to the nearest double
    amount_abs(a)                 absolute value
    amount_pow(a, n)              exact power; null if n is negative
    amount_sqrt(a)                square root, rounded down; null if the amount is negative

These let SQL queries decode logs that have no event table yet and handle the fixed-point numbers that contracts use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chaintally.functions import long_arithmetic, sql_amounts, words
from chaintally.functions.sql_amounts import TYPE, from_text_once
from chaintally.functions.sqltext import ascii_slice, let
from chaintally.functions.words import WORD_DIGITS


def _define_amount_function(parameters: str, body: str) -> str:
    return f"({parameters}) RETURNS {TYPE} RETURN {from_text_once(body)}"


def _define_word_at() -> str:
    in_bounds = (
        f"n >= 0 AND octet_length(data) >= 2 + {WORD_DIGITS}L * n + {WORD_DIGITS}"
    )
    word = (
        f"'0x' || lower({ascii_slice('data', f'3 + {WORD_DIGITS} * n', WORD_DIGITS)})"
    )
    return f"(data string, n int) RETURNS string RETURN IF({in_bounds} AND {words.is_hex('data')}, {word}, NULL)"


def _define_from_hex(decimal_expr: str) -> str:
    word = f"lpad(lower(substring(written, 3)), {WORD_DIGITS}, '0')"
    is_valid_hex = rf"written RLIKE r'\A0x[0-9a-fA-F]{{1,{WORD_DIGITS}}}\z'"
    return _define_amount_function(
        "written string",
        f"IF({is_valid_hex}, {let('_word', word, decimal_expr)}, NULL)",
    )


def _define_to_hex() -> str:
    word = f"""CASE
        WHEN {words.is_uint("_x", 256)} OR {words.is_int("_x", 256)} THEN '0x' || {words.signed_decimal_to_word("_x")}
        WHEN _x IS NOT NULL THEN raise_error('wider than a word: ' || _x) END"""
    return f"(a {TYPE}) RETURNS string RETURN {let('_x', 'a.text', word)}"


def _define_parsing() -> str:
    fraction = r"regexp_extract(written, r'\.([0-9]*?)0*\z')"
    is_valid = (
        rf"written RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' AND length({fraction}) <= decimals"
    )
    digits = f"""CASE
        WHEN {is_valid} THEN substring_index(written, '.', 1) || rpad({fraction}, decimals, '0')
        WHEN written IS NOT NULL AND decimals IS NOT NULL
            THEN raise_error('not a number of at most ' || decimals || ' decimals: ' || written) END"""
    return f"(written string, decimals int) RETURNS {TYPE} RETURN amount({digits})"


def _build_definitions() -> dict[str, str]:
    pow_expr = let(
        "_x",
        "a.text",
        f"IF(_x IS NOT NULL AND n >= 0, {long_arithmetic.power('_x', 'n')}, NULL)",
    )
    sqrt_expr = let(
        "_x",
        "a.text",
        f"IF(NOT startswith(_x, '-'), {long_arithmetic.square_root('_x')}, NULL)",
    )
    return {
        "word_at": _define_word_at(),
        "amount_from_hex": _define_from_hex(words.word_to_decimal("_word")),
        "amount_from_signed_hex": _define_from_hex(
            words.signed_word_to_decimal("_word")
        ),
        "amount_to_hex": _define_to_hex(),
        "amount_parse": _define_parsing(),
        "amount_to_double": f"(a {TYPE}) RETURNS double RETURN double(a.text)",
        "amount_abs": _define_amount_function(f"a {TYPE}", "replace(a.text, '-')"),
        "amount_pow": _define_amount_function(f"a {TYPE}, n int", pow_expr),
        "amount_sqrt": _define_amount_function(f"a {TYPE}", sqrt_expr),
    }


def register_functions(spark: SparkSession, query: str | None = None) -> None:
    """Register the functions missing from the session, limited to those mentioned in `query` if given."""
    for name, definition in _build_definitions().items():
        if (
            query is None or name in query.lower()
        ) and not spark.catalog.functionExists(name):
            sql_amounts.register_functions(spark)
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
