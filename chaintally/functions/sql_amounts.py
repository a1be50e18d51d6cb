"""Spark SQL functions for exact arithmetic on amounts.

As plain strings, amounts would sort lexicographically ('9' after '10') and be summed as doubles. Views therefore expose
them as structs that sort and compare numerically, with the decimal string in the `text` field. `min`, `max`, `ORDER BY`,
`GROUP BY` and comparisons are exact on these structs, while Spark rejects `sum` and `+`. Use these functions instead:

    amount(x)                           convert an integer or decimal string to an amount
    amount_add, amount_sub, amount_mul  arbitrary-precision arithmetic
    amount_div, amount_mod              floor division and modulo like Python's // and %; null if the divisor is 0
    amount_format(a, decimals)          format in token units, such as '1.5'
    amount_sum(a)                       aggregate sum, with FILTER and OVER support; see `expand_sums`

`sql_numbers` adds conversions, powers and roots.

Null arguments return null. Spark does not allow SQL UDFs directly in `ORDER BY`, so alias the result and sort by that.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chaintally.functions import long_arithmetic
from chaintally.functions.sqltext import ascii_slice, let

TYPE = "struct<digits:int,inverted:string,text:string>"

# Sums split each amount into fixed-width decimal parts: wide enough for products, with headroom for 10**14 rows.
_SUM_PARTS, _PART_DIGITS = 7, 24
_PART_TYPE = "decimal(38,0)"
_TOO_WIDE_MESSAGE = (
    f"amount_sum takes amounts of at most {_SUM_PARTS * _PART_DIGITS} digits"
)

_QUOTED_OR_COMMENT = re.compile(
    r"""\br'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/""",
    re.I | re.S,
)
_COLUMN = re.compile(r"\([\w.\s]+\)")
_SUM_CALL = re.compile(r"\bamount_sum\s*(?=\()", re.I)
_SUM_CLAUSE = re.compile(r"\s*(?:(FILTER|OVER)\s*(?=\()|OVER\s+\w+)", re.I)


def from_text(text: str) -> str:
    """Convert a canonical decimal string to an amount. Negatives sort by negated length, then inverted digits."""
    is_negative = f"startswith({text}, '-')"
    size = f"octet_length({text})"
    inverted = f"IF({is_negative}, translate({text}, '0123456789', '9876543210'), '')"
    fields = f"'digits', IF({is_negative}, 1 - {size}, {size}), 'inverted', {inverted}, 'text', {text}"
    return f"IF({text} IS NULL, NULL, named_struct({fields}))"


def from_text_once(text: str) -> str:
    """Apply `from_text`, evaluating the input expression only once."""
    return let("_text", text, from_text("_text"))


def _define_operation(operation: Callable[[str, str], str]) -> str:
    """Build the signature and body of a SQL UDF for a binary operation.

    Each argument is referenced once, so nested calls do not grow exponentially when Spark inlines them.
    """
    result = let(
        "_x",
        "a.text",
        let(
            "_y",
            "b.text",
            f"IF(_x IS NULL OR _y IS NULL, NULL, {operation('_x', '_y')})",
        ),
    )
    return f"(a {TYPE}, b {TYPE}) RETURNS {TYPE} RETURN {from_text_once(result)}"


def _define_conversion() -> str:
    validated = r"IF(NOT number RLIKE r'\A-?[0-9]+\z', raise_error('not an integer: ' || number), number)"
    normalized = (
        rf"regexp_replace({validated}, r'\A-0*(?=0\z)|(?<![0-9])0+(?=[0-9])', '')"
    )
    return f"(number string) RETURNS {TYPE} RETURN {from_text_once(normalized)}"


def _define_formatting() -> str:
    digits = "lpad(replace(a.text, '-'), greatest(abs(a.digits), decimals + 1), '0')"
    with_decimal_point = f"overlay({digits} PLACING '.' FROM greatest(abs(a.digits) - decimals, 1) + 1 FOR 0)"
    trimmed = f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM {with_decimal_point}))"
    return f"(a {TYPE}, decimals int) RETURNS string RETURN IF(a.digits < 0, '-', '') || {trimmed}"


def _summand(amount: str, part_index: int) -> str:
    """Extract one decimal part of an amount, or null if the amount has too few digits.

    Plain column references skip `let` so the expression remains eligible for codegen.
    """
    if not _COLUMN.fullmatch(amount):
        return let("_amount", amount, _summand("(_amount)", part_index))
    num_digits = f"abs({amount}.digits)"
    max_digits = _SUM_PARTS * _PART_DIGITS
    digits = ascii_slice(
        f"replace({amount}.text, '-')", -_PART_DIGITS * (part_index + 1), _PART_DIGITS
    )
    value = f"CAST(IF({amount}.digits < 0, '-', '') || {digits} AS {_PART_TYPE})"
    if part_index == _SUM_PARTS - 1:
        value = f"IF({num_digits} > {max_digits}, raise_error('{_TOO_WIDE_MESSAGE}'), {value})"
    return f"IF({num_digits} > {_PART_DIGITS * part_index}, {value}, NULL)"


def _sum_of_parts(parts: str) -> str:
    zeros = f"array_repeat(0L, {_PART_DIGITS // long_arithmetic.LIMB_DIGITS} * _number)"
    limbs = let(
        "_written", "string(coalesce(_part, 0))", long_arithmetic.to_limbs("_written")
    )
    shifted = f"transform(_parts, (_part, _number) -> {zeros} || {limbs})"
    limb_sums = f"aggregate({shifted}, array(0L), (_all, _more) -> {long_arithmetic.add_columns('_all', '_more')})"
    text = let(
        "_parts",
        parts,
        f"IF(_parts[1] IS NULL, string(_parts[0]), {long_arithmetic.from_columns(limb_sums)})",
    )
    return from_text_once(text)


def register_functions(spark: SparkSession) -> None:
    """Register the amount functions as pure SQL UDFs, unless they already exist in the session."""
    definitions = {
        "amount": _define_conversion(),
        "amount_add": _define_operation(long_arithmetic.add),
        "amount_sub": _define_operation(partial(long_arithmetic.add, right_sign=-1)),
        "amount_mul": _define_operation(long_arithmetic.multiply),
        "amount_div": _define_operation(long_arithmetic.divide),
        "amount_mod": f"(a {TYPE}, b {TYPE}) RETURNS {TYPE} RETURN amount_sub(a, amount_mul(amount_div(a, b), b))",
        "amount_format": _define_formatting(),
    }
    if not spark.catalog.functionExists("amount_format"):
        for name, definition in definitions.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")


def to_sql_amounts(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert columns of canonical decimal strings (no leading zeros) to amount structs."""
    return rows.withColumns({name: expr(from_text(f"`{name}`")) for name in columns})


def as_text(df: DataFrame) -> DataFrame:
    """Convert amount columns to decimal strings and give unaliased sums short column names."""
    aliases = [f"_{index}" for index in range(len(df.columns))]
    columns = [
        f"{alias}.text" if dtype == TYPE else alias
        for alias, (_, dtype) in zip(aliases, df.dtypes, strict=True)
    ]
    names = [
        f"amount_sum_{index}" if _TOO_WIDE_MESSAGE in name else name
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(*aliases).select(*columns).toDF(*names)


def _skip_parentheses(sql: str, start: int) -> int:
    depths = accumulate({"(": 1, ")": -1}.get(char, 0) for char in sql[start:])
    return next(
        (end for end, depth in enumerate(depths, start + 1) if not depth), len(sql)
    )


def expand_sums(query: str) -> str:
    """Rewrite each `amount_sum(a)` as one `sum` per decimal part, followed by carry propagation.

    SQL UDFs cannot be aggregates. The rewritten query uses Spark's built-in `sum`, which aggregates
    map-side, so the aggregation buffer holds only a few decimals regardless of group size.
    """
    masked_query = _QUOTED_OR_COMMENT.sub(lambda match: " " * len(match[0]), query)
    if not (call := _SUM_CALL.search(masked_query)):
        return query
    call_end = end = _skip_parentheses(masked_query, call.end())
    while clause := _SUM_CLAUSE.match(masked_query, end):
        end = (
            _skip_parentheses(masked_query, clause.end()) if clause[1] else clause.end()
        )
    argument = expand_sums(query[call.end() : call_end])
    clauses = expand_sums(query[call_end:end])
    sums = ", ".join(
        f"sum({_summand(argument, part_index)}){clauses}"
        for part_index in range(_SUM_PARTS)
    )
    return (
        query[: call.start()]
        + _sum_of_parts(f"array({sums})")
        + expand_sums(query[end:])
    )
