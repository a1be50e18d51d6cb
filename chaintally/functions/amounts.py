"""Exact arithmetic on token amounts, which can exceed Spark's 38-digit decimal precision.

Amounts are stored as decimal strings and parsed into a struct of three decimal limbs representing
`high * BASE**2 + mid * BASE + low`. Each limb starts with 26 digits and has a precision of 38, so
Spark's built-in `sum` can aggregate limbs independently, with map-side aggregation, over at least
10**12 rows per group. Carries are only propagated when a result is compared or formatted.

Most amounts fit in `low`. Their other limbs are null, which is treated as 0 and avoids decimal arithmetic.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from chaintally.functions.sqltext import ascii_slice, let
from chaintally.functions.words import strip_leading_zeros

LIMBS = ("high", "mid", "low")
LIMB_DIGITS = 26
LIMB_TYPE = "decimal(38,0)"
BASE = 10**LIMB_DIGITS
TYPE = f"struct<high:{LIMB_TYPE},mid:{LIMB_TYPE},low:{LIMB_TYPE}>"


def _struct_sql(limbs: Iterable[str | int]) -> str:
    fields = (
        f"'{name}', CAST({sql} AS {LIMB_TYPE})"
        for name, sql in zip(LIMBS, limbs, strict=True)
    )
    return f"named_struct({', '.join(fields)})"


def _limbs_sql(digits: str) -> list[str]:
    one_limb, two_limbs = LIMB_DIGITS, 2 * LIMB_DIGITS
    length = f"octet_length({digits})"
    return [
        f"IF({length} > {two_limbs}, {ascii_slice(digits, 1, f'{length} - {two_limbs}')}, NULL)",
        f"IF({length} > {one_limb}, {ascii_slice(digits, -two_limbs, one_limb)}, NULL)",
        f"IF({length} > {one_limb}, {ascii_slice(digits, -one_limb)}, {digits})",
    ]


def _divmod_sql(limb: str) -> str:
    """Return SQL that floor-divides a limb by BASE, as a struct of quotient (`carry`) and remainder (`rest`).

    Using `floor` is ten times as fast as decimal division. BASE is added to a negative limb first,
    so that flooring cannot overflow 38 digits.
    """
    carry = f"CAST(whole * 1E-{LIMB_DIGITS}BD AS bigint) - IF(limb < 0, 1, 0)"
    adjusted_limb = f"IF(limb < 0, limb + {BASE}, limb)"
    result = f"named_struct('carry', {carry}, 'rest', {adjusted_limb} - whole)"
    return let(
        "limb", limb, let("whole", f"floor({adjusted_limb}, -{LIMB_DIGITS})", result)
    )


def _propagate_carries_sql(amount: str) -> str:
    """Return SQL that propagates carries so that `mid` and `low` are in [0, BASE) and `high` holds the sign."""
    limbs = _struct_sql(
        [f"coalesce({amount}.high, 0) + middle.carry", "middle.rest", "lowest.rest"]
    )
    mid_divmod = _divmod_sql(f"coalesce({amount}.mid, 0) + lowest.carry")
    return let("lowest", _divmod_sql(f"{amount}.low"), let("middle", mid_divmod, limbs))


def _text_sql(amount: str) -> str:
    def format_limbs(high: str, mid: str, low: str) -> str:
        padded = ", ".join(
            f"lpad(CAST({limb} AS string), {LIMB_DIGITS}, '0')" for limb in (mid, low)
        )
        return strip_leading_zeros(f"concat(CAST({high} AS string), {padded})")

    # Get a negative number's magnitude by subtracting it from 0 limb by limb, borrowing at the first non-zero limb.
    magnitude = format_limbs(
        "IF(n.mid = 0 AND n.low = 0, 0, -1) - n.high",
        f"IF(n.low = 0, IF(n.mid = 0, 0, {BASE}), {BASE - 1}) - n.mid",
        f"IF(n.low = 0, 0, {BASE}) - n.low",
    )
    signed_text = f"IF(n.high < 0, concat('-', {magnitude}), {format_limbs('n.high', 'n.mid', 'n.low')})"
    return let("n", _propagate_carries_sql(amount), signed_text)


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def _build_limb_struct(build_limb: Callable[[str], Column]) -> Column:
    return struct(*(build_limb(limb).alias(limb) for limb in LIMBS))


def _is_wide(amount: Column) -> Column:
    return (amount["high"] != 0) | (amount["mid"] != 0)


def _apply_sql(build_sql: Callable[[str], str], amount: Column) -> Column:
    return call_function(
        "transform", array(amount), expr(f"wide -> {build_sql('wide')}")
    )[0]


def constant(value: int) -> Column:
    """Return a normalized amount literal."""
    return expr(_struct_sql([value // BASE**2, value // BASE % BASE, value % BASE]))


def zero() -> Column:
    """Return 0 as a normalized amount."""
    return constant(0)


def parse(col_name: str) -> Column:
    """Parse a column of unsigned decimal strings into amounts."""
    return expr(_struct_sql(_limbs_sql(f"`{col_name}`")))


def parse_signed(col_name: str) -> Column:
    """Parse a column of integers, or of decimal strings with an optional minus sign, into amounts."""
    string_sql = f"CAST(`{col_name}` AS string)"
    sign = f"IF(startswith({string_sql}, '-'), '-', '')"
    return expr(
        _struct_sql(
            f"concat({sign}, {limb})"
            for limb in _limbs_sql(f"replace({string_sql}, '-')")
        )
    )


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null `amount` to 0."""
    return coalesce(amount, zero())


def multiply(amount: Column | str, factor: Column | int) -> Column:
    """Multiply `amount` by a small integer. Also use this to negate, as Spark's unary minus keeps only 34 digits."""
    amount = _to_column(amount)
    return _build_limb_struct(lambda limb: amount[limb] * factor)


def add(left: Column | str, right: Column | str) -> Column:
    """Return `left + right`, treating null as 0."""
    left, right, zero_limb = _to_column(left), _to_column(right), lit(0)
    return _build_limb_struct(
        lambda limb: coalesce(left[limb], zero_limb) + coalesce(right[limb], zero_limb)
    )


def subtract(left: Column | str, right: Column | str) -> Column:
    """Return `left - right`, treating null as 0."""
    left, right, zero_limb = _to_column(left), _to_column(right), lit(0)
    return _build_limb_struct(
        lambda limb: coalesce(left[limb], zero_limb) - coalesce(right[limb], zero_limb)
    )


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts per group, or per window if `over` is given. Nulls are ignored and an empty sum is 0."""
    amount = _to_column(amount)

    def sum_limb(limb: str) -> Column:
        summed = F.sum(amount[limb]) if over is None else F.sum(amount[limb]).over(over)
        return coalesce(summed, lit(0)) if limb == "low" else summed

    return _build_limb_struct(sum_limb)


def normalize(amount: Column | str) -> Column:
    """Return the canonical form of `amount`, whose struct ordering and equality are numeric. Null becomes 0."""
    amount, zero_limb = _to_column(amount), lit(0).cast(LIMB_TYPE)
    needs_carry = _is_wide(amount) | ~amount["low"].between(0, Decimal(BASE - 1))
    single_limb = _build_limb_struct(
        lambda limb: coalesce(amount[limb], zero_limb) if limb == "low" else zero_limb
    )
    return when(needs_carry, _apply_sql(_propagate_carries_sql, amount)).otherwise(
        single_limb
    )


def _compare_with_zero(
    amount: Column | str, compare: Callable[[Column, Column], Column]
) -> Column:
    amount = _to_column(amount)
    wide_result = compare(_apply_sql(_propagate_carries_sql, amount), zero())
    return when(_is_wide(amount), wide_result).otherwise(compare(amount["low"], lit(0)))


def is_zero(amount: Column | str) -> Column:
    """Check whether `amount` is 0."""
    return _compare_with_zero(amount, operator.eq)


def is_positive(amount: Column | str) -> Column:
    """Check whether `amount` is greater than 0."""
    return _compare_with_zero(amount, operator.gt)


def is_negative(amount: Column | str) -> Column:
    """Check whether `amount` is less than 0."""
    return _compare_with_zero(amount, operator.lt)


def text(amount: Column | str) -> Column:
    """Format `amount` as a full-precision decimal string without leading zeros."""
    amount = _to_column(amount)
    return when(_is_wide(amount), _apply_sql(_text_sql, amount)).otherwise(
        amount["low"].cast("string")
    )


def to_double(amount: Column | str) -> Column:
    """Convert `amount` to the nearest double."""
    return text(amount).cast("double")


def double_sql(amount: str) -> str:
    """Return the SQL equivalent of `to_double`."""
    return f"double(IF({amount}.high != 0 OR {amount}.mid != 0, {_text_sql(amount)}, string({amount}.low)))"


def as_text(rows: DataFrame) -> DataFrame:
    """Convert every amount column in a DataFrame to a decimal string."""
    return rows.withColumns(
        {name: text(name) for name, sql_type in rows.dtypes if sql_type == TYPE}
    )
