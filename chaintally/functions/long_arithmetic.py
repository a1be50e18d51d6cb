"""SQL builders for arbitrary-precision arithmetic on signed decimal strings, using only built-in functions.

Numbers are split into eight-digit *limbs*, so that sums of limb products fit in a bigint. Each operation
produces *column sums*, least significant first, which may be negative or exceed the base until carries are
propagated. Arguments should be SQL variable names, since they are referenced multiple times.
"""

from __future__ import annotations

from chaintally.functions.sqltext import ascii_slice, let
from chaintally.functions.words import strip_leading_zeros

LIMB_DIGITS = 8
_BASE = f"{10**LIMB_DIGITS}L"
_DECIMAL_DIGITS = 38
# Spark's decimal division returns a scale of 6, which leaves this many integer digits.
_QUOTIENT_DIGITS = 32


def _cast_decimal(number: str) -> str:
    return f"CAST({number} AS decimal({_DECIMAL_DIGITS},0))"


def _sign(number: str) -> str:
    return f"IF(startswith({number}, '-'), -1L, 1L)"


def to_limbs(number: str, sign: str | None = None) -> str:
    """Return SQL that splits `number` into limbs, least significant first, each with `sign` or the number's sign."""
    limb = f"{sign or _sign(number)} * bigint({ascii_slice('_digits', f'-{LIMB_DIGITS} * _place', LIMB_DIGITS)})"
    positions = f"sequence(1, int((octet_length(_digits) + {LIMB_DIGITS - 1}) DIV {LIMB_DIGITS}))"
    return let(
        "_digits",
        f"replace({number}, '-')",
        f"transform({positions}, _place -> {limb})",
    )


def add_columns(left: str, right: str) -> str:
    """Return SQL that adds two arrays of column sums element-wise, without propagating carries."""
    return f"zip_with({left}, {right}, (_left, _right) -> coalesce(_left, 0L) + coalesce(_right, 0L))"


def _propagate_carries(column_sums: str) -> str:
    """Return SQL for an array of a signed leading carry followed by limbs in [0, BASE), most significant first."""
    limb = f"pmod(_done[0] + _column, {_BASE})"
    step = f"concat(array((_done[0] + _column - {limb}) DIV {_BASE}, {limb}), slice(_done, 2, size(_done)))"
    return f"aggregate({column_sums}, array(0L), (_done, _column) -> {step})"


def from_columns(column_sums: str) -> str:
    """Return SQL that converts an array of column sums to a signed decimal string."""
    padded = f"IF(_place = 0, string(_limb), lpad(string(_limb), {LIMB_DIGITS}, '0'))"
    magnitude = f"IF(_sum[0] < 0, {_propagate_carries('transform(_columns, _one -> -_one)')}, _sum)"
    digits = strip_leading_zeros(
        f"array_join(transform({magnitude}, (_limb, _place) -> {padded}), '')"
    )
    return let(
        "_columns",
        column_sums,
        let(
            "_sum",
            _propagate_carries("_columns"),
            f"concat(IF(_sum[0] < 0, '-', ''), {digits})",
        ),
    )


def add(left: str, right: str, right_sign: int = 1) -> str:
    """Return SQL for `left + right`, or `left - right` if `right_sign` is -1."""
    fits_decimal = (
        f"greatest(octet_length({left}), octet_length({right})) < {_DECIMAL_DIGITS}"
    )
    wide_result = from_columns(
        add_columns(to_limbs(left), to_limbs(right, f"{right_sign} * {_sign(right)}"))
    )
    return f"IF({fits_decimal}, string({_cast_decimal(left)} {'+' if right_sign > 0 else '-'} {_cast_decimal(right)}), {wide_result})"


def multiply(left: str, right: str) -> str:
    """Return SQL for `left * right` using long multiplication.

    A column sum can only overflow if both operands have more than 7,000 digits.
    """
    left_indices = "sequence(greatest(0, _at - size(_b) + 1), least(_at, size(_a) - 1))"
    column_sum = f"aggregate({left_indices}, 0L, (_total, _of_a) -> _total + _a[_of_a] * _b[_at - _of_a])"
    column_sums = (
        f"transform(sequence(0, size(_a) + size(_b) - 2), _at -> {column_sum})"
    )
    wide_result = let(
        "_a", to_limbs(left), let("_b", to_limbs(right), from_columns(column_sums))
    )
    fits_decimal = f"octet_length({left}) + octet_length({right}) <= {_DECIMAL_DIGITS}"
    return f"IF({fits_decimal}, string({_cast_decimal(left)} * {_cast_decimal(right)}), {wide_result})"


def _leading_limbs_to_double(big_endian_limbs: str) -> str:
    return f"aggregate(slice({big_endian_limbs}, 1, 5), 0D, (_value, _limb) -> _value * {_BASE} + _limb)"


def divide(left: str, right: str) -> str:
    """Return SQL for `floor(left / right)` using long division. The result is null if `right` is 0.

    Each quotient limb is estimated with doubles and biased downward, so it is either exact or one too small.
    The remainder therefore stays below twice the divisor, and only the last limb needs correcting.
    """
    estimate = f"bigint({_leading_limbs_to_double('_rest')} / {_leading_limbs_to_double('_divisor')} * (1 - 1E-12D))"
    remainder = _propagate_carries(
        "reverse(zip_with(_rest, _divisor, (_has, _takes) -> _has - _estimate * _takes))"
    )
    next_state = f"named_struct('rest', slice({remainder}, 2, size(_rest)), 'quotient', array(_estimate) || _state.quotient)"
    step = let(
        "_rest",
        "slice(_state.rest, 2, size(_divisor)) || array(_next)",
        let("_estimate", estimate, next_state),
    )
    initial_state = (
        "named_struct('rest', array_repeat(0L, size(_divisor)), 'quotient', array(0L))"
    )
    ceil_correction = "int(_state.rest > _divisor) + int(array_max(_state.rest) > 0)"
    correction = (
        f"array(bigint(IF(_sign > 0, int(_state.rest >= _divisor), {ceil_correction})))"
    )
    signed_quotient = (
        f"transform({add_columns('_state.quotient', correction)}, _one -> _sign * _one)"
    )
    column_sums = f"aggregate(reverse({to_limbs(left, '1')}), {initial_state}, (_state, _next) -> {step}, _state -> {signed_quotient})"
    divisor = f"array(0L, 0L) || reverse({to_limbs(right, '1')})"
    wide_result = let(
        "_sign",
        f"{_sign(left)} * {_sign(right)}",
        let("_divisor", divisor, from_columns(column_sums)),
    )
    fits_decimal = (
        f"greatest(octet_length({left}), octet_length({right})) <= {_QUOTIENT_DIGITS}"
    )
    decimal_result = _cast_decimal(
        f"({_cast_decimal(left)} - {_cast_decimal(left)} % {_cast_decimal(right)}) / {_cast_decimal(right)}"
    )
    use_decimal = f"{fits_decimal} AND {_sign(left)} = {_sign(right)}"
    return f"CASE WHEN {right} = '0' THEN NULL WHEN {use_decimal} THEN string({decimal_result}) ELSE {wide_result} END"


def power(base: str, exponent: str) -> str:
    """Return SQL that raises `base` to a non-negative integer power using exponentiation by squaring."""
    steps = f"split(replace(replace(bin({exponent}), '1', '0m'), '0', 's'), '')"
    step = let(
        "_factor", f"IF(_step = 's', _power, {base})", multiply("_power", "_factor")
    )
    return f"aggregate({steps}, '1', (_power, _step) -> {step})"


def square_root(number: str) -> str:
    """Return SQL for the integer square root (rounded down) of a non-negative number.

    The square root of the leading digits gives a slight overestimate, accurate to eight digits. Each Newton
    iteration doubles the number of correct digits and never undershoots, so the smallest estimate is the result.
    """
    num_zeros = f"int(greatest(octet_length({number}) - 17, 0) DIV 2)"
    leading_digits = ascii_slice(number, 1, f"octet_length({number}) - 2 * {num_zeros}")
    initial_estimate = f"string(bigint(sqrt(double({leading_digits}))) + 2) || repeat('0', {num_zeros})"
    iterations = f"sequence(0, int(log2(greatest({num_zeros} / 8, 1))) + 3)"
    next_estimate = let(
        "_both",
        let("_share", divide(number, "_root"), add("_root", "_share")),
        divide("_both", "'2'"),
    )
    min_estimate = (
        "IF(lpad(_mean, octet_length(_root) + 1, '0') < '0' || _root, _mean, _root)"
    )
    return f"aggregate({iterations}, {initial_estimate}, (_root, _step) -> {let('_mean', next_estimate, min_estimate)})"
