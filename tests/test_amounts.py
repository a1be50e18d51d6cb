"""Test wide-integer arithmetic against Python integers."""

import itertools
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from chaintally.functions import amounts
from chaintally.functions.amounts import BASE
from tests.chain import MAX_UINT256, make_df

BOUNDARY_VALUES = [
    0,
    1,
    BASE - 1,
    BASE,
    BASE + 1,
    10**38,
    BASE**2 - BASE,
    BASE**2 - 1,
    BASE**2,
    BASE**2 + BASE,
    MAX_UINT256,
]
uints = st.one_of(st.sampled_from(BOUNDARY_VALUES), st.integers(0, MAX_UINT256))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(uints, uints), min_size=20, max_size=50))
@example(list(itertools.product(BOUNDARY_VALUES, BOUNDARY_VALUES)))
def test_sums_differences_and_comparisons_are_exact(spark, pairs):
    df = make_df(spark, "a string, b string", [(str(a), str(b)) for a, b in pairs])
    df = df.select(*(amounts.parse(name).alias(name) for name in "ab")).withColumn(
        "d", amounts.subtract("a", "b")
    )
    result_df = df.select(
        amounts.text(amounts.add("a", "b")),
        amounts.text("d"),
        amounts.is_positive("d"),
        amounts.is_zero("d"),
        amounts.is_negative("d"),
        amounts.to_double("d"),
    )
    assert result_df.collect() == [
        (str(a + b), str(a - b), a > b, a == b, a < b, float(a - b)) for a, b in pairs
    ]


def test_signed_strings_of_any_width_parse_and_sort_numerically(spark):
    numbers = sorted(
        {
            sign * number
            for number in [*BOUNDARY_VALUES, MAX_UINT256 * 10**9]
            for sign in (1, -1)
        }
    )
    df = make_df(spark, "n string", [(str(number),) for number in reversed(numbers)])
    df = df.select(amounts.parse_signed("n").alias("n")).orderBy(amounts.normalize("n"))
    assert [int(row.n) for row in amounts.as_text(df).collect()] == numbers


def test_limbs_at_trillion_row_sum_magnitude_keep_full_precision(spark):
    max_limb = 10**38 - 10**13 - 9
    limb_cases = list(
        itertools.product(
            [max_limb, -max_limb, None],
            [max_limb, -max_limb, 1, None],
            [max_limb, -max_limb, -BASE, 0],
        )
    )
    structs = [
        (
            {
                name: n if n is None else Decimal(n)
                for name, n in zip(amounts.LIMBS, limbs)
            },
        )
        for limbs in limb_cases
    ]
    result_df = make_df(spark, f"n {amounts.TYPE}", structs).select(
        amounts.text("n"), amounts.text(amounts.multiply("n", -1))
    )
    numbers = [
        (high or 0) * BASE**2 + (mid or 0) * BASE + low for high, mid, low in limb_cases
    ]
    assert result_df.collect() == [(str(number), str(-number)) for number in numbers]


def test_totals_can_exceed_256_bits_and_skip_nulls(spark):
    df = make_df(
        spark,
        "key int, n string",
        [(1, str(MAX_UINT256))] * 1000 + [(1, None), (1, "7"), (2, None)],
    )
    totals_df = amounts.as_text(
        df.groupBy("key").agg(amounts.total(amounts.parse("n")).alias("total"))
    )
    assert dict(totals_df.collect()) == {1: str(1000 * MAX_UINT256 + 7), 2: "0"}
