"""Compare sketch estimates with exact results on data whose cardinality exceeds every sketch's capacity."""

import bisect
import itertools

import pandas as pd
import pytest

from chaintally.operators import sketches
from chaintally.operators.contracts import ContractSet
from tests.chain import FEBRUARY, ZERO, address

TOKENS = [address(number) for number in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def traffic(spark):
    return spark.range(300_000).selectExpr(
        "format_string('0x%040x', IF(id < 5, 4, 1 + id % 3)) AS contract",
        f"timestamp_seconds({FEBRUARY} + id * 20) AS block_time",
        "format_string('0x%040x', bigint(pow(100000, pmod(hash(id), 100000) / 100000)) - 1) AS from_address",
        "format_string('0x%040x', pmod(xxhash64(id), 40000) + id % 3 * 25000) AS to_address",
        "IF(id % 10 = 9, '0', concat(1 + pmod(hash(id, 1), 9999), repeat('0', id % 74))) AS value",
    )


@pytest.fixture(scope="module")
def exact(traffic):
    transfers_pdf = traffic.toArrow().to_pandas()
    return transfers_pdf.assign(
        month=transfers_pdf.block_time.dt.year * 100 + transfers_pdf.block_time.dt.month
    )


@pytest.fixture(scope="module")
def appearances(exact):
    legs_pdf = pd.concat(
        exact.assign(account=exact[column]) for column in ("from_address", "to_address")
    )
    return legs_pdf[legs_pdf.account != ZERO]


def test_active_account_estimates_are_within_tolerance_at_all_grouping_levels(
    traffic, appearances
):
    levels = [{}, {"month": 0}, {"contract": "all"}, {"month": 0, "contract": "all"}]
    expected = (
        pd.concat(appearances.assign(**level) for level in levels)
        .groupby(["contract", "month"])
        .account.nunique()
    )
    rows = sketches.active_accounts(sketches.daily_account_sketches(traffic)).collect()
    assert {row[:2]: row.active_accounts for row in rows} == pytest.approx(
        expected.to_dict(), rel=0.05, abs=2
    )


def test_quantiles_are_observed_values_within_rank_tolerance(traffic, exact):
    rows = sketches.estimate_value_quantiles(traffic, [50, 90, 99]).collect()
    assert len(rows) == 3 * len(TOKENS)
    for row in rows:
        values = sorted(map(float, exact.value[exact.contract == row.contract]))
        min_rank = bisect.bisect_left(values, row.approx_value) + 1
        max_rank = bisect.bisect_right(values, row.approx_value)
        tolerance = 0.01 * len(values) + 1
        assert row.transfers == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_finds_all_heavy_hitters(traffic, appearances):
    shares = appearances.account.value_counts(normalize=True)
    heavy_hitters = dict(
        sketches.find_heavy_hitters(traffic, share=0.005, tolerance=0.001).collect()
    )
    assert (
        set()
        < set(shares.index[shares >= 0.005])
        <= set(heavy_hitters)
        <= set(shares.index[shares >= 0.004])
    )
    assert all(
        abs(count / len(appearances) - shares[account]) <= 0.001
        for account, count in heavy_hitters.items()
    )


def test_audience_overlap_approximates_jaccard_for_each_token_pair(traffic, exact):
    audiences = (
        exact[(exact.value != "0") & (exact.to_address != ZERO)]
        .groupby("contract")
        .to_address.agg(set)
    )
    expected = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(TOKENS, 2)
    }
    rows = sketches.estimate_audience_overlap(
        traffic, ContractSet.of(traffic.sparkSession, [*TOKENS, address(99)])
    ).collect()
    assert {row[:2]: row.jaccard for row in rows} == pytest.approx(expected, abs=0.04)
