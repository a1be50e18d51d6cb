"""Test replay and reorg handling against a brute-force search, with height jumps spanning many orders of magnitude."""

import random

import pytest

from chaintally.operators import deliveries
from tests.chain import delivery, make_df


@pytest.fixture(scope="module")
def heights() -> dict[int, int]:
    rng = random.Random(5)
    height = 10**7
    height_by_delivery = {}
    for delivery_id in range(0, 40_000, 100):
        jump = int(16 ** rng.uniform(0, 5))
        height += rng.choice([1, 1, 1, 1, 0, -1, jump, jump, -jump])
        height_by_delivery[delivery_id] = height
    return height_by_delivery


@pytest.fixture(scope="module")
def headers(splitting, heights):
    return deliveries.with_header(
        make_df(splitting, "block_feed", [delivery(*pair) for pair in heights.items()])
    )


def find_next_matching_deliveries(heights, predicate) -> dict[int, int | None]:
    return {
        delivery_id: next(
            (
                later_id
                for later_id in heights
                if later_id > delivery_id
                and predicate(heights[later_id] - heights[delivery_id])
            ),
            None,
        )
        for delivery_id in heights
    }


def test_each_delivery_is_canonical_or_superseded_by_next_at_same_or_lower_height(
    headers, heights
):
    superseded = dict(
        deliveries.find_superseded_deliveries(headers)
        .select("delivery_id", "superseded_by")
        .collect()
    )
    canonical_ids = [
        row.delivery_id
        for row in deliveries.get_canonical_deliveries(headers).collect()
    ]
    assert len(superseded) + len(canonical_ids) == len(heights)
    assert superseded | dict.fromkeys(canonical_ids) == find_next_matching_deliveries(
        heights, lambda height_delta: height_delta <= 0
    )


@pytest.mark.parametrize("depth", [1, 12])
def test_confirmation_at_any_depth(headers, heights, depth):
    status_df = deliveries.compute_confirmation_status(headers, depth).select(
        "delivery_id", "decided_by"
    )
    assert dict(status_df.collect()) == find_next_matching_deliveries(
        heights, lambda height_delta: not 0 < height_delta < depth
    )
