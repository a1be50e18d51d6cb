"""Test chunked repair against whole-conversation repair and brute force. All chat turns are synthetic."""

import random

import pytest

from chaintally.llm.conversation_repair import repair_conversations
from chaintally.llm.edit_lattice import (
    EditCosts,
    find_min_cost_repair,
    find_min_cost_route,
    passages,
)
from chaintally.llm.long_conversations import compute_digests, repair_in_parts
from tests.chain import make_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.repairs import min_cost_repair, reference_report
from tests.llm.test_conversation_repair import SCHEMA, SHAPES


def repair_in_chunks(rows, chunk_size, costs):
    """Return the cost and audit string of the minimum-cost repair computed in chunks of `chunk_size` rows."""
    chunks = [
        passages(rows[start : start + chunk_size], costs)
        for start in range(0, len(rows), chunk_size)
    ]
    transitions = [
        [(edge.before, edge.after, edge.repair.cost) for edge in chunk]
        for chunk in chunks
    ]
    route, final_repair = find_min_cost_route(reversed(transitions), costs)
    repairs = [
        *(
            chunk[edge_idx].repair
            for chunk, edge_idx in zip(chunks, route, strict=True)
        ),
        final_repair,
    ]
    return sum(repair.cost for repair in repairs), "".join(
        repair.audit for repair in repairs
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 1)]
)
def test_chunked_repair_is_optimal_for_any_chunk_size(costs):
    rng = random.Random(0)
    for _ in range(60):
        short_conv, long_conv = (
            rng.choices(SHAPES, k=rng.randint(1, max_turns)) for max_turns in (5, 40)
        )
        assert (
            repair_in_chunks(short_conv, rng.randint(1, 2), costs)
            == min_cost_repair(short_conv, costs)[:2]
        ), short_conv
        assert (
            repair_in_chunks(long_conv, rng.randint(1, 9), costs)
            == find_min_cost_repair(long_conv, costs)[:2]
        ), long_conv


def test_malformed_conversations_in_two_row_parts_match_reference(scattered):
    rng = random.Random(2)
    roles = ["user", "user", "assistant", "assistant", "system", "admin", "", None]
    texts = ["Hi.", "Sure!\n", "why? ", "cut off", "🪙", "", " \t", None]
    rows = [
        (conv_id, rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts))
        for conv_id in range(120)
        for _ in range(rng.randint(1, 5))
    ]
    rows += (
        rng.sample(rows, 20)
        + [(None, None, "user", "word " * 100_000)] * 3
        + [(-1, None, None, None)] * 5
    )
    actual = compute_digests(
        repair_in_parts(
            with_conflicting_columns(make_df(scattered, SCHEMA, rows)), part_rows=2
        )
    ).collect()
    expected = {
        conv_id: reference_report([row[1:] for row in rows if row[0] == conv_id])
        for conv_id, *_ in rows
    }
    assert {row.conv_id: row[1:] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_skewed_conv_id_is_split_into_bounded_parts_matching_full_repair(scattered):
    rng = random.Random(3)
    roles = ["user", "assistant", "system"]
    rows = [
        (7, rng.randrange(2000), rng.choice(roles), f"{rng.randrange(700)}.")
        for _ in range(900)
    ]
    turns_df = make_df(scattered, SCHEMA, rows + [(7, 500, "user", "Again?")] * 600)
    (expected,), parts = repair_conversations(turns_df).collect(), sorted(
        repair_in_parts(turns_df, part_rows=64).collect()
    )
    assert [(part.part, part.parts) for part in parts] == [(i, 24) for i in range(24)]
    assert max(len(part.audit.replace("I", "")) for part in parts) == 64
    assert [turn for part in parts for turn in part.repaired] == expected.repaired
    assert "".join(part.audit for part in parts) == expected.audit
    for column in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        assert sum(part[column] for part in parts) == expected[column], column


def test_empty_input_returns_no_rows_and_zero_part_rows_is_rejected(spark):
    assert compute_digests(repair_in_parts(make_df(spark, SCHEMA, []))).collect() == []
    with pytest.raises(ValueError, match="room for a row"):
        repair_in_parts(make_df(spark, SCHEMA, []), part_rows=0)
