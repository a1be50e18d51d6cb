"""Test conversation repair against a brute-force search of edit sequences. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re

import pytest

from chaintally.llm import queries
from chaintally.llm.conversation_repair import repair_conversations
from chaintally.llm.edit_lattice import EditCosts, TurnFeatures, find_min_cost_repair
from tests.chain import make_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.repairs import min_cost_repair, reference_report

SCHEMA = "conv_id long, turn long, role string, text string"
SHAPES = [
    TurnFeatures(initial, False, truncated)
    for initial in "suax"
    for truncated in (False, True)
] + [TurnFeatures("u", True, False)]


def valid_shapes(initials):
    return [TurnFeatures(initial, False, False) for initial in initials]


@pytest.mark.parametrize(
    "initials, cost, audit",
    [
        ("", 0, ""),
        ("suaua", 0, "KKKKK"),
        ("s", 4, "D"),
        ("u", 3, "KI"),
        ("uu", 3, "KR"),
        ("au", 6, "IKKI"),
    ],
)
def test_repair_matches_hand_computed_examples(initials, cost, audit):
    assert find_min_cost_repair(valid_shapes(initials))[:2] == (cost, audit)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 1)]
)
def test_min_cost_repair_matches_brute_force(costs):
    rng = random.Random(0)
    short_cases = [
        turns
        for length in (1, 2, 3)
        for turns in itertools.product(SHAPES, repeat=length)
    ]
    for turns in short_cases + [
        rng.choices(SHAPES, k=rng.randint(4, 7)) for _ in range(60)
    ]:
        assert (
            find_min_cost_repair(turns, costs)[:2] == min_cost_repair(turns, costs)[:2]
        ), turns


def test_repairs_long_conversation_with_many_cost_ties():
    assert (
        find_min_cost_repair(valid_shapes("ua" * 5000 + "uuua" * 2000)).audit
        == "K" * 10_000 + "KRKK" * 2000
    )
    assert (
        find_min_cost_repair(valid_shapes("uxa" * 2000), EditCosts(insert=1)).audit
        == "KDK" * 2000
    )


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_random_malformed_conversations_match_reference(scattered):
    rng = random.Random(1)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "admin",
        "User",
        "",
        None,
    ]
    texts = ["Hi.", "Sure!\n", "why? ", "cut off", "a. ", "🪙", "", " \t\x0b", None]
    rows = [
        (conv_id, rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(250)]
        for _ in range(rng.randint(1, 5))
    ]
    rows += rng.sample(rows, 30)
    actual = queries.summarize_repairs(
        with_conflicting_columns(make_df(scattered, SCHEMA, rows))
    ).collect()
    expected = {
        conv_id: reference_report([row[1:] for row in rows if row[0] == conv_id])
        for conv_id, *_ in rows
    }
    assert {row.conv_id: row[1:] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_repaired_turns_record_source_turn(spark):
    long_text = "word " * 300_000 + "end."
    turns = [
        (0, "system", "Be kind."),
        *[(3, "assistant", long_text)] * 2,
        (4, "user", "Hm?"),
        (5, "user", "Yes."),
    ]
    (row,) = repair_conversations(
        make_df(spark, SCHEMA, [(1, *turn) for turn in turns])
    ).collect()
    assert row[1:-1] == (2, 0, 1, 0, 3, 10, "KIKDKR")
    assert [tuple(turn) for turn in row.repaired] == [
        ("system", "Be kind.", 0),
        ("user", "", None),
        ("assistant", long_text, 3),
        ("user", "Hm?", 4),
        ("assistant", "Yes.", 5),
    ]


def test_deletes_all_turns_of_blank_conversation(spark):
    (row,) = queries.summarize_repairs(
        make_df(spark, SCHEMA, [(1, None, None, None), (1, None, "user", " ")])
    ).collect()
    assert row == (1, 0, 2, 0, 0, 1, 8, "DD", hashlib.sha256().hexdigest())


def test_sample_repair_produces_alternating_roles_with_one_shuffle(
    spark, sample, capsys
):
    repairs_df = repair_conversations(queries.table(spark, sample, "conversations"))
    repairs_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert all(
        re.fullmatch("(s?(ua)+)?", "".join(turn.role[0] for turn in row.repaired))
        for row in repairs_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert repair_conversations(make_df(spark, SCHEMA, [])).collect() == []
