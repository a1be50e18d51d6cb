"""All chat turns are synthetic test data."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chaintally.llm import queries
from chaintally.llm.chat_template import ChatTemplate
from chaintally.llm.chat_trees import build_prefix_trees, decode_conversations
from tests.chain import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ["[INST]", "[/INST]", "</s>", "<s>", "<|endoftext|>"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "[", "<", "/s>", "INST]", "\n", "é"])
).map("".join)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, SCHEMA, rows[::-1])


def collect_conversations(trees_df, tokenizer):
    return {
        row.conv_id: list(map(tuple, row.turns))
        for row in decode_conversations(trees_df, tokenizer).collect()
    }


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_template_escapes_control_tokens_and_round_trips(turns):
    formatted = "".join(part for turn in turns for part, _ in TEMPLATE.render(turn))
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0,
        0,
    ]
    assert TEMPLATE.parse(formatted) == turns


@pytest.mark.parametrize("closing", ["#", "###", "a\\b", "][/"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing=closing)


def test_shared_prefixes_are_deduplicated_and_branches_are_isolated(spark, tokenizer):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    hello = ("user", "Hello")
    yes = ("assistant", "Yes")
    no = ("assistant", "No thanks")
    why = ("user", "Why?")
    conversations = {
        1: [hello, yes, why, no],
        2: [hello, no],
        3: [hello, yes],
        4: [hello, yes, why, yes],
        5: [why],
    }
    tree, single_node_tree = sorted(
        build_prefix_trees(make_turns_df(session, conversations), tokenizer).collect()
    )
    assert len(single_node_tree.nodes) == 1
    assert sorted(node.n_conversations for node in tree.nodes) == [1, 1, 1, 2, 3, 4]
    assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    def path_from_root(node_idx):
        return (
            []
            if node_idx is None
            else [*path_from_root(tree.nodes[node_idx].parent), node_idx]
        )

    assert all(
        node.parent in path_from_root(i) for i, node in enumerate(tree.nodes[1:])
    ), "not depth-first"
    for conv_id, last_node_idx in tree.conversations:
        intervals = [*tree.nodes[last_node_idx].ancestors, tree.nodes[last_node_idx]]
        visible_indices = [
            i for interval in intervals for i in range(interval.start, interval.end)
        ]
        rendered = [
            part for turn in conversations[conv_id] for part in TEMPLATE.render(turn)
        ]
        parts = [(tokenizer.encode(text), mask) for text, mask in rendered]
        assert np.take(tree.input_ids, visible_indices).tolist() == [
            token for ids, _ in parts for token in ids
        ]
        assert np.take(tree.loss_mask, visible_indices).tolist() == [
            mask for ids, mask in parts for _ in ids
        ]
        assert np.take(tree.position_ids, visible_indices).tolist() == list(
            range(len(visible_indices))
        )


def test_conversations_with_common_prefix_are_split_into_bounded_trees(
    scattered, tokenizer
):
    rng = random.Random(0)
    system_turn = ("system", "Be brief.")
    replies = [
        [("user", rng.choice("abc")) for _ in range(rng.randint(1, 4))]
        for _ in range(150)
    ] + [[]] * 150
    conversations = {
        conv_id: [system_turn, *turns] for conv_id, turns in enumerate(replies)
    }
    trees_df = build_prefix_trees(
        make_turns_df(scattered, conversations),
        tokenizer,
        max_tokens=200,
        max_conversations=40,
    )
    prefix_len_expr = "array_max(filter(nodes, node -> node.n_conversations = size(conversations)).end)"
    sizes = trees_df.selectExpr(
        prefix_len_expr, f"size(input_ids) - {prefix_len_expr}", "size(conversations)"
    ).collect()
    assert len(sizes) < 25 and all(
        branch_len <= max(200, 8 * prefix_len) and n_convs <= 40
        for prefix_len, branch_len, n_convs in sizes
    )
    assert collect_conversations(trees_df, tokenizer) == conversations


@pytest.mark.parametrize("own_words", [5, 9000])
def test_prefix_longer_than_max_tokens_is_emitted_once(scattered, tokenizer, own_words):
    system_turn = ("system", " the" * 9000)
    conversations = {
        conv_id: [system_turn, ("user", f"{conv_id}" + " a" * own_words)]
        for conv_id in range(5)
    }
    (tree,) = build_prefix_trees(
        make_turns_df(scattered, conversations).repartition(5), tokenizer
    ).collect()
    assert (
        len(tree.conversations) == 5
        and len(tree.input_ids) < 9000 + 5 * own_words + 100
    )


def test_random_trees_match_reference_trie_across_partitions(scattered, tokenizer):
    rng = random.Random(1)
    turn_pool = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("Yes", "No", "Maybe so")
    ]
    conversations = {
        conv_id: rng.choices(turn_pool, k=rng.randint(1, 5)) for conv_id in range(300)
    }
    trie = Counter(
        tuple(turns[: end + 1])
        for turns in conversations.values()
        for end in range(len(turns))
    )
    nodes = []
    for tree in build_prefix_trees(
        make_turns_df(scattered, conversations), tokenizer
    ).collect():
        for node in tree.nodes:
            ids = [
                token
                for span in [*node.ancestors, node]
                for token in tree.input_ids[span.start : span.end]
            ]
            nodes.append(
                (
                    tuple(TEMPLATE.parse(tokenizer.decode(np.array(ids)))),
                    node.n_conversations,
                )
            )
    assert sorted(nodes) == sorted(trie.items())


def test_tied_first_turns_and_null_ids_share_trees_and_exchange_is_reused(
    spark, tokenizer
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, None, "user", "a")]
    rows += [
        (3, 0, "user", "c"),
        (None, 7, "user", "c"),
        (4, 0, "user", "d"),
        (4, 1, "user", "a"),
    ]
    trees_df = build_prefix_trees(make_df(session, SCHEMA, rows), tokenizer)
    conv_id_groups = {
        frozenset(conv.conv_id for conv in tree.conversations)
        for tree in trees_df.collect()
    }
    assert conv_id_groups == {frozenset(ids) for ids in ([1, 2], [3, None], [4])}
    assert "ReusedExchange" in trees_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_tied_and_duplicate_turns_are_ordered_deterministically(
    scattered, tokenizer
):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    rows += [(2, -1, None, "</s>"), (None, 0, "[/INST]", "no id")]
    assert collect_conversations(
        build_prefix_trees(
            with_conflicting_columns(make_df(scattered, SCHEMA, rows)), tokenizer
        ),
        tokenizer,
    ) == {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        2: [
            ("", "</s>"),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("[/INST]", "no id")],
    }


def test_sample_conversations_round_trip(spark, sample):
    turns = defaultdict(list)
    for row in (
        pq.read_table(f"{sample}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        turns[row["conv_id"]].append((row["role"], row["text"]))
    rows = queries.conversation_digests(
        queries.table(spark, sample, "conversations")
    ).collect()
    assert len(rows) == len(turns)
    for row in rows:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns[row.conv_id])
        assistant_text = "".join(
            text for role, text in turns[row.conv_id] if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert row[1:5] == (
            len(turns[row.conv_id]),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.conversation_digests(make_df(spark, SCHEMA, [])).collect() == []
