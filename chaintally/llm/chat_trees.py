"""Format conversations as prefix trees so that a model processes shared turns only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chaintally.llm.chat_template import ChatTemplate, Turn
from chaintally.llm.tokens import Tokenizer
from chaintally.scratch import ScratchTables

Record = dict[str, Any]
# A turn's token IDs and loss mask.
Encoded = tuple[np.ndarray, np.ndarray]

_INTERVAL = [("start", pa.int32()), ("end", pa.int32())]
_NODE = [*_INTERVAL, ("parent", pa.int32()), ("n_conversations", pa.int32())]
TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct([*_NODE, ("ancestors", pa.list_(pa.struct(_INTERVAL)))])
        ),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("last_node", pa.int32())])
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
    }
)
_RECORDS_PER_BATCH = 256
_CACHED_TURNS = 256
# Even with a small `max_tokens`, branches may reach this multiple of the common prefix length
# before the prefix is duplicated in a new tree.
_BRANCHES_PER_TRUNK = 8


class _PrefixTree:
    """A prefix tree built depth-first from conversations that arrive in sorted order."""

    def __init__(self, encode: Callable[[Turn], Encoded]):
        self._encode = encode
        self._path: list[tuple[Turn, int]] = []
        self._tokens: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._nodes: list[Record] = []
        self._size = 0
        self.conversations: list[Record] = []

    def suits(self, turns: list[Turn], max_tokens: int) -> bool:
        """Return whether a conversation shares a prefix with this tree and fits its token budget.

        The prefix common to all conversations, including this one, does not count toward the budget.
        """
        shared_nodes = [
            self._nodes[node_id]
            for _, node_id in self._path[: self._shared_turns(turns)]
        ]
        if not shared_nodes:
            return False
        prefix_len = max(
            node["end"]
            for node in shared_nodes
            if node["n_conversations"] == len(self.conversations)
        )
        added_len = sum(
            len(self._encode(turn)[0]) for turn in turns[len(shared_nodes) :]
        )
        return not added_len or self._size + added_len - prefix_len <= max(
            max_tokens, _BRANCHES_PER_TRUNK * prefix_len
        )

    def add(self, conv_id: int | None, turns: list[Turn]) -> None:
        """Insert a conversation, branching from the previous one after their shared prefix."""
        del self._path[self._shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            self._append_node(turn)
        for _, node_id in self._path:
            self._nodes[node_id]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self._path[-1][1]})

    def record(self) -> Record:
        """Return the tree as a `TREE_SCHEMA` row."""
        columns = map(np.concatenate, zip(*self._tokens, strict=True))
        values = (
            self.conversations[0]["conv_id"],
            *columns,
            self._nodes,
            self.conversations,
        )
        return dict(zip(TREE_SCHEMA.names, values, strict=True))

    def _shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            turn == path_turn
            for turn, (path_turn, _) in zip(turns, self._path, strict=False)
        ]
        return [*matches, False].index(False)

    def _append_node(self, turn: Turn) -> None:
        ids, mask = self._encode(turn)
        parent = self._path[-1][1] if self._path else None
        ancestors = (
            [] if parent is None else _get_visible_intervals(self._nodes[parent])
        )
        position_offset = sum(
            interval["end"] - interval["start"] for interval in ancestors
        )
        start, self._size = self._size, self._size + len(ids)
        self._path.append((turn, len(self._nodes)))
        self._tokens.append(
            (
                ids,
                np.arange(position_offset, position_offset + len(ids), dtype=np.int32),
                mask,
            )
        )
        self._nodes.append(
            {
                "start": start,
                "end": self._size,
                "parent": parent,
                "n_conversations": 0,
                "ancestors": ancestors,
            }
        )


def _get_visible_intervals(node: Record) -> list[Record]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _map_records(
    rows: DataFrame,
    convert: Callable[[Iterator[pa.StructScalar]], Iterator[Record]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through `convert`, emitting small batches to limit memory use."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = convert(row for batch in batches for row in batch.to_struct_array())
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(records, _RECORDS_PER_BATCH)
        )

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))


def _find_shared_prefixes(turns_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Find conversations that share a first turn, with the size of their group in `family`.

    Turns tied for first position all count as first turns. Only hashes are shuffled, not text.
    """
    turn_hashes = sort_array(
        collect_list(struct("place", xxhash64("said").alias("opening")))
    )
    first_turns_df = scratch.store(
        turns_df.groupBy("conv_id")
        .agg(turn_hashes.alias("turns"))
        .selectExpr(
            "conv_id",
            "explode(filter(turns, turn -> turn.place <=> turns[0].place).opening) AS opening",
        )
    )
    shared_df = scratch.store(
        first_turns_df.groupBy("opening").count().where("count > 1")
    )
    return scratch.result(
        first_turns_df.join(shared_df, "opening")
        .groupBy("conv_id")
        .agg(F.max("count").alias("family"))
    )


def _cluster_by_prefix(
    turns_df: DataFrame, max_group_size: int, scratch: ScratchTables
) -> DataFrame:
    """Aggregate turns into one row per conversation and co-locate conversations with a shared prefix.

    Only groups larger than `max_group_size` can be split across range partitions. A conversation
    with a unique first turn shares no prefix, so its text is shuffled only once.
    """
    content_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        struct(isnull("turn"), "turn").alias("place"),
        struct(*content_cols).alias("said"),
    )
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(sort_array(collect_list(struct("place", "said")))["said"].alias("turns"))
        .join(_find_shared_prefixes(turns_df, scratch), "conv_id", "left")
    )
    # A null ID never matches in the join. Using a single expression keeps this filter from being
    # pushed below the shuffle that both sides of the union reuse.
    may_share_prefix = coalesce(col("family") > 1, isnull("conv_id"))
    sorted_df = (
        conversations_df.where(may_share_prefix)
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange(
            col("path")[0],
            when(col("family") > max_group_size, struct("path", "conv_id")),
        )
        .sortWithinPartitions("path", "conv_id")
    )
    return (
        sorted_df.drop("path")
        .union(conversations_df.where(~may_share_prefix))
        .drop("family")
    )


def build_prefix_trees(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Merge conversations (`conv_id`, `turn`, `role`, `text`) with the same initial turns into prefix trees.

    A `TREE_SCHEMA` row stores each turn's tokens once, in depth-first order. `position_ids` are relative to the
    start of the conversation. A token attends to earlier tokens in its node and to the half-open intervals in
    that node's `ancestors`. `n_conversations` counts the conversations through a node, for loss weighting.

    Conversations with the same first turn form one tree, unless there are more than `max_conversations` or
    the branches exceed the token budget. The budget is the larger of `max_tokens` and eight times the length
    of the prefix common to the whole tree; that prefix never counts toward it. Conversations are never
    truncated or split: like a document, each stays in one record.

    A null role or text is treated as empty, and a null `conv_id` as a regular ID. Turns are ordered by `turn`
    (nulls last), then by role and text; duplicate rows are kept as repeated turns. Empty input produces no
    rows, and extra columns are ignored.
    """

    def build_trees(conversations: Iterator[pa.StructScalar]) -> Iterator[Record]:
        @lru_cache(_CACHED_TURNS)
        def encode(turn: Turn) -> Encoded:
            texts, loss_flags = zip(*template.render(turn), strict=True)
            parts = [tokenizer.encode(text) for text in texts]
            return np.concatenate(parts).astype(np.int32), np.repeat(
                loss_flags, [len(part) for part in parts]
            )

        tree = _PrefixTree(encode)
        for conversation in conversations:
            turns = [
                (turn["role"], turn["text"]) for turn in conversation["turns"].as_py()
            ]
            is_full = len(tree.conversations) >= max_conversations
            if tree.conversations and (is_full or not tree.suits(turns, max_tokens)):
                yield tree.record()
                tree = _PrefixTree(encode)
            tree.add(conversation["conv_id"].as_py(), turns)
        if tree.conversations:
            yield tree.record()

    with ScratchTables(turns_df.sparkSession) as scratch:
        return _map_records(
            _cluster_by_prefix(turns_df, max_conversations, scratch),
            build_trees,
            TREE_SCHEMA,
        )


def decode_conversations(
    trees_df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last token can attend to.

    Returns `conv_id`, the `formatted` text, its parsed `turns`, the unescaped `loss_text` and `n_tokens`.
    """

    def decode(rows: Iterator[pa.StructScalar]) -> Iterator[Record]:
        for tree in rows:
            ids, mask = (
                tree[name].values.to_numpy(zero_copy_only=False)
                for name in ("input_ids", "loss_mask")
            )
            nodes = tree["nodes"].as_py()
            for conversation in tree["conversations"].as_py():
                intervals = _get_visible_intervals(nodes[conversation["last_node"]])
                indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                formatted = tokenizer.decode(ids[indices])
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": template.parse(formatted),
                    "loss_text": template.unescape(
                        tokenizer.decode(ids[indices[mask[indices]]])
                    ),
                    "n_tokens": len(indices),
                }

    return _map_records(
        trees_df.select("input_ids", "loss_mask", "nodes", "conversations"),
        decode,
        _CONVERSATION_SCHEMA,
    )
