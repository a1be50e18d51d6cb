"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit, rand

from tests.chain import make_df

# Column names that the operators use themselves, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key_id",
    "node",
    "ranges",
    "item",
    "size",
    "kept",
    "removed",
    "score",
    "n_words",
    "a.b",
    "a b",
)


def random_prose(seed: int, num_words: int, words_per_sentence: int = 7) -> str:
    """Generate sentences of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]
    return " ".join(
        token + "." * (position % words_per_sentence == 0)
        for position, token in enumerate(tokens, 1)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï 🪙\u00a0côde\u2028\x00 x",
    "z" * 5000,
    random_prose(-1, 50_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a randomly partitioned DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(
        3, rand(1)
    )


def with_conflicting_columns(rows):
    """Add columns whose names conflict with internal and output columns."""
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def clashes_survive(row, *replaced: str) -> bool:
    """Return whether each conflicting column appears once in the row and exactly those in `replaced` changed."""
    return all(
        row.__fields__.count(name) == 1 and (row[name] == "mine") != (name in replaced)
        for name in CONFLICTING_COLUMNS
    )


def least_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
