"""Build an airdrop's Merkle tree and a proof for every holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, shiftleft, shiftright

from chaintally.functions import amounts, merkle, words
from chaintally.operators.holders import holders
from chaintally.operators.running import count, running_aggregate_by_value
from chaintally.session import store_with_metrics, scratch_table


def _build_subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    """Hash each aligned chunk of 2**levels nodes to a subtree `root`, with a partial `proof` and `turns` per node."""
    chunked_nodes = nodes.withColumn("run", shiftright("place", levels))
    return chunked_nodes.groupBy("contract", "run").applyInArrow(
        merkle.paths_to_root,
        f"contract string, place long, run long, {merkle.PATH_SCHEMA}",
    )


def _build_merkle_proofs(nodes: DataFrame, levels: int) -> DataFrame:
    """Recursively build the full `proof`, `turns` and `root` of each contract's nodes, `levels` levels at a time."""
    lower_paths, metrics = store_with_metrics(
        scratch_table, _build_subtrees(nodes, levels), last_run="max(run)"
    )
    if not metrics["last_run"]:
        return lower_paths
    roots = lower_paths.filter(col("place") == shiftleft("run", levels)).selectExpr(
        "contract", "run place", "root node"
    )
    upper_paths = _build_merkle_proofs(roots, levels).selectExpr(
        "contract", "place AS run", "struct(proof, turns, root) AS upper"
    )
    return lower_paths.join(upper_paths, ["contract", "run"]).selectExpr(
        "contract",
        "place",
        "concat(proof, upper.proof) AS proof",
        "shiftleft(turns, size(upper.proof)) + upper.turns AS turns",
        "upper.root",
    )


def build_merkle_tree(transfers: DataFrame, levels_per_task: int = 10) -> DataFrame:
    """Return the `amount`, `proof`, `claim_index` and `merkle_root` for each holder whose balance fits in a uint256.

    Each token's leaves are ordered by account, and an unpaired last node is promoted unchanged. A task hashes
    only `levels_per_task` levels of a tree, which avoids skew regardless of how many holders a token has.
    """
    claims = holders(transfers).select(
        "contract", "account", amounts.text("balance").alias("amount")
    )
    indexed_claims = running_aggregate_by_value(
        claims.filter(words.is_uint("amount", 256)),
        ["contract"],
        ["account"],
        place=count(),
    )
    encoded_amount = expr(words.decimal_to_word("amount"))
    indexed_claims = scratch_table(
        indexed_claims.withColumns({"place": col("place") - 1, "word": encoded_amount})
    )
    leaf = merkle.leaf_hash(concat("account", "word"))
    paths = _build_merkle_proofs(
        indexed_claims.select("contract", "place", leaf.alias("node")), levels_per_task
    )
    return indexed_claims.join(paths, ["contract", "place"]).selectExpr(
        "contract",
        "account",
        "amount",
        "transform(proof, node -> concat('0x', lower(hex(node)))) AS proof",
        "string(turns) AS claim_index",
        "concat('0x', lower(hex(root))) AS merkle_root",
    )
