"""Graph algorithms on transfers and delegations.

Each algorithm runs to completion with no limit on path length. Every iteration is materialised to shared
storage, so losing an executor only recomputes part of one iteration. Convergence metrics are collected in
the same pass. An iteration's output is deleted once the next iteration has replaced it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from chaintally.operators import changelog, ledger
from chaintally.operators.governance import current_delegates
from chaintally.operators.labels import THIEF_LABEL, is_service
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.lookup import ShardedFacts, lookup, repeated_lookups
from chaintally.scratch import ScratchTables
from chaintally.session import checkpoint, store_with_metrics, scratch_table

_HOPS_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's minimum node (`root`), given undirected edges with `high` > `low`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which halve long paths and never add edges.
    """

    def get_min_neighbours(edge_df: DataFrame, node_col: str) -> DataFrame:
        return edge_df.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")

    with ScratchTables(edges.sparkSession) as scratch:
        edges, metrics = store_with_metrics(scratch.store, edges, moved="count(*)")
        while metrics["moved"]:
            large_star_edges = scratch.store(
                lookup(edges, get_min_neighbours(edges, "low"), ["low"])
                .groupBy("high", coalesce("lowest", "low").alias("low"))
                .agg(bool_or(col("lowest").isNotNull()).alias("moved"))
            )
            small_star_edges = (
                lookup(
                    large_star_edges,
                    get_min_neighbours(large_star_edges, "high"),
                    ["high"],
                )
                .selectExpr(
                    "IF(low = lowest, high, low) AS high",
                    "lowest AS low",
                    "moved OR low != lowest AS moved",
                )
                .groupBy("high", "low")
                .agg(bool_or("moved").alias("moved"))
            )
            scratch.release(edges)
            edges, metrics = store_with_metrics(
                scratch.store, small_star_edges, moved="count_if(moved)"
            )
            scratch.release(large_star_edges)
        return scratch.keep(edges).selectExpr("high AS node", "low AS root")


def find_account_clusters(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Group accounts into clusters connected by non-zero transfers of any token.

    Token contracts, services and the zero address are excluded because they would connect all accounts.
    """
    endpoint_cols = [
        "greatest(from_address, to_address) AS high",
        "least(from_address, to_address) AS low",
    ]
    pairs = scratch_table(
        transfers.selectExpr(
            *endpoint_cols, "contract", "value != '0' AS linked"
        ).distinct()
    )
    hubs = (
        pairs.select("contract")
        .union(labels.filter(is_service()).select("account"))
        .distinct()
    )
    for endpoint in ("high", "low"):
        with_hub_flag = lookup(
            pairs, hubs.toDF(endpoint).withColumn("hub", lit(True)), [endpoint]
        )
        pairs = with_hub_flag.withColumn(
            f"{endpoint}_counts", col("hub").isNull() & ledger.is_account(endpoint)
        ).drop("hub")
    pairs = checkpoint(pairs)

    edges = pairs.filter(
        "linked AND high_counts AND low_counts AND high != low"
    ).select("high", "low")
    members = connected_components(edges).toDF("account", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    account_clusters = (
        pairs.selectExpr(
            "stack(2, high, high_counts, low, low_counts) AS (account, counts)"
        )
        .filter("counts")
        .selectExpr("account", "account AS cluster_id")
        .union(members)
        .groupBy("account")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    with_size = lookup(account_clusters, cluster_sizes, ["cluster_id"])
    return with_size.selectExpr(
        "account", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def page_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank `score` in the payment graph, with edges weighted by payment count.

    A score is `base_score + damping * passed`. Dangling nodes (accounts with no outgoing payments) contribute
    equally to all accounts, so their contribution is included in the scalar `base_score` and needs no join.
    """
    endpoint_cols = [
        col("from_address").alias("account"),
        col("to_address").alias("target"),
    ]
    edges = (
        ledger.filter_payments(transfers)
        .groupBy(*endpoint_cols)
        .agg(count("*").alias("weight"))
    )
    with ScratchTables(transfers.sparkSession) as scratch:
        edges = scratch.store(edges)
        accounts = (
            edges.selectExpr("stack(2, account, weight, target, 0L) AS (account, paid)")
            .groupBy("account")
            .agg(F.sum("paid").alias("paid"), lit(0.0).alias("passed"))
        )
        scores, counts = store_with_metrics(
            scratch.store, accounts, accounts="count(*)", dead_ends="count_if(paid = 0)"
        )
        if not counts["accounts"]:
            return scratch.keep(scores).selectExpr("account", "passed AS score")

        aggregates = [F.sum("paid").alias("paid"), F.sum("passed").alias("passed")]
        base_score, metrics = 1 / counts["accounts"], {"to_dead_ends": 0.0}
        with repeated_lookups(edges, ["account"]) as outgoing_edges:
            for _ in range(iterations):
                shares = scores.filter("paid > 0").selectExpr(
                    "account", f"({base_score}D + {damping}D * passed) / paid share"
                )
                contributions = outgoing_edges.join(shares, "inner").selectExpr(
                    "target", "0L", "weight * share"
                )
                dangling_mass = (
                    counts["dead_ends"] * base_score + damping * metrics["to_dead_ends"]
                )
                base_score = (1 - damping + damping * dangling_mass) / counts[
                    "accounts"
                ]
                next_scores = (
                    scores.withColumn("passed", lit(0.0))
                    .union(contributions)
                    .groupBy("account")
                    .agg(*aggregates)
                )
                previous_scores = scores
                scores, metrics = store_with_metrics(
                    scratch.store,
                    next_scores,
                    to_dead_ends="sum(IF(paid = 0, passed, 0))",
                )
                scratch.release(previous_scores)
        return scratch.keep(scores).select(
            "account", (base_score + damping * col("passed")).alias("score")
        )


def _expand_frontier(edges: ShardedFacts, frontier: DataFrame) -> DataFrame:
    """Return the recipient and position of each transfer sent by a `frontier` account after it was tainted."""
    later_transfers = edges.join(
        frontier.withColumnRenamed("position", "since"), "inner"
    ).filter("position > since")
    return later_transfers.selectExpr("contract", "receiver AS account", "position")


def _get_earliest_receipts(*receipts: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, receipts)
        .groupBy(*HOLDING_KEY)
        .agg(F.min("position").alias("position"))
    )


def _propagate_taint(
    seed_receipts: DataFrame, edges: ShardedFacts, scratch: ScratchTables
) -> DataFrame:
    """Return the `position` at which each account first received tainted tokens.

    Each hop stores only the receipts produced by its frontier. Receipts that precede all of the account's
    receipts from previous hops form the next frontier. The per-hop tables are merged periodically.
    """
    hop_tables, receipts = [], seed_receipts
    while True:
        hop_receipts, metrics = store_with_metrics(
            scratch.store, _get_earliest_receipts(receipts), accounts="count(*)"
        )
        if not metrics["accounts"]:
            return _get_earliest_receipts(hop_receipts, *hop_tables)
        if len(hop_tables) == _HOPS_PER_MERGE:
            stale_tables = hop_tables
            hop_tables = [scratch.store(_get_earliest_receipts(*hop_tables))]
            scratch.release(*stale_tables)
        visited = reduce(
            DataFrame.union, hop_tables, hop_receipts.limit(0)
        ).withColumnRenamed("position", "known")
        already_tainted = visited.join(hop_receipts, list(HOLDING_KEY)).filter(
            "known <= position"
        )
        receipts = _expand_frontier(
            edges, hop_receipts.join(already_tainted, list(HOLDING_KEY), "anti")
        )
        hop_tables.append(hop_receipts)


def trace_thefts(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find every account reachable from a thief through a chronological sequence of transfers of one token.

    Propagation stops at services, which mix funds, and at the zero address. Each iteration expands
    only the accounts whose earliest tainted receipt was just updated.
    """
    is_from_thief = col("label").eqNullSafe(THIEF_LABEL)
    edges = transfers.filter(
        (col("value") != "0") & ledger.is_account("from_address")
    ).select(
        "contract",
        col("from_address").alias("account"),
        col("to_address").alias("receiver"),
        changelog.position().alias("position"),
    )
    edges = lookup(
        edges, labels.filter(is_from_thief | is_service()), ["account"]
    ).filter(~is_service())
    with ScratchTables(transfers.sparkSession) as scratch:
        edges = scratch.store(edges)
        seed_receipts = edges.filter(is_from_thief).selectExpr(
            "contract", "receiver AS account", "position"
        )
        with repeated_lookups(
            edges.filter(~is_from_thief).drop("label"), HOLDING_KEY
        ) as outgoing_edges:
            receipts = seed_receipts.union(
                _expand_frontier(
                    outgoing_edges,
                    _propagate_taint(seed_receipts, outgoing_edges, scratch),
                )
            ).groupBy(*HOLDING_KEY)
            aggregates = F.min("position").alias("first"), count("*").alias(
                "tainted_transfers"
            )
            tainted_accounts = scratch.result(receipts.agg(*aggregates))
    first_receipt_cols = [
        "first.block_number AS first_block",
        "first.log_index AS first_log_index",
    ]
    return tainted_accounts.selectExpr(
        *HOLDING_KEY, *first_receipt_cols, "tainted_transfers"
    )


def resolve_delegation_chains(delegations: DataFrame) -> DataFrame:
    """Resolve each delegation chain to its `final_delegate` and number of `hops`, or flag it as `circular`.

    Uses pointer jumping: each iteration doubles the length of every unresolved path. An acyclic chain has a
    node at every distance from its end, so once an iteration resolves no paths, the rest all lead into cycles.
    """
    has_next_hop = ledger.is_account("delegate") & (col("delegate") != col("account"))
    paths = current_delegates(delegations).select(
        *HOLDING_KEY,
        when(has_next_hop, col("delegate")).otherwise(col("account")).alias("at"),
        has_next_hop.cast("long").alias("hops"),
        has_next_hop.alias("open"),
    )
    with ScratchTables(delegations.sparkSession) as scratch:
        previous_unresolved_count, stale_tables = None, []
        while True:
            paths, metrics = store_with_metrics(
                scratch.store, paths, open="count_if(open)"
            )
            scratch.release(*stale_tables)
            if metrics["open"] in (0, previous_unresolved_count):
                break
            previous_unresolved_count, stale_tables = metrics["open"], [paths]
            successors = paths.selectExpr(
                "contract", "account AS at", "struct(at, hops, open) AS onward"
            )
            extended_paths = lookup(
                paths.filter("open"), successors, ["contract", "at"]
            ).selectExpr(
                *HOLDING_KEY,
                "coalesce(onward.at, at)",
                "hops + coalesce(onward.hops, 0)",
                "coalesce(onward.open, false)",
            )
            paths = paths.filter("NOT open").union(extended_paths)
        scratch.keep(paths)
    result_cols = [
        "IF(open, NULL, at) AS final_delegate",
        "IF(open, NULL, hops) AS hops",
        "open AS circular",
    ]
    return paths.selectExpr(*HOLDING_KEY, *result_cols)
