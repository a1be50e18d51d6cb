"""Test graph algorithms against Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from chaintally.operators import graph
from chaintally.schemas import ENVELOPE
from chaintally.scratch import ScratchTables
from tests.chain import TOKEN, ZERO, A, B, C, address, make_df, stored, transfers
from tests.compare import collect_sorted_rows

LABEL_SCHEMA = "account string, label string"


def make_transfer_graph():
    """Build a long shuffled path, a hub with spokes, random edges, and transfers that must not link accounts."""
    rng = random.Random(3)
    nodes = [address(number) for number in rng.sample(range(1, 999), 90)]
    path_edges = [(*rng.sample(pair, 2), 1) for pair in itertools.pairwise(nodes[:24])]
    hub_edges = [(nodes[24], spoke, 2) for spoke in nodes[25:45]] * 2
    random_edges = [(*rng.sample(nodes[40:], 2), rng.randrange(3)) for _ in range(45)]
    excluded_edges = [
        (node, receiver, 1)
        for node in nodes[::9]
        for receiver in (ZERO, TOKEN, C, node)
    ] + [(A, A, 1), (ZERO, B, 1)]
    return path_edges + hub_edges + random_edges + excluded_edges


def test_account_clusters_match_connected_components(splitting):
    transfer_rows = make_transfer_graph()
    clusters = {
        account: {account}
        for row in transfer_rows
        for account in row[:2]
        if account not in (ZERO, TOKEN, C)
    }
    for sender, receiver, value in transfer_rows:
        if value and sender in clusters and receiver in clusters:
            merged = clusters[sender] | clusters[receiver]
            clusters |= dict.fromkeys(merged, merged)
    result_df = graph.find_account_clusters(
        transfers(splitting, transfer_rows),
        make_df(splitting, LABEL_SCHEMA, [(C, "pool"), (A, "bot")]),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (account, min(cluster), len(cluster)) for account, cluster in clusters.items()
    )


def test_page_rank_matches_power_iteration(splitting):
    transfer_rows = make_transfer_graph()
    edges = [
        (a, b)
        for a, b, value in transfer_rows
        if value and a != b and ZERO not in (a, b)
    ]
    out_degree = Counter(sender for sender, _ in edges)
    accounts = set(itertools.chain(*edges))
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(
            accounts,
            sum(scores[a] for a in accounts if not out_degree[a]) / len(accounts),
        )
        for sender, receiver in edges:
            contributions[receiver] += scores[sender] / out_degree[sender]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    assert dict(
        graph.page_rank(transfers(splitting, transfer_rows)).collect()
    ) == pytest.approx(scores, rel=1e-10)


def test_trace_thefts_follows_long_chains_skips_earlier_transfers_and_stops_at_services(
    spark,
):
    mules = [address(number) for number in range(1, 16)]
    transfer_rows = [
        (mules[0], B, 1),
        *((*hop, 1) for hop in itertools.pairwise([A, *mules, C, B])),
    ]
    traced_df = graph.trace_thefts(
        transfers(spark, transfer_rows),
        make_df(spark, LABEL_SCHEMA, [(A, "thief"), (C, "exchange")]),
    )
    assert dict(traced_df.select("account", "first_block").collect()) == {
        a: n for n, a in enumerate([*mules, C], 1)
    }


def test_trace_thefts_materializes_only_the_frontier_per_hop(spark, monkeypatch):
    row_counts = []
    original_store = ScratchTables.store

    def store_spy(scratch, rows):
        stored_df = original_store(scratch, rows)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchTables, "store", store_spy)
    leaf_accounts = [address(number) for number in range(100, 140)]
    mules = [address(number) for number in range(1, 7)]
    transfer_rows = [
        *((A, account, 1) for account in leaf_accounts),
        *((*hop, 1) for hop in itertools.pairwise([A, *mules])),
    ]
    graph.trace_thefts(
        transfers(spark, transfer_rows), make_df(spark, LABEL_SCHEMA, [(A, "thief")])
    )
    transfer_count, *frontier_counts, result_count = row_counts
    assert (transfer_count, frontier_counts, result_count) == (
        46,
        [41, 1, 1, 1, 1, 1, 0],
        46,
    )


def test_resolves_long_delegation_chains_and_detects_long_cycles(spark):
    acyclic_nodes = [address(n) for n in range(1, 301)]
    cyclic_nodes = [address(n) for n in range(1000, 1070)]
    edges = [
        *itertools.pairwise(acyclic_nodes),
        *itertools.pairwise([*cyclic_nodes, cyclic_nodes[6]]),
    ]
    events_df = make_df(
        spark,
        "evt_other",
        [stored("DelegateChanged", a, ZERO, b, block=1) for a, b in edges],
    )
    chains_df = graph.resolve_delegation_chains(
        events_df.select(*ENVELOPE, "delegator", "to_delegate")
    ).drop("contract")
    expected_resolved = [
        (account, acyclic_nodes[-1], len(acyclic_nodes) - position, False)
        for position, account in enumerate(acyclic_nodes[:-1], 1)
    ]
    assert collect_sorted_rows(chains_df) == expected_resolved + [
        (account, None, None, True) for account in cyclic_nodes
    ]
