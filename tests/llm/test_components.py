import random

from chaintally.llm.components import connected_components
from chaintally.llm.frames import with_global_rank
from chaintally.scratch import ScratchTables
from tests.chain import make_df
from tests.llm.corpus import least_reachable


def test_finds_components_of_path_star_and_random_graphs_across_batches(scattered):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    star_edges = [(999, leaf) for leaf in range(400, 600)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    edges = [*zip(path, path[1:]), *star_edges, *random_edges, (5, 5)]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    with ScratchTables(scattered) as scratch:
        actual = connected_components(
            make_df(scattered, "a long, b long", edges).repartition(3, "b"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_global_rank_is_contiguous_across_partitions(scattered):
    with ScratchTables(scattered) as scratch:
        rows = with_global_rank(
            scattered.range(500).selectExpr("id * 7 % 500 AS value"), ["value"], scratch
        ).collect()
    assert sorted(rows) == [(value, value) for value in range(500)]
