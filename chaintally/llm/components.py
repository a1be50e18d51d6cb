"""Connected components of a graph whose nodes are integer row ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from chaintally.scratch import ScratchTables
from chaintally.session import store_with_metrics

_FOREST_SCHEMA = "node long, root long, own boolean"


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the minimum node of each one's component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one edge from every non-root node to its local root.

    An edge is flagged `own` if its node appeared in the first column. The last such edge is carried over
    to the next batch, so a partition sorted by that column yields one `own` edge per node.
    """
    carryover = None
    for batch in filter(len, batches):
        src, dst = (column.to_numpy() for column in batch.columns)
        if carryover is not None:
            src = np.append(carryover["node"], src)
            dst = np.append(carryover["root"], dst)
        nodes, roots = find_local_roots(src, dst)
        edges = pa.record_batch(
            {"node": nodes, "root": roots, "own": np.isin(nodes, src)}
        )
        yield edges.filter((nodes != roots) & (nodes != src[-1]))
        carryover = edges.filter((nodes != roots) & (nodes == src[-1]))
    if carryover is not None:
        yield carryover


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root `node` to its component's minimum node (`root`), given edges as two integer columns.

    Each iteration contracts the edges within tasks and then points every node at its grandparent (pointer
    jumping), which halves long paths. It runs until only stars remain. A high-degree node emits one edge per batch.
    """
    edges = edges.mapInArrow(_contract_to_stars, _FOREST_SCHEMA).drop("own")
    stale_tables = []
    while True:
        contracted = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_to_stars, _FOREST_SCHEMA)
        )
        forest, metrics = store_with_metrics(
            scratch.store, contracted, unmerged="count_if(NOT own)"
        )
        scratch.release(*stale_tables)
        parents = forest.filter("own").selectExpr("node AS root", "root AS above")
        if not metrics["unmerged"] and not forest.join(parents, "root", "semi").count():
            return forest.drop("own")
        edges = forest.join(parents, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        stale_tables = [forest]


def with_component_ids(
    rows: DataFrame, id_column: str, components: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add `component_id`, the minimum id in each `node`'s component, and a `kept` flag for rows with that id."""
    with_roots = rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id"), count("*").alias("members")
    )
    return (
        with_roots.join(
            scratch.store(component_ids.filter("members > 1").drop("members")),
            "root",
            "left",
        )
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
        .drop("node", "root")
    )
