"""Reports that traverse the transfer and delegation graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import graph
from chaintally.sources.dataset import Dataset


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the transfer graph, excluding services that would link unrelated wallets."""
    dataset = Dataset(spark, data_dir)
    return graph.find_account_clusters(dataset.transfers(), dataset.labels())


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the transfer graph."""
    return graph.page_rank(Dataset(spark, data_dir).transfers())


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that tokens from a known thief could have reached, with the earliest arrival."""
    dataset = Dataset(spark, data_dir)
    return graph.trace_thefts(dataset.transfers(), dataset.labels())


def delegation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's delegation chain to its final delegate, or flag a cycle."""
    return graph.resolve_delegation_chains(
        Dataset(spark, data_dir).live("DelegateChanged")
    )
