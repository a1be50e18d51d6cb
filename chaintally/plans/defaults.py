"""Default settings and scratch warehouse helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.session import new_scratch_path
from chaintally.sources.dataset import Dataset
from chaintally.sources.tables import DEFAULT_PREFIX, Table
from chaintally.sources.warehouse import Warehouse, TableWrite

NETWORK = "mainnet"
START_HEIGHT = 25_000_000
REPLAY_BATCHES = 3


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    """Write `rows` as the only table of a new warehouse, and read them back."""
    warehouse = create_warehouse(rows.sparkSession)
    warehouse.create(table)
    warehouse.commit([TableWrite(table, rows)])
    return warehouse.current(table)


def create_token_store(dataset: Dataset, warehouse: Warehouse) -> EventStore:
    """Create an event store for the dataset's token events."""
    return EventStore(warehouse, dataset.token_events, DEFAULT_PREFIX)


def create_watched_indexer(dataset: Dataset, warehouse: Warehouse) -> Indexer:
    """Create a mainnet indexer for the watched contracts' token events."""
    return Indexer(create_token_store(dataset, warehouse), NETWORK, dataset.watched)
