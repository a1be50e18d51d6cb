"""Salted many-to-one joins for skewed keys.

The fact rows of each hot key are salted into shards, and that key's dimension row is replicated to
each shard. All other keys join as usual, and neither side has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from chaintally.operators.hot_keys import find_hot_keys
from chaintally.session import cached


def _with_shard_count(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.join(broadcast(hot_keys), list(keys), "left")


@dataclass(frozen=True)
class ShardedFacts:
    """The fact side of a join, salted with a `_shard` column. `hot` lists the keys with multiple shards."""

    rows: DataFrame
    keys: Sequence[str]
    hot: DataFrame

    @classmethod
    def split(cls, facts: DataFrame, keys: Sequence[str]) -> ShardedFacts:
        """Assign rows to shards by content hash, so the assignment is deterministic across task retries."""
        hot_keys = find_hot_keys(facts, keys)
        shard = coalesce(pmod(xxhash64(*facts.columns), col("_shards")), lit(0))
        return cls(
            _with_shard_count(facts, hot_keys, keys)
            .withColumn("_shard", shard)
            .drop("_shards"),
            keys,
            hot_keys,
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns that the join shuffles by."""
        return [*self.keys, "_shard"]

    def join(self, dimension: DataFrame, how: str) -> DataFrame:
        """Inner or left join the facts to `dimension`, which must have one row per key."""
        shard_ids = expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
        dimension = _with_shard_count(dimension, self.hot, self.keys).withColumn(
            "_shard", shard_ids
        )
        return self.rows.join(dimension, self.join_keys, how).drop("_shard", "_shards")


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to `dimension`, which must be unique on `keys`. Identical fact rows share a shard."""
    return ShardedFacts.split(facts, keys).join(dimension, how)


@contextmanager
def repeated_lookups(facts: DataFrame, keys: Sequence[str]) -> Iterator[ShardedFacts]:
    """Shard, partition, sort and cache `facts` once, for reuse in iterative joins."""
    sharded = ShardedFacts.split(facts, keys)
    partitioned = sharded.rows.repartition(*sharded.join_keys).sortWithinPartitions(
        *sharded.join_keys
    )
    with cached(partitioned, keep_partitioning=True):
        yield ShardedFacts(partitioned, keys, sharded.hot)
