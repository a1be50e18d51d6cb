"""Detect hot (skewed) keys that have too many rows for one task, such as a popular token or an exchange."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chaintally.session import cached

# Spark config key for the row count above which a key is sharded.
HOT_KEY_THRESHOLD_CONF = "spark.chaintally.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 20_000
# There is no benefit in creating more shards than a stage has tasks on any cluster.
FINEST_SPLIT = 500_000


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which a key can be hot, from the session config of `rows`."""
    return int(
        rows.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the shard size, with the required shard count in `_shards`.

    The shard size is the larger of the configured threshold and 1/`FINEST_SPLIT` of the total rows of
    all keys above that threshold. Fewer than `FINEST_SPLIT` keys can exceed it, so the result is
    materialized eagerly and is safe to broadcast.
    """
    candidates = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > get_hot_key_threshold(rows))
    )
    with cached(candidates):
        (total_rows,) = candidates.agg(F.sum("_rows")).first()
        rows_per_shard = max(
            get_hot_key_threshold(rows), math.ceil((total_rows or 0) / FINEST_SPLIT)
        )
        hot_keys = candidates.filter(f"_rows > {rows_per_shard}").select(
            *keys, expr(f"ceil(_rows / {rows_per_shard}) AS _shards")
        )
        return rows.sparkSession.createDataFrame(hot_keys.toArrow())
