"""Approximate aggregates using fixed-size sketches, which merge across tasks regardless of group size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from chaintally.functions import times
from chaintally.operators import ledger
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.operators.running import count, running_aggregate_by_value
from chaintally.session import checkpoint

# 2**14 buckets estimate a distinct count with a standard error of 0.8%.
HLL_BITS = 14
# 2**13 retained hashes estimate a Jaccard index with a standard error of at most 0.006.
THETA_BITS = 13
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2000
# Per-task sketches are first merged in this many groups, so that no single task merges all of them.
_MERGE_GROUPS = 64


def daily_account_sketches(transfers: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active accounts per token and day."""
    return (
        ledger.account_legs(transfers)
        .groupBy("contract", times.utc_day("block_time").alias("day"))
        .agg(hll_sketch_agg("account", HLL_BITS).alias("sketch"))
        .withColumn("month", times.month_of_day("day"))
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per token and month, with totals under contract `all` and month 0."""
    return (
        sketches.groupBy("contract", "month")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .cube("contract", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_accounts"))
        .fillna({"contract": "all", "month": 0})
    )


def estimate_value_quantiles(
    transfers: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate transfer value at each percentile for each token."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("value").cast("double"), fractions, QUANTILE_ACCURACY
    )
    return (
        transfers.groupBy("contract")
        .agg(
            F.count("*").alias("transfers"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "approx_value"))
        .select("contract", "percentile", "transfers", "approx_value")
    )


def find_heavy_hitters(
    transfers: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Return all accounts with at least `share` of sender and receiver appearances, and none below `share - tolerance`."""
    # A frequent-items sketch of k items miscounts by at most 2.7 / k of its input: under half the tolerance.
    max_tracked = math.ceil(6 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
    )
    return (
        ledger.account_legs(transfers)
        .select("account", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(account, {max_tracked})").alias("summary"),
            F.count("*").alias("seen"),
        )
        # Spark fails to combine zero sketches. Grouping by a constant key skips the aggregate on empty input.
        .groupBy(lit("all").alias("scope"))
        .agg(expr(top_k_sql).alias("frequent"), F.sum("seen").alias("seen"))
        .select("seen", inline("frequent").alias("account", "appearances"))
        .filter(col("appearances") >= col("seen") * (share - tolerance / 2))
        .drop("seen")
    )


def estimate_audience_overlap(
    transfers: DataFrame, contracts: ContractSet
) -> DataFrame:
    """Estimate the Jaccard index of the receiver sets for each pair of tokens in `contracts`.

    Each token is first reduced to one theta sketch, so the pair count depends on the token list, not the data volume.
    """
    audiences = (
        filter_by_contracts(transfers, contracts)
        .filter((col("value") != "0") & ledger.is_account("to_address"))
        .groupBy("contract")
        .agg(theta_sketch_agg("to_address", THETA_BITS).alias("sketch"))
    )
    ranked = checkpoint(
        running_aggregate_by_value(
            audiences.withColumn("all", lit(0)), ["all"], ["contract"], place=count()
        )
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_BITS + 2))
    return (
        ranked.filter("place > 1")
        .selectExpr(
            "contract AS contract_b",
            "sketch AS b",
            "explode(sequence(1, place - 1)) AS place",
        )
        .join(
            ranked.selectExpr("contract AS contract_a", "sketch AS a", "place"), "place"
        )
        .select(
            "contract_a",
            "contract_b",
            least(intersection_size / union_size, lit(1.0)).alias("jaccard"),
        )
    )
