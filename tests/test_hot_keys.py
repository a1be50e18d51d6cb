"""Test that splitting hot keys reduces partition skew without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from chaintally.operators import holders, hot_keys, trades
from chaintally.operators.lookup import lookup, repeated_lookups
from chaintally.operators.running import (
    Reach,
    count,
    greatest,
    least,
    running,
    running_aggregate_by_value,
    span,
    total,
)
from tests.chain import FEBRUARY, TOKEN, A, B, make_df, utc_datetime, stored
from tests.compare import collect_sorted_rows

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on key 0, in a session with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(hot_keys.HOT_KEY_THRESHOLD_CONF, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 9 = 0 THEN 1 WHEN id % 101 > 0 THEN id % 500 END AS key"
    return session.range(ROWS).selectExpr(
        key_expr, "id * 97 AS block_number", "nullif(hash(id) % 7, 0) AS n"
    )


def max_task_share(rows) -> float:
    partition_ids = rows.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / len(partition_ids)


@pytest.mark.parametrize("reach", Reach)
def test_running_aggregates_match_native_window(skewed, reach):
    window = (
        Window.partitionBy("key")
        .orderBy("block_number")
        .rowsBetween(Window.unboundedPreceding, reach.value)
    )
    expected_df = skewed.select(
        "*", F.sum("n").over(window), F.min("n").over(window), F.max("n").over(window)
    )
    aggregates = {
        agg_fn.__name__: agg_fn(col("n"), reach) for agg_fn in (total, least, greatest)
    }
    result_df = running(skewed, ["key"], ["block_number"], span(), **aggregates)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_task_share(result_df) < 0.25 < 0.5 < max_task_share(expected_df)


@pytest.mark.parametrize("reach", Reach)
def test_running_total_splits_skew_within_a_single_block(skewed, reach):
    hot_block_expr = (
        "IF(block_number BETWEEN 20000 AND 560000, 20000, block_number) AS block_number"
    )
    df = skewed.selectExpr("key", hot_block_expr, "block_number AS log_index", "n")
    order_by = ["block_number", "log_index"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, reach.value)
    )
    expected_df = df.select("*", F.sum("n").over(window))
    result_df = running(df, ["key"], order_by, span(), total=total(col("n"), reach))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_task_share(result_df) < 0.4 < 0.5 < max_task_share(expected_df)


def test_ranking_splits_hot_keys_with_tied_values(skewed):
    order_by = [desc("n"), "block_number"]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    result_df = running_aggregate_by_value(skewed, ["key"], order_by, place=count())
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_task_share(result_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_native_join(skewed, how):
    dimension_df = skewed.sparkSession.range(0, 300).selectExpr(
        "id AS key", "-id AS answer"
    )
    expected_df = skewed.join(dimension_df, "key", how)
    result_df = lookup(skewed, dimension_df, ["key"], how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_task_share(result_df) < 0.25 < 0.5 < max_task_share(expected_df)
    with repeated_lookups(skewed, ["key"]) as facts:
        assert collect_sorted_rows(
            facts.join(dimension_df, how)
        ) == collect_sorted_rows(expected_df)


def test_hot_key_count_is_bounded_by_threshold_that_scales_with_row_count(
    skewed, monkeypatch
):
    assert sorted(hot_keys.find_hot_keys(skewed, ["key"]).collect()) == [
        (0, 30),
        (1, 4),
    ]
    monkeypatch.setattr(hot_keys, "FINEST_SPLIT", 5)
    assert hot_keys.find_hot_keys(skewed, ["key"]).collect() == [(0, 5)]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("block_number"))
    )
    assert collect_sorted_rows(
        running(skewed, ["key"], ["block_number"], span(), place=count())
    ) == collect_sorted_rows(expected_df)


@pytest.fixture
def shards_found(monkeypatch):
    """Record the maximum shard count returned by each `find_hot_keys` call."""
    max_shard_counts = []

    def find_hot_keys_spy(rows, keys):
        hot_keys_df = hot_keys.find_hot_keys(rows, keys)
        max_shard_counts.append(hot_keys_df.agg(F.max("_shards")).first()[0])
        return hot_keys_df

    for module in ("running", "lookup"):
        monkeypatch.setattr(
            f"chaintally.operators.{module}.find_hot_keys", find_hot_keys_spy
        )
    return max_shard_counts


def make_round_trip_transfers(spark, interval_seconds):
    """Build 1,000 transfers of value 5 that alternate between A to B and B to A."""
    account_pairs = [(A, B), (B, A)] * 500
    rows = [
        stored("Transfer", *pair, 5, block=n, second=FEBRUARY + n * interval_seconds)
        for n, pair in enumerate(account_pairs)
    ]
    return make_df(spark, "evt_transfer", rows).drop("sign")


def test_time_weighted_balances_split_hot_accounts(skewed, shards_found):
    result_df = holders.compute_time_weighted_balances(
        make_round_trip_transfers(skewed.sparkSession, 10),
        utc_datetime(FEBRUARY),
        utc_datetime(FEBRUARY + 10_000),
    )
    assert (result_df.collect(), shards_found) == ([(TOKEN, B, 5000, 2.5)], [10])


def test_round_trip_detection_splits_hot_keys_with_identical_timestamps(
    skewed, shards_found
):
    result_df = trades.detect_round_trips(
        make_round_trip_transfers(skewed.sparkSession, 0)
    )
    assert (collect_sorted_rows(result_df), shards_found) == (
        [(TOKEN, A, B, 500, "2500"), (TOKEN, B, A, 499, "2495")],
        [10],
    )
