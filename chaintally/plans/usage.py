"""Token usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import activity, airdrops, trades
from chaintally.session import scratch_table
from chaintally.sources.dataset import Dataset


def avg_active_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average balance of active wallets per token and day."""
    return activity.average_active_balance(Dataset(spark, data_dir).transfers())


def daily_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per token: transfers, volume, users and closing supply."""
    return activity.daily_summary(Dataset(spark, data_dir).transfers())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of a token's new users."""
    return activity.cohort_retention(Dataset(spark, data_dir).transfers())


def flows_between_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly flows between account labels, such as exchanges and pools."""
    dataset = Dataset(spark, data_dir)
    return activity.label_flows(dataset.transfers(), dataset.labels())


def airdrop_sell_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize whether airdrop claimants hold their tokens or transfer them within a week."""
    dataset = Dataset(spark, data_dir)
    return airdrops.summarize_sell_off(dataset.live("Claim"), dataset.transfers())


def airdrop_collectors(
    spark: SparkSession, data_dir: str, min_claimants: int = 3
) -> DataFrame:
    """Find wallets that receive airdropped tokens from many claimants, a sign of airdrop farming."""
    dataset = Dataset(spark, data_dir)
    return airdrops.find_collector_wallets(
        dataset.live("Claim"), dataset.transfers(), dataset.labels(), min_claimants
    )


def transfers_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each token's transfers by the function call that triggered them, directly or via other contracts."""
    dataset = Dataset(spark, data_dir)
    return trades.summarize_by_entry_point(
        dataset.decoded("Transfer"),
        dataset.table("raw_transactions"),
        dataset.catalog.functions(),
    )


def transaction_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swaps from the tokens that each transaction's sender pays and receives."""
    dataset = Dataset(spark, data_dir)
    return trades.detect_swaps(
        dataset.decoded("Transfer"), dataset.table("raw_transactions")
    )


def swap_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily price candles and volumes for each traded token pair from on-chain swaps."""
    dataset = Dataset(spark, data_dir)
    return trades.build_price_candles(
        scratch_table(dataset.decoded("Transfer")), dataset.table("raw_transactions")
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that transfer the same amount back and forth within a day, a sign of wash trading."""
    return trades.detect_round_trips(Dataset(spark, data_dir).transfers())
