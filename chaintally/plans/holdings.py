"""Reports on token holdings, allowances and voting power."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import approvals, governance, holders, ledger
from chaintally.plans.defaults import write_and_read_back
from chaintally.sources.dataset import Dataset
from chaintally.sources.tables import Table

REWARD_PERIOD = (datetime(2024, 2, 1), datetime(2024, 3, 1))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's transfers in order, with a running balance."""
    return ledger.build_account_statements(Dataset(spark, data_dir).transfers())


def month_end_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of all holders and their balances."""
    snapshots = holders.month_end_snapshots(Dataset(spark, data_dir).transfers())
    return write_and_read_back(
        Table("month_end_holders", dict(snapshots.dtypes), ledger.HOLDING_KEY),
        snapshots,
    )


def top_holders(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the largest holders of each token, with their share and label."""
    dataset = Dataset(spark, data_dir)
    return holders.top_holders(dataset.transfers(), dataset.labels(), top_n)


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holder concentration metrics for each token."""
    return holders.compute_concentration(Dataset(spark, data_dir).transfers())


def daily_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's holders per day, along with holders gained and lost."""
    return holders.count_daily_holders(Dataset(spark, data_dir).transfers())


def time_weighted_balances(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = REWARD_PERIOD,
) -> DataFrame:
    """Compute each account's time-weighted average balance over a reward period, for calculating payouts."""
    return holders.compute_time_weighted_balances(
        Dataset(spark, data_dir).transfers(), *period
    )


def supply_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each token's current holdings by acquisition week."""
    return holders.supply_by_age(Dataset(spark, data_dir).transfers())


def allowance_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount each spender can currently transfer under active approvals."""
    dataset = Dataset(spark, data_dir)
    return approvals.exposure(dataset.live("Approval"), dataset.transfers())


def delegate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each token's delegates by voting power, with their vote share and delegator count."""
    dataset = Dataset(spark, data_dir)
    return governance.rank_delegates(
        dataset.live("DelegateVotesChanged"), dataset.live("DelegateChanged")
    )
