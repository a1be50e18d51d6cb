"""Data quality and reconciliation checks for the indexed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import (
    audits,
    changelog,
    deliveries,
    governance,
    history,
    ledger,
)
from chaintally.operators.airdrop_losses import losses_by_list
from chaintally.operators.wrapped_calls import COMMON_WRAPPERS
from chaintally.sources.dataset import Dataset


def decode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contract's raw logs by outcome: decoded, rejected, ignored or duplicate."""
    dataset = Dataset(spark, data_dir)
    return audits.decode_coverage(
        dataset.logs(), dataset.catalog.events(), dataset.watched
    )


def unknown_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event topics missing from the catalogue, to help decide which definitions to add next."""
    dataset = Dataset(spark, data_dir)
    return audits.unknown_topics(dataset.logs(), dataset.catalog.events())


def superseded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocks superseded by a chain reorganisation or replay, with the rollback depth."""
    return deliveries.find_superseded_deliveries(
        deliveries.with_header(Dataset(spark, data_dir).table("block_feed"))
    )


def sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each stream's cursor lags the logs, and how many events a rollback to it would retract."""
    dataset = Dataset(spark, data_dir)
    return audits.sync_lag(
        dataset.cursor_history(), dataset.logs(), changelog.live(dataset.signed_stack())
    )


def changelog_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log positions where the stored tables have duplicate inserts, unmatched retractions or conflicting events."""
    return audits.find_changelog_anomalies(Dataset(spark, data_dir).signed_stack())


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance ever goes negative, which indicates missing history or a fake token."""
    return ledger.find_overdrawn_accounts(Dataset(spark, data_dir).transfers())


def vote_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vote changes that do not start from the previous vote balance, which indicates missing or spurious events."""
    return governance.vote_chain_breaks(
        Dataset(spark, data_dir).live("DelegateVotesChanged")
    )


def reconcile_delegated_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delegate's reported votes with the balances of its delegators."""
    dataset = Dataset(spark, data_dir)
    return governance.reconcile_votes(
        dataset.live("DelegateVotesChanged"),
        dataset.live("DelegateChanged"),
        dataset.transfers(),
    )


def reconcile_node_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile indexed balances, votes and supply with node responses at the same block."""
    dataset = Dataset(spark, data_dir)
    return history.compare_with_node(
        dataset.table("contract_calls"),
        dataset.transfers(),
        dataset.live("DelegateVotesChanged"),
    )


def reconcile_tables_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events present only in the stored tables or only in the raw logs, within the blocks that both cover."""
    dataset = Dataset(spark, data_dir)
    return audits.compare_with_logs(
        dataset.signed_stack(), dataset.logs(), dataset.token_events
    )


def verify_airdrop_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paid airdrop claim against the active Merkle root: valid, wrongly paid, outdated, forged or unknown."""
    return Dataset(spark, data_dir).verified_claims()


def airdrop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid, excess, duplicate and invalid-proof payouts per airdrop list, including relayed and batched claims."""
    return losses_by_list(Dataset(spark, data_dir).verified_claims(COMMON_WRAPPERS))
