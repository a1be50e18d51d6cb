"""Plans that reproduce the results of token contract view functions for all contracts and accounts in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.abi import index_by_hash
from chaintally.operators import (
    airdrop_trees,
    airdrops,
    approvals,
    calls,
    claim_proofs,
    governance,
    history,
    ledger,
    logs,
    spending,
)
from chaintally.operators.wrapped_calls import COMMON_WRAPPERS, find_function_calls
from chaintally.sources.dataset import Dataset


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance, total received and total sent for each account and token."""
    return ledger.account_totals(Dataset(spark, data_dir).transfers())


def total_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's total supply from its mints and burns."""
    return ledger.supply(Dataset(spark, data_dir).transfers())


def past_total_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token's supply as of the end of each probe's block."""
    dataset = Dataset(spark, data_dir)
    supply_as_of = history.get_supply_as_of(
        dataset.transfers(), dataset.probes().drop("account")
    )
    return supply_as_of.select("probe_id", "contract", "block_number", "supply")


def past_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's balance as of the end of each probe's block."""
    dataset = Dataset(spark, data_dir)
    return history.past_balances(dataset.transfers(), dataset.probes()).select(
        "probe_id", "balance"
    )


def allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest approved allowance for each token, owner and spender."""
    return approvals.get_latest_allowances(Dataset(spark, data_dir).live("Approval"))


def allowance_after_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approval and `transferFrom` spend in the raw logs, with the allowance remaining after it."""
    dataset = Dataset(spark, data_dir)
    events = map(dataset.token_entry, ("Approval", "Transfer"))
    approval_logs, transfer_logs = (
        logs.decode_event(dataset.logs([event]), event) for event in events
    )
    functions = [
        function
        for function in index_by_hash(dataset.catalog.functions()).values()
        if function.name == "transferFrom"
    ]
    return spending.replay_allowances(
        approval_logs,
        spending.find_spends(
            transfer_logs, dataset.table("raw_transactions"), functions
        ),
    )


def remaining_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spender's logged allowance and the amount left after spends, including relayed and batched ones."""
    dataset = Dataset(spark, data_dir)
    events = map(dataset.token_entry, ("Approval", "Transfer"))
    approval_logs, transfer_logs = (
        logs.decode_event(dataset.logs([event]), event) for event in events
    )
    transfer_from_calls = find_function_calls(
        dataset.table("raw_transactions"), spending.TRANSFER_FROM, COMMON_WRAPPERS
    )
    spends = spending.find_wrapped_spends(transfer_logs, transfer_from_calls)
    return spending.get_remaining_allowances(
        spending.replay_allowances(approval_logs, spends)
    )


def current_delegates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest delegate."""
    return governance.current_delegates(
        Dataset(spark, data_dir).live("DelegateChanged")
    )


def past_delegates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's delegate as of the end of each probe's block, or the zero address if it had none."""
    dataset = Dataset(spark, data_dir)
    delegates_as_of = history.past_delegates(
        dataset.live("DelegateChanged"), dataset.probes()
    )
    return delegates_as_of.select("probe_id", "delegate", "from_block")


def delegation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's delegations with their effective block ranges."""
    return governance.delegation_periods(
        Dataset(spark, data_dir).live("DelegateChanged")
    )


def current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delegate's current voting power."""
    votes = governance.current_votes(
        Dataset(spark, data_dir).live("DelegateVotesChanged")
    )
    return votes.withColumnRenamed("delegate", "account")


def vote_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delegate's voting power checkpoints, indexed as in contract storage."""
    return governance.vote_checkpoints(
        Dataset(spark, data_dir).live("DelegateVotesChanged")
    )


def past_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's voting power as of the end of each probe's block."""
    dataset = Dataset(spark, data_dir)
    votes_as_of = history.get_votes_as_of(
        dataset.live("DelegateVotesChanged"), dataset.probes()
    )
    return votes_as_of.select("probe_id", "votes", "from_block")


def claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airdrop claim status and claimed amount for each probed account."""
    dataset = Dataset(spark, data_dir)
    return airdrops.claim_status(dataset.live("Claim"), dataset.probes())


def claim_status_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airdrop's claim status by index, from proofs verified against the Merkle root active at claim time."""
    dataset = Dataset(spark, data_dir)
    return claim_proofs.get_claim_status_ranges(
        dataset.verified_claims(), dataset.airdrop_roots
    )


def build_airdrop_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an airdrop Merkle tree of each token's holders, returning the root and each holder's proof and claim index."""
    return airdrop_trees.build_merkle_tree(Dataset(spark, data_dir).transfers())


def current_owner_and_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's current owner and airdrop Merkle root."""
    dataset = Dataset(spark, data_dir)
    return governance.get_current_owner_and_root(
        dataset.live("OwnershipTransferred"), dataset.live("MerkleRootChanged")
    )


def signature_nonces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a lower bound on each signer's next nonce from signed calls, their logs and node responses."""
    dataset = Dataset(spark, data_dir)
    signed_call_specs = {
        "permit": ("Approval", "owner"),
        "delegateBySig": ("DelegateChanged", "delegator"),
    }
    logs_by_function = {}
    for function_name, (event_name, signer_column) in signed_call_specs.items():
        decoded = logs.decode_event(dataset.logs(), dataset.token_entry(event_name))
        logs_by_function[dataset.token_entry(function_name)] = (
            decoded.withColumnRenamed(signer_column, "account")
        )
    nonce_responses = approvals.decode_nonce_replies(
        dataset.table("contract_calls"), dataset.token_entry("nonces")
    )
    return approvals.infer_next_nonces(
        logs_by_function, dataset.table("raw_transactions"), nonce_responses
    )


def contract_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's name, symbol, decimals and other zero-argument views from the latest node responses."""
    dataset = Dataset(spark, data_dir)
    return calls.get_latest_constants(
        dataset.table("contract_calls"), dataset.catalog.functions()
    )
