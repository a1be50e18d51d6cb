"""Token allowances and signed permits. See `spending` for allowances that also deduct spends a token does not log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    struct,
    when,
)

from chaintally.abi import Entry
from chaintally.functions import amounts
from chaintally.functions.words import ADDRESS_DIGITS, MAX_UINT256, is_hex
from chaintally.operators import changelog, ledger
from chaintally.operators.calls import decode_calls, decode_results
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.lookup import lookup
from chaintally.session import checkpoint

ALLOWANCE_KEY = ("contract", "owner", "spender")


def is_unlimited() -> Column:
    """Return whether `value` is the maximum uint256, which by convention means an unlimited allowance."""
    return col("value") == MAX_UINT256


def get_latest_allowances(approvals: DataFrame) -> DataFrame:
    """Return the latest approved `value` for each token, owner and spender."""
    latest_approvals = changelog.latest(approvals, ALLOWANCE_KEY)
    return latest_approvals.select(
        *ALLOWANCE_KEY, "value", "block_number", is_unlimited().alias("unlimited")
    )


def exposure(approvals: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute each spender's current exposure: the lesser of allowance and balance, summed over its owners."""
    active_allowances = (
        get_latest_allowances(approvals).filter("value != '0'").drop("block_number")
    )
    balances = ledger.balances(
        ledger.filter_balance_changing(transfers)
    ).withColumnRenamed("account", "owner")
    available_balance = greatest(amounts.normalize("balance"), amounts.zero())
    return amounts.as_text(
        lookup(active_allowances, balances, ["contract", "owner"])
        .withColumn("allowed", amounts.parse("value"))
        .withColumn("at_risk", least(amounts.normalize("allowed"), available_balance))
        .groupBy("contract", "spender")
        .agg(
            count("*").alias("owners"),
            count_if("unlimited").alias("unlimited_owners"),
            amounts.total("at_risk").alias("exposure"),
        )
    )


def _find_signed_calls(
    signed_events: Mapping[Entry, DataFrame], transactions: DataFrame
) -> DataFrame:
    """Return one row per signed call sent directly to a token, with its `position` and `nonce` argument, if any."""
    columns = [*changelog.POSITION_KEY, "transaction_hash", *HOLDING_KEY]
    event_dfs = (
        df.select(*columns, lit(entry.name).alias("function_name"))
        for entry, df in signed_events.items()
    )
    nonce_indices = {
        entry.name: list(entry.columns).index("nonce")
        for entry in signed_events
        if "nonce" in entry.columns
    }
    nonce_exprs = (
        when(col("function_name") == name, get("args", index))
        for name, index in nonce_indices.items()
    )
    call_key = ["block_number", "transaction_hash", "contract", "function_name"]
    submitted_calls = (
        decode_calls(
            transactions.withColumnRenamed("to_address", "contract"),
            list(signed_events),
        )
        .select(
            *call_key, coalesce(*nonce_exprs, lit(None).cast("string")).alias("nonce")
        )
        .distinct()
    )
    executed_calls = lookup(
        reduce(DataFrame.union, event_dfs).distinct(),
        submitted_calls,
        call_key,
        "inner",
    )
    return executed_calls.groupBy(*call_key, "account", "nonce").agg(
        F.min(changelog.position()).alias("position")
    )


def infer_next_nonces(
    signed_events: Mapping[Entry, DataFrame],
    transactions: DataFrame,
    replies: DataFrame,
) -> DataFrame:
    """Infer `min_nonce`, a lower bound on the nonce required for each account's next signed message.

    `signed_events` maps each function that takes a signature to the events that confirm it succeeded,
    with the signer as `account`. `replies` holds each account's end-of-block `nonce` as reported by a node.
    A reply, or an executed call with an explicit nonce, establishes the exact value at `anchor_block`.
    Uses after the latest anchor (`later_uses`) are added to it; without an anchor, all uses are counted.
    Signatures relayed through another contract or used outside the given blocks are not visible, so the
    actual nonce may be higher.
    """
    signed_calls = checkpoint(_find_signed_calls(signed_events, transactions))
    next_nonce = amounts.text(amounts.add(amounts.parse("nonce"), amounts.constant(1)))
    end_of_block = struct("block_number", lit(2**31 - 1).alias("log_index"))
    anchors = (
        signed_calls.filter("nonce IS NOT NULL")
        .select(*HOLDING_KEY, "position", next_nonce.alias("nonce"))
        .union(replies.select(*HOLDING_KEY, end_of_block, "nonce"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.max(struct("position", length("nonce").alias("digits"), "nonce")).alias(
                "anchor"
            )
        )
    )
    calls_after_anchor = lookup(signed_calls, anchors, HOLDING_KEY).filter(
        "anchor IS NULL OR position > anchor.position"
    )
    return (
        calls_after_anchor.groupBy(*HOLDING_KEY)
        .agg(count("*").alias("later_uses"))
        .join(anchors, list(HOLDING_KEY), "full")
        .selectExpr(
            *HOLDING_KEY,
            "anchor.nonce",
            "anchor.position.block_number",
            "coalesce(later_uses, 0) AS later_uses",
        )
        .withColumn(
            "min_nonce",
            amounts.text(
                amounts.add(amounts.parse("nonce"), amounts.parse_signed("later_uses"))
            ),
        )
        .selectExpr(
            *HOLDING_KEY, "min_nonce", "block_number AS anchor_block", "later_uses"
        )
    )


def decode_nonce_replies(calls: DataFrame, nonces_function: Entry) -> DataFrame:
    """Decode a node's replies to `nonces(account)` calls, dropping any that cannot be decoded."""
    has_single_address_arg = (
        f"array_size(args) = 1 AND {is_hex('get(args, 0)', ADDRESS_DIGITS)}"
    )
    return (
        decode_results(calls, [nonces_function])
        .filter(f"status = 'ok' AND {has_single_address_arg}")
        .selectExpr(
            "lower(contract) AS contract",
            "lower(args[0]) AS account",
            "block_number",
            "results[0] AS nonce",
        )
    )
