"""Derive delegation, voting power and ownership from live events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, length, lit, struct

from chaintally.functions import amounts
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.running import (
    Reach,
    amount_total,
    count,
    greatest,
    least,
    running,
    running_aggregate_by_value,
    span,
)

DELEGATE_KEY = ("contract", "delegate")
DELEGATOR_KEY = ("contract", "delegator")


def current_delegates(delegations: DataFrame) -> DataFrame:
    """Return the latest `delegate` and the number of delegation events for each contract and `account`."""
    latest = changelog.latest(delegations, DELEGATOR_KEY, changes=F.count("*"))
    return latest.selectExpr(
        "contract",
        "delegator AS account",
        "to_delegate AS delegate",
        "block_number",
        "changes",
    )


def current_votes(vote_changes: DataFrame) -> DataFrame:
    """Return the current `votes` of each `delegate` and the block of the last update."""
    return changelog.latest(vote_changes, DELEGATE_KEY).selectExpr(
        *DELEGATE_KEY, "new_balance AS votes", "block_number"
    )


def vote_checkpoints(vote_changes: DataFrame) -> DataFrame:
    """Return each delegate's votes at the end of every block that updated them, indexed from 0."""
    per_block = changelog.latest(vote_changes, [*DELEGATE_KEY, "block_number"])
    numbered = running(
        per_block,
        DELEGATE_KEY,
        ["block_number"],
        span(),
        number=count(),
        size=count(Reach.WHOLE_GROUP),
    )
    return numbered.selectExpr(
        "contract",
        "delegate AS account",
        "number - 1 AS position",
        "block_number AS from_block",
        "new_balance AS votes",
        "size AS num_checkpoints",
    )


def vote_chain_breaks(vote_changes: DataFrame) -> DataFrame:
    """Return vote changes whose `previous_balance` differs from the preceding event's `new_balance` (0 if none)."""
    order_cols = changelog.chain_order_columns(vote_changes, DELEGATE_KEY)
    previous = greatest(struct(*order_cols), Reach.BEFORE_ROW)
    with_expected = running(
        vote_changes,
        DELEGATE_KEY,
        order_cols,
        span(),
        event_no=count(),
        previous=previous,
    ).selectExpr(
        *DELEGATE_KEY,
        "event_no",
        *changelog.POSITION_KEY,
        "previous.block_number AS previous_block",
        "coalesce(previous.new_balance, '0') AS expected",
        "previous_balance",
    )
    return with_expected.filter("previous_balance != expected")


def rank_delegates(vote_changes: DataFrame, delegations: DataFrame) -> DataFrame:
    """Rank delegates with non-zero votes per token, adding their vote `share` and number of `delegators`."""
    delegator_counts = (
        current_delegates(delegations)
        .groupBy(*DELEGATE_KEY)
        .agg(F.count("*").alias("delegators"))
    )
    delegates = (
        current_votes(vote_changes)
        .filter("votes != '0'")
        .join(delegator_counts, list(DELEGATE_KEY), "left")
        .select(
            *DELEGATE_KEY, "votes", coalesce("delegators", lit(0)).alias("delegators")
        )
    )
    rank_order = [length("votes").desc(), desc("votes"), "delegate"]
    total_votes = amount_total(amounts.parse("votes"), Reach.WHOLE_GROUP)
    ranked = running_aggregate_by_value(
        delegates, ["contract"], rank_order, vote_rank=count(), all_votes=total_votes
    )
    share = col("votes").cast("double") / amounts.to_double("all_votes")
    return ranked.select(
        *DELEGATE_KEY, "votes", "vote_rank", share.alias("share"), "delegators"
    )


def delegation_periods(delegations: DataFrame) -> DataFrame:
    """Split each delegator's history into numbered periods with the same delegate. The last has a null `to_block`."""
    order_cols = changelog.chain_order_columns(delegations, DELEGATOR_KEY)
    with_previous = running(
        delegations,
        DELEGATOR_KEY,
        order_cols,
        span(),
        previous=greatest(struct(*order_cols), Reach.BEFORE_ROW),
    )
    period_starts = with_previous.filter(
        "previous.to_delegate IS DISTINCT FROM to_delegate"
    ).drop("previous")
    periods = running(
        period_starts,
        DELEGATOR_KEY,
        [desc(name) for name in order_cols],
        -span(),
        to_block=least(col("block_number"), Reach.BEFORE_ROW),
        from_the_end=count(),
        periods=count(Reach.WHOLE_GROUP),
    )
    return periods.selectExpr(
        *DELEGATOR_KEY,
        "periods - from_the_end + 1 AS period_no",
        "to_delegate AS delegate",
        "block_number AS from_block",
        "to_block",
    )


def reconcile_votes(
    vote_changes: DataFrame, delegations: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compare each delegate's `reported` votes with the sum of the balances `delegated` to them."""
    delegated = current_delegates(delegations).join(
        ledger.balances(transfers), list(HOLDING_KEY), "left"
    )
    reported = current_votes(vote_changes).select(
        *DELEGATE_KEY, amounts.parse("votes").alias("votes")
    )
    return amounts.as_text(
        reported.unionByName(
            delegated.select(*DELEGATE_KEY, "balance"), allowMissingColumns=True
        )
        .filter(ledger.is_account("delegate"))
        .groupBy(*DELEGATE_KEY)
        .agg(
            amounts.total("votes").alias("reported"),
            amounts.total("balance").alias("delegated"),
        )
        .withColumn("difference", amounts.subtract("reported", "delegated"))
    )


def get_current_owner_and_root(
    ownership_changes: DataFrame, root_changes: DataFrame
) -> DataFrame:
    """Return each contract's current owner and airdrop Merkle root, with the blocks in which they were set."""
    owners = changelog.latest(ownership_changes, ["contract"])
    roots = changelog.latest(root_changes, ["contract"])
    return owners.selectExpr(
        "contract", "new_owner AS owner", "block_number AS owner_block"
    ).join(
        roots.selectExpr("contract", "merkle_root", "block_number AS root_block"),
        "contract",
        "full",
    )
