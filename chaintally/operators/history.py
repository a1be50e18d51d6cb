"""Point-in-time (as-of) lookups of contract state at the end of historical blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from chaintally.functions import amounts, words
from chaintally.functions.abi_types import AbiType
from chaintally.functions.packing import AbiDecoder
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.running import Measure, amount_total, greatest, running, span
from chaintally.schemas import ZERO_ADDRESS

# Number of salt buckets. A hot query's result is replicated per bucket to spread the join across tasks.
_RESULT_REPLICAS = 1024
# Sentinel account for total supply queries.
_SUPPLY = "supply"
_UINT256_OUTPUT_TYPES = [AbiType("uint256")]


def aggregate_as_of(
    queries: DataFrame, changes: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add `measures` to each query, aggregated over its key's `changes` up to and including its `block_number`.

    Queries are unioned and sorted with the changes, so each query joins to at most one row. Queries
    with a null key or block number get null results.
    """
    join_keys = [*keys, "block_number", "_copy"]
    queries = queries.withColumn(
        "_copy", pmod(xxhash64(*queries.columns), lit(_RESULT_REPLICAS))
    )
    distinct_queries = changelog.complete(queries.select(*join_keys)).distinct()
    timeline = changes.unionByName(distinct_queries, allowMissingColumns=True)
    results = running(
        timeline, keys, ["block_number", asc_nulls_first("_copy")], span(), **measures
    )
    results = results.filter(col("_copy").isNotNull()).select(*join_keys, *measures)
    return queries.join(results, join_keys, "left").drop("_copy")


def _balance_changes(transfers: DataFrame) -> DataFrame:
    return ledger.account_legs(transfers).select(*HOLDING_KEY, "block_number", "change")


def _supply_changes(transfers: DataFrame) -> DataFrame:
    mints_and_burns = transfers.filter(
        ~ledger.is_account("from_address") | ~ledger.is_account("to_address")
    )
    zero_address_legs = ledger.legs(mints_and_burns).filter(~ledger.is_account())
    return zero_address_legs.groupBy("contract", "block_number").agg(
        amounts.total(amounts.multiply("change", -1)).alias("change")
    )


def _to_state_updates(events: DataFrame, account_col: str) -> DataFrame:
    """Convert events that overwrite an account's state to an `event` struct that sorts in chain order."""
    event = struct(*changelog.chain_order_columns(events, ["contract", account_col]))
    return events.select(
        "contract",
        col(account_col).alias("account"),
        "block_number",
        event.alias("event"),
    )


def _get_state_as_of(
    updates: DataFrame, queries: DataFrame, output_col: str, field: str, initial: str
) -> DataFrame:
    results = aggregate_as_of(
        queries, updates, HOLDING_KEY, event=greatest(col("event"))
    )
    is_valid_query = col("account").isNotNull() & col("block_number").isNotNull()
    value = when(is_valid_query, coalesce(col("event")[field], lit(initial)))
    return results.withColumns(
        {output_col: value, "from_block": col("event.block_number")}
    ).drop("event")


def get_supply_as_of(transfers: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the `supply` of each query's `contract`, which is 0 before the first mint."""
    results = aggregate_as_of(
        queries,
        _supply_changes(transfers),
        ["contract"],
        supply=amount_total(col("change")),
    )
    return amounts.as_text(results)


def past_balances(transfers: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the `balance` of each query's `contract` and `account`. It is always 0 for the zero address."""
    results = aggregate_as_of(
        queries,
        _balance_changes(transfers),
        HOLDING_KEY,
        balance=amount_total(col("change")),
    )
    return amounts.as_text(results)


def get_votes_as_of(vote_changes: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the `votes` of each query's `contract` and `account`, and the `from_block` that set them."""
    return _get_state_as_of(
        _to_state_updates(vote_changes, "delegate"),
        queries,
        "votes",
        "new_balance",
        initial="0",
    )


def past_delegates(delegations: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the `delegate` of each query's `contract` and `account`, and the `from_block` that set it."""
    return _get_state_as_of(
        _to_state_updates(delegations, "delegator"),
        queries,
        "delegate",
        "to_delegate",
        ZERO_ADDRESS,
    )


def compare_with_node(
    calls: DataFrame, transfers: DataFrame, vote_changes: DataFrame
) -> DataFrame:
    """Reconcile well-formed `balanceOf`, `getVotes` and `totalSupply` responses against the indexed state."""
    decoder = AbiDecoder("output")
    has_single_address_arg = (
        f"array_size(args) = 1 AND {words.is_hex('get(args, 0)', words.ADDRESS_DIGITS)}"
    )
    account_sql = f"""CASE
        WHEN function_name IN ('balanceOf', 'getVotes') AND {has_single_address_arg} THEN lower(args[0])
        WHEN function_name = 'totalSupply' AND coalesce(array_size(args), 0) = 0 THEN '{_SUPPLY}' END"""
    queries = (
        calls.filter(
            f"{words.is_hex('output')} AND {decoder.holds(_UINT256_OUTPUT_TYPES)}"
        )
        .withColumns({"contract": lower("contract"), "account": expr(account_sql)})
        .filter(col("account").isNotNull())
        .selectExpr(
            "call_id",
            "function_name",
            *HOLDING_KEY,
            "block_number",
            f"{decoder.read(_UINT256_OUTPUT_TYPES)[0]} AS node_value",
        )
    )
    # The zero address's balance is the negated supply, so one pass over the transfers gives balances and supply.
    ledger_changes = ledger.legs(transfers).select(
        "contract",
        when(ledger.is_account(), col("account")).otherwise(_SUPPLY).alias("account"),
        "block_number",
        amounts.multiply("change", when(ledger.is_account(), 1).otherwise(-1)).alias(
            "change"
        ),
    )
    changes = ledger_changes.unionByName(
        _to_state_updates(vote_changes, "delegate"), allowMissingColumns=True
    )
    results = aggregate_as_of(
        queries,
        changes,
        HOLDING_KEY,
        held=amount_total(col("change")),
        event=greatest(col("event")),
    )
    votes = coalesce("event.new_balance", lit("0"))
    indexed_value = when(col("function_name") == "getVotes", votes).otherwise(
        amounts.text("held")
    )
    comparison = results.select(
        "call_id", "function_name", "node_value", indexed_value.alias("indexed_value")
    )
    return comparison.withColumn("agrees", col("node_value") == col("indexed_value"))
