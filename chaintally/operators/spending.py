"""Reconstruct token allowances, which approvals set and `transferFrom` reduces, whether or not the change is logged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dense_rank, expr, isnotnull, lit, when

from chaintally.abi import Entry, Param
from chaintally.functions import amounts
from chaintally.functions.words import MAX_UINT256
from chaintally.operators.approvals import ALLOWANCE_KEY
from chaintally.operators.calls import decode_calls
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.running import running_total_since_reset, span
from chaintally.operators.transactions import TRANSACTION_KEY
from chaintally.session import scratch_table

_STANDARD_PARAMS = (
    Param("from", "address"),
    Param("to", "address"),
    Param("value", "uint256"),
)
TRANSFER_FROM = Entry.declare(-1, "token", "write", "transferFrom", _STANDARD_PARAMS)

_TRANSFER_JOIN_KEY = (
    *TRANSACTION_KEY,
    "contract",
    "from_address",
    "to_address",
    "value",
)
_ARGUMENT_COLUMNS = [
    f"get(args, {index}) AS {name}"
    for index, name in enumerate(_TRANSFER_JOIN_KEY[-3:])
]
_SPEND_COLUMNS = (
    *TRANSACTION_KEY,
    "log_index",
    "contract",
    "from_address AS owner",
    "spender",
    "value",
)


def find_spends(
    transfers: DataFrame, transactions: DataFrame, functions: Sequence[Entry]
) -> DataFrame:
    """Return the first matching transfer for each transaction that calls one of `functions(from, to, value)`.

    The transfer sender is the `owner`, and the transaction sender is the `spender`. Both inputs may contain duplicates.
    """
    spend_calls = (
        decode_calls(transactions, functions)
        .filter("status = 'ok'")
        .selectExpr(
            *TRANSACTION_KEY,
            "lower(from_address) AS spender",
            "lower(to_address) AS contract",
            *_ARGUMENT_COLUMNS,
        )
        .distinct()
    )
    first_transfers = transfers.groupBy(*_TRANSFER_JOIN_KEY).agg(
        F.min("log_index").alias("log_index")
    )
    return first_transfers.join(spend_calls, list(_TRANSFER_JOIN_KEY)).selectExpr(
        *_SPEND_COLUMNS
    )


def find_wrapped_spends(transfers: DataFrame, calls: DataFrame) -> DataFrame:
    """Like `find_spends`, but for calls at any depth from `find_function_calls`. The `spender` is the immediate caller.

    A batch may request the same transfer several times. The n-th such call is matched to the n-th such transfer, and
    unmatched calls are treated as failed. `transfers` may contain duplicates.
    """

    def add_rank(df: DataFrame, order: str) -> DataFrame:
        return df.withColumn(
            "occurrence",
            dense_rank().over(Window.partitionBy(*_TRANSFER_JOIN_KEY).orderBy(order)),
        )

    ranked_transfers = add_rank(
        transfers.select(*_TRANSFER_JOIN_KEY, "log_index"), "log_index"
    ).distinct()
    ranked_calls = add_rank(
        calls.selectExpr(
            *TRANSACTION_KEY,
            "contract",
            *_ARGUMENT_COLUMNS,
            "caller AS spender",
            "trace",
        ),
        "trace",
    )
    return ranked_transfers.join(
        ranked_calls, [*_TRANSFER_JOIN_KEY, "occurrence"]
    ).selectExpr(*_SPEND_COLUMNS)


def _grants_and_spends(approvals: DataFrame, spends: DataFrame) -> DataFrame:
    """Union grants and spends. Approvals emitted by spends are dropped, with the last value kept as `reported`."""
    distinct_approvals = (
        approvals.select(*spends.columns).distinct().withColumn("kind", lit("grant"))
    )
    transaction_window = Window.partitionBy(*TRANSACTION_KEY, *ALLOWANCE_KEY)
    return (
        distinct_approvals.union(spends.withColumn("kind", lit("spend")))
        .withColumn("spends", expr("bool_or(kind = 'spend')").over(transaction_window))
        .withColumn(
            "echo",
            expr("max(IF(kind = 'grant', struct(log_index, value), NULL))").over(
                transaction_window
            ),
        )
        .filter("kind = 'spend' OR NOT spends")
        .selectExpr(
            *POSITION_KEY,
            *ALLOWANCE_KEY,
            "kind",
            "value AS amount",
            "IF(spends, echo.value, NULL) AS reported",
        )
    )


def replay_allowances(approvals: DataFrame, spends: DataFrame) -> DataFrame:
    """Return one row per grant or spend, with the remaining `allowance` and an `is_current` flag.

    Many tokens emit an approval with the remaining allowance after a spend. An approval with the same transaction,
    owner and spender as a spend is therefore not a grant; its value appears as `reported`. A grant sets the allowance
    and a spend reduces it, unless it is unlimited. The allowance is null before the first grant, and a negative value
    indicates a missing grant. Hot owner-spender pairs are spread across multiple tasks.
    """
    events = scratch_table(_grants_and_spends(approvals, spends))
    is_grant = col("kind") == "grant"
    granted = when(is_grant, col("amount"))
    spent = when(~is_grant, amounts.parse("amount"))
    remaining = amounts.text(amounts.subtract(amounts.parse("reset"), "total"))
    allowance = when(col("reset") != MAX_UINT256, remaining).otherwise(col("reset"))
    replayed = running_total_since_reset(
        events, ALLOWANCE_KEY, POSITION_KEY, span(), reset=granted, amount=spent
    )
    event_columns = [*POSITION_KEY, *ALLOWANCE_KEY, "kind", "amount"]
    return replayed.select(
        *event_columns,
        allowance.alias("allowance"),
        "reported",
        col("is_last").alias("is_current"),
    )


def get_remaining_allowances(allowance_history: DataFrame) -> DataFrame:
    """Return the current `allowance(owner, spender)` for each pair in `replay_allowances` and compare it with the logs.

    `logged` is the value of the pair's latest approval, whether a grant or emitted by a spend, and `overstated` is `logged`
    minus `allowance`. Each is null when unknown. `block_number` is that of the latest of the pair's `grants` and `spends`.
    """
    logged = "IF(kind = 'grant', amount, reported)"
    pairs = allowance_history.groupBy(*ALLOWANCE_KEY).agg(
        expr("max(IF(is_current, allowance, NULL)) AS allowance"),
        expr(
            f"max(IF({logged} IS NULL, NULL, struct({', '.join(POSITION_KEY)}, {logged} AS value))).value AS logged"
        ),
        *(
            count_if(col("kind") == kind).alias(f"{kind}s")
            for kind in ("grant", "spend")
        ),
        F.max("block_number").alias("block_number"),
    )
    overstated = amounts.text(
        amounts.subtract(amounts.parse("logged"), amounts.parse_signed("allowance"))
    )
    return pairs.withColumn("overstated", when(isnotnull("allowance"), overstated))
