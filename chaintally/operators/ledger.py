"""Compute balances and supply from live transfers.

Transfers from the zero address are mints, and transfers to it are burns. Balances are never clamped:
a negative balance indicates missing history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chaintally.functions import amounts
from chaintally.operators import changelog
from chaintally.operators.running import amount_total, count, running, span
from chaintally.schemas import ZERO_ADDRESS

HOLDING_KEY = ("contract", "account")

_TRANSFER_LEGS_SQL = """inline(array(
    named_struct('account', from_address, 'counterparty', to_address, 'incoming', false),
    named_struct('account', to_address, 'counterparty', from_address, 'incoming', true)))"""


def is_account(address_col: str = "account") -> Column:
    """Return whether the address is not the zero address."""
    return col(address_col) != ZERO_ADDRESS


def legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into sender and recipient legs, with the `account`, `amount` and signed balance `change`."""
    transfer_legs = transfers.withColumn("amount", amounts.parse("value")).selectExpr(
        "*", _TRANSFER_LEGS_SQL
    )
    return transfer_legs.withColumn(
        "change", amounts.multiply("amount", expr("IF(incoming, 1, -1)"))
    )


def account_legs(transfers: DataFrame) -> DataFrame:
    """Return `legs`, excluding those of the zero address."""
    return legs(transfers).filter(is_account())


def signed_legs(signed_transfers: DataFrame) -> DataFrame:
    """Return `account_legs`, with `change` negated where the transfer's `sign` marks a retraction."""
    direction = expr("IF(incoming, sign, -sign)")
    return account_legs(signed_transfers).withColumn(
        "change", amounts.multiply("amount", direction)
    )


def filter_balance_changing(transfers: DataFrame) -> DataFrame:
    """Keep transfers that change a balance, dropping zero-value transfers and self-transfers."""
    return transfers.filter("value != '0' AND from_address != to_address")


def filter_payments(transfers: DataFrame) -> DataFrame:
    """Keep balance-changing transfers that are neither mints nor burns."""
    return filter_balance_changing(transfers).filter(
        is_account("from_address") & is_account("to_address")
    )


def balances(transfers: DataFrame) -> DataFrame:
    """Compute the `balance` amount per token and account, including the zero address."""
    return (
        legs(transfers)
        .groupBy(*HOLDING_KEY)
        .agg(amounts.total("change").alias("balance"))
    )


def closing_balances(
    transfer_legs: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Compute each account's `balance` amount at the end of every `period` in which it has transfer legs.

    Legs are pre-aggregated, so window size is bounded by the number of periods rather than by transfer volume.
    """
    changes = transfer_legs.groupBy(*HOLDING_KEY, period.alias(period_name)).agg(
        amounts.total("change").alias("change")
    )
    balance = amounts.total(
        "change", Window.partitionBy(*HOLDING_KEY).orderBy(period_name)
    )
    return changes.select(*HOLDING_KEY, period_name, balance.alias("balance"))


def account_totals(transfers: DataFrame) -> DataFrame:
    """Compute the `received` and `sent` totals and the `balance` per token and account."""
    incoming = col("incoming")
    amount = col("amount")
    received = amounts.total(when(incoming, amount))
    sent = amounts.total(when(~incoming, amount))
    totals = (
        account_legs(transfers)
        .groupBy(*HOLDING_KEY)
        .agg(received.alias("received"), sent.alias("sent"))
    )
    return amounts.as_text(
        totals.withColumn("balance", amounts.subtract("received", "sent"))
    )


def supply(transfers: DataFrame) -> DataFrame:
    """Compute the `minted` and `burned` totals and the `supply` per token."""
    minted, burned = (
        amounts.total(when(~is_account(address_col), amounts.parse("value")))
        for address_col in ("from_address", "to_address")
    )
    totals = transfers.groupBy("contract").agg(
        minted.alias("minted"), burned.alias("burned")
    )
    return amounts.as_text(
        totals.withColumn("supply", amounts.subtract("minted", "burned"))
    )


def _build_ledger_entries(transfers: DataFrame) -> DataFrame:
    """Build one numbered entry per transfer and distinct account, with the running `balance` amount."""
    not_self_transfer = col("from_address") != col("to_address")
    entries = account_legs(transfers).filter(col("incoming") | not_self_transfer)
    order_cols = changelog.chain_order_columns(transfers, HOLDING_KEY)
    balance = amount_total(when(not_self_transfer, col("change")))
    return running(
        entries, HOLDING_KEY, order_cols, span(), entry_no=count(), balance=balance
    )


def build_account_statements(transfers: DataFrame) -> DataFrame:
    """List each account's transfers in chain order with the running balance. Self-transfers have a `change` of 0."""
    # Recompute both columns from the sort columns to keep them out of the shuffle.
    counterparty = "IF(incoming, from_address, to_address) AS counterparty"
    change = "IF(value = '0' OR from_address = to_address, '0', IF(incoming, value, concat('-', value))) AS change"
    entries = _build_ledger_entries(transfers).selectExpr(
        *HOLDING_KEY,
        "entry_no",
        *changelog.POSITION_KEY,
        counterparty,
        change,
        "balance",
    )
    return amounts.as_text(entries)


def find_overdrawn_accounts(transfers: DataFrame) -> DataFrame:
    """Find accounts whose balance ever goes negative, with the position of the first transfer that overdrew them."""
    overdrawn = (
        _build_ledger_entries(filter_balance_changing(transfers))
        .filter(amounts.is_negative("balance"))
        .withColumn("balance", amounts.normalize("balance"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.min(changelog.position()).alias("first"),
            F.min("balance").alias("lowest_balance"),
        )
        .join(balances(filter_balance_changing(transfers)), list(HOLDING_KEY))
    )
    first_overdraft_cols = [
        "first.block_number AS first_block",
        "first.log_index AS first_log_index",
    ]
    return amounts.as_text(
        overdrawn.selectExpr(
            *HOLDING_KEY,
            *first_overdraft_cols,
            "lowest_balance",
            "balance AS final_balance",
        )
    )
