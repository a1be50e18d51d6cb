"""Verify paid airdrop claims against the active Merkle root and derive their indexes in the airdrop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from chaintally.abi import SELECTOR_LENGTH
from chaintally.functions import amounts, merkle
from chaintally.functions.words import WORD_DIGITS
from chaintally.operators import changelog
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.lookup import lookup
from chaintally.operators.running import (
    Reach,
    greatest,
    running,
    running_aggregate_by_value,
    span,
)
from chaintally.operators.transactions import TRANSACTION_KEY
from chaintally.session import scratch_table

AIRDROP_LIST_KEY = ("contract", "merkle_root")

_TRANSACTION_CONTRACT_KEY = (*TRANSACTION_KEY, "contract")
_CLAIM_COLUMNS = (*POSITION_KEY, "transaction_hash", "contract", "claimant", "amount")
_STATUS_PRIORITY = ["valid", "wrongly_paid", "outdated", "forged", "unknown"]
_STATUS_SQL = """CASE
    WHEN proof_root IS NULL OR merkle_root IS NULL THEN 'unknown'
    WHEN proof_root = merkle_root THEN IF(proof_amount = amount, 'valid', 'wrongly_paid')
    WHEN first_logged < struct(block_number, log_index) THEN 'outdated'
    ELSE 'forged' END"""


def _with_sequence_position(
    rows: DataFrame, order_col: str, output_col: str
) -> DataFrame:
    """Add a struct `output_col` counting the rows `before` and `after` each row within its transaction and contract."""
    window = Window.partitionBy(*_TRANSACTION_CONTRACT_KEY).orderBy(order_col)
    row_number = F.row_number().over(window)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return rows.withColumn(
        output_col,
        struct(
            (row_number - 1).alias("before"), (row_count - row_number).alias("after")
        ),
    )


def _with_candidate_proofs(claims: DataFrame, claim_calls: DataFrame) -> DataFrame:
    """Join each claim to every call that may have emitted it, adding `proof_amount`, `proof_root` and `claim_index`.

    Claims are logged in call order, so each claim has one candidate plus one per failed call in its batch.
    If claims outnumber calls (e.g. with an unrecognised wrapper), the same applies with the roles reversed.
    """
    call_proofs = claim_calls.selectExpr(
        *(*_TRANSACTION_CONTRACT_KEY, "trace", "args[0] AS proof_amount"),
        f"substring(input, {SELECTOR_LENGTH + 1}, {WORD_DIGITS}) AS amount_word",
        "unhex(replace(substring(args[2], 3), ',0x')) AS proof",
    )
    paid_claims = _with_sequence_position(claims, "log_index", "log").alias("paid")
    call_proofs = _with_sequence_position(call_proofs, "trace", "call").alias("made")
    key_conditions = [
        expr(f"paid.{name} = made.{name}") for name in _TRANSACTION_CONTRACT_KEY
    ]
    order_condition = expr("(call.before - log.before) * (call.after - log.after) >= 0")
    proof_cols = ["reached.root AS proof_root", "reached.index AS claim_index"]
    return (
        paid_claims.join(call_proofs, [*key_conditions, order_condition], "left")
        .withColumn(
            "reached",
            merkle.process_proof(
                expr("unhex(substring(claimant, 3) || amount_word)"), col("proof")
            ),
        )
        .selectExpr(
            *(f"paid.{name}" for name in _CLAIM_COLUMNS),
            "trace",
            "proof_amount",
            *proof_cols,
        )
    )


def _with_active_root(claims: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the latest `merkle_root` that the contract logged before each claim (an as-of join)."""
    combined = claims.unionByName(
        roots.select("contract", *POSITION_KEY, "merkle_root"), allowMissingColumns=True
    )
    root_change = when(isnotnull("merkle_root"), struct(*POSITION_KEY, "merkle_root"))
    forward_filled = running(
        combined, ["contract"], POSITION_KEY, span(), change=greatest(root_change)
    )
    return forward_filled.filter("merkle_root IS NULL").withColumn(
        "merkle_root", col("change.merkle_root")
    )


def verify_claims(
    claims: DataFrame, roots: DataFrame, claim_calls: DataFrame
) -> DataFrame:
    """Verify each distinct Claim event using the proof from its transaction's `(amount, delegate, proof)` call.

    The root is computed from the proof and a leaf built from the claimant and the call's amount.
    `status` is the first matching case:

    - `unknown`: there is no matching call to the contract, or the contract had not logged a root yet;
    - `valid`: the computed root is the active root, and the paid amount equals the proven amount;
    - `wrongly_paid`: the computed root is the active root, but the amounts differ;
    - `outdated`: the computed root is one that the contract logged earlier;
    - `forged`: the computed root is any other value, including a root logged later.

    `claim_index` is the leaf's index in its airdrop list, or null for unknown and forged claims. If a claim has
    several candidate calls in a batch, the highest-priority status is used, since a proof cannot match a root by
    chance. Ties prefer a call matching the paid amount, then the earliest call. `roots` is read several times.
    """
    candidates = scratch_table(_with_candidate_proofs(claims, claim_calls))
    first_logged = F.min(changelog.position()).alias("first_logged")
    logged_roots = roots.groupBy(
        "contract", col("merkle_root").alias("proof_root")
    ).agg(first_logged)
    priority_order = [
        array_position(lit(_STATUS_PRIORITY), col("status")),
        expr("proof_amount != amount"),
        "trace",
    ]
    return (
        _with_active_root(
            lookup(candidates, logged_roots, ["contract", "proof_root"]), roots
        )
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn(
            "choice",
            F.row_number().over(
                Window.partitionBy(*_CLAIM_COLUMNS).orderBy(*priority_order)
            ),
        )
        .filter("choice = 1")
        .selectExpr(
            *(*_CLAIM_COLUMNS, "proof_amount", "proof_root", "merkle_root", "status"),
            "IF(status IN ('unknown', 'forged'), NULL, claim_index) AS claim_index",
        )
    )


def _get_distinct_roots(roots: DataFrame) -> DataFrame:
    """Return each contract's distinct Merkle roots with an `is_current` flag."""
    distinct_roots = roots.groupBy(*AIRDROP_LIST_KEY).agg(
        F.max(changelog.position()).alias("logged")
    )
    latest_positions = distinct_roots.groupBy("contract").agg(
        F.max("logged").alias("latest")
    )
    return distinct_roots.join(latest_positions, "contract").selectExpr(
        *AIRDROP_LIST_KEY, "logged = latest AS is_current"
    )


def get_claim_status_ranges(verified_claims: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `isClaimed(index)` for every airdrop list and index, as ranges from `first_index` to `last_index`.

    An index is claimed if a row in `verified_claims` proves it against the root active at the time. Each claimed
    index gets its own range, with the `claimant`, `amount` and block of its earliest such claim. Maximal unclaimed
    ranges cover the rest of 0 to 2**256 - 1, including for lists with no claims.
    """
    first_claim = F.min(struct(*POSITION_KEY, "claimant", "amount")).alias("claim")
    claimed = (
        verified_claims.filter("status IN ('valid', 'wrongly_paid')")
        .groupBy(*AIRDROP_LIST_KEY, "claim_index")
        .agg(first_claim)
    )
    end_sentinels = _get_distinct_roots(roots).withColumn(
        "claim_index", lit(str(2**256))
    )
    boundaries = scratch_table(
        claimed.unionByName(end_sentinels, allowMissingColumns=True)
    )
    one, index = amounts.constant(1), col("index")
    with_gap_start = running_aggregate_by_value(
        boundaries.withColumn("index", amounts.normalize(amounts.parse("claim_index"))),
        AIRDROP_LIST_KEY,
        [index],
        open_from=greatest(
            amounts.normalize(amounts.add(index, one)), Reach.BEFORE_ROW
        ),
        is_current=greatest(col("is_current"), Reach.WHOLE_GROUP),
    ).withColumn("open_from", amounts.or_zero("open_from"))
    unclaimed_range = [
        col("open_from") < index,
        amounts.text("open_from"),
        amounts.text(amounts.subtract(index, one)),
    ]
    claimed_range = [isnotnull("claim"), "claim_index", "claim_index"]
    ranges = stack(lit(2), *claimed_range, "claim", *unclaimed_range, lit(None)).alias(
        "is_run", "first_index", "last_index", "claim"
    )
    return (
        with_gap_start.select(*AIRDROP_LIST_KEY, "is_current", ranges)
        .filter("is_run")
        .selectExpr(
            *(
                *AIRDROP_LIST_KEY,
                "first_index",
                "last_index",
                "claim IS NOT NULL AS is_claimed",
                "is_current",
            ),
            *("claim.claimant", "claim.amount", "claim.block_number"),
        )
    )
