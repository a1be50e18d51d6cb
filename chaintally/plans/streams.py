"""Streaming jobs that run over a replay of the stored tables and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.functions.times import utc_day
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.governance import DELEGATE_KEY
from chaintally.plans.defaults import REPLAY_BATCHES, create_warehouse
from chaintally.sources.dataset import Dataset
from chaintally.sources.views import run_exact_sql
from chaintally.streaming.aggregates import HourlyEventCounts, MaterializedView
from chaintally.streaming.alerts import ApprovalAlerts, union_approvals_and_senders
from chaintally.streaming.confirmed import ConfirmedEvents
from chaintally.streaming.job import StreamJob
from chaintally.streaming.live_views import daily_changes
from chaintally.streaming.replay import replay_blocks, replay_rows
from chaintally.streaming.stateful import LiveChanges, StatefulBalances, StatefulView
from chaintally.streaming.stateful_history import StatefulActiveBalance, StatefulLatest
from chaintally.streaming.stateful_joins import StatefulDelegatedBalances


def _replay_as_stream(rows: DataFrame) -> DataFrame:
    return replay_rows(rows, REPLAY_BATCHES)


def _run_streaming_job(job: StreamJob, stream: DataFrame) -> DataFrame:
    job.start(stream).awaitTermination()
    return job.read()


def stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current balances from signed transfer rows, with all state in Spark's state stores."""
    view = StatefulBalances(create_warehouse(spark))
    transfers = _replay_as_stream(Dataset(spark, data_dir).signed("Transfer"))
    LiveChanges(view.warehouse, "live_transfers", transfers.schema).feed(
        view, transfers
    )
    return view.read()


def stream_sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the signed count, sum and average of transfer values per token and sender in Spark's state stores."""
    transfers = _replay_as_stream(Dataset(spark, data_dir).signed("Transfer"))
    group_keys = {"contract": col("contract"), "sender": col("from_address")}
    return _run_streaming_job(
        StatefulView(
            create_warehouse(spark),
            "sender_totals",
            transfers.schema,
            group_keys,
            ["value"],
        ),
        transfers,
    )


def stream_delegated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the delegated balance per delegate from the signed transfer and delegation streams."""
    dataset = Dataset(spark, data_dir)
    view = StatefulDelegatedBalances(create_warehouse(spark))
    transfers, delegations = (
        _replay_as_stream(dataset.signed(name)) for name in view.event_names
    )
    view.register()
    view.follow(transfers, delegations)
    return run_exact_sql(spark, f"SELECT * FROM {view.name}")


def stream_active_balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily average balance of active wallets from signed transfer rows."""
    view = StatefulActiveBalance(create_warehouse(spark))
    transfers = _replay_as_stream(Dataset(spark, data_dir).signed("Transfer"))
    LiveChanges(view.warehouse, "daily_changes", transfers.schema, daily_changes).feed(
        view, transfers
    )
    return view.read()


def stream_current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each delegate's voting power, reverting to the previous value on a retraction."""
    view = StatefulLatest(
        create_warehouse(spark), "votes", "DelegateVotesChanged", DELEGATE_KEY
    )
    vote_changes = _replay_as_stream(
        Dataset(spark, data_dir).signed("DelegateVotesChanged")
    )
    LiveChanges(view.warehouse, "live_vote_changes", vote_changes.schema).feed(
        view, vote_changes
    )
    return view.read().selectExpr(*DELEGATE_KEY, "new_balance AS votes", "block_number")


def stream_materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the signed count, sum and average of transfer values per token and day."""
    transfers = _replay_as_stream(Dataset(spark, data_dir).signed("Transfer"))
    group_keys = {"contract": col("contract"), "day": utc_day("block_time")}
    view = MaterializedView(
        create_warehouse(spark),
        "daily_value",
        transfers.schema,
        group_keys,
        measures=["value"],
    )
    return _run_streaming_job(view, transfers).withColumnRenamed(
        "value_sum", "signed_sum"
    )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token events per contract and hour, handling late and duplicate logs."""
    dataset = Dataset(spark, data_dir)
    return _run_streaming_job(
        HourlyEventCounts(create_warehouse(spark), dataset.token_events),
        _replay_as_stream(dataset.logs()),
    )


def stream_confirmed_transfers(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Emit the watched contracts' transfers as final once their block is `depth` blocks deep."""
    dataset = Dataset(spark, data_dir)
    transfer_event = dataset.token_entry("Transfer")
    job = ConfirmedEvents(
        create_warehouse(spark), transfer_event, dataset.watched, depth
    )
    for stream in replay_blocks(dataset.table("block_feed"), REPLAY_BATCHES):
        job.start(stream).awaitTermination()
    metadata_cols = ["delivery_id", "log_index", "network", "block_number", "contract"]
    return job.read().select(*metadata_cols, *transfer_event.columns, "released_by")


def stream_approval_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on unlimited approvals to unknown spenders by joining the log and transaction streams."""
    dataset = Dataset(spark, data_dir)
    transactions = dataset.table("raw_transactions").select(
        "block_number", "transaction_hash", "from_address"
    )
    combined_stream = union_approvals_and_senders(
        _replay_as_stream(dataset.logs()),
        _replay_as_stream(transactions),
        dataset.token_entry("Approval"),
    )
    alerts = _run_streaming_job(
        ApprovalAlerts(create_warehouse(spark), dataset.labels()), combined_stream
    )
    return alerts.select(
        *POSITION_KEY,
        "contract",
        "owner",
        "spender",
        "spender_label",
        "tx_from",
        "relayed",
    )
