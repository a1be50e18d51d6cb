"""Plans that decode raw blocks, logs, calls and JSON lines into structured rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chaintally.jobs.event_store import QUARANTINE
from chaintally.operators import (
    calls,
    deliveries,
    json_rows,
    logs,
    multicall,
    wrapped_calls,
)
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.transactions import attach_transactions
from chaintally.plans.defaults import NETWORK, START_HEIGHT, write_and_read_back
from chaintally.schemas import ENVELOPE
from chaintally.session import new_scratch_path, scratch_table
from chaintally.sources import blocks
from chaintally.sources.bucketed import BucketedExport
from chaintally.sources.dataset import Dataset
from chaintally.sources.log_archive import LogArchive


def scan_blocks_from_height(
    spark: SparkSession, data_dir: str, start_height: int = START_HEIGHT
) -> DataFrame:
    """Return mainnet deliveries from `start_height`, including reorged blocks, with transaction and log counts."""
    feed = blocks.read_blocks(
        spark, Dataset(spark, data_dir).path("block_feed"), "parquet"
    )
    headers = deliveries.with_header(
        blocks.filter_from_height(feed, NETWORK, start_height)
    )
    return headers.select(
        "delivery_id",
        "block_number",
        "block_hash",
        "block_time",
        "transaction_count",
        "log_count",
    )


def flatten_block_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all deliveries to one row per log, with its block header and parent transaction."""
    return deliveries.flatten_logs(Dataset(spark, data_dir).table("block_feed"))


def events_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery, with an array of the watched contracts' decoded logs for each token event."""
    dataset = Dataset(spark, data_dir)
    feed = deliveries.with_header(dataset.table("block_feed")).select(
        "delivery_id", "block_number", "block_time", "logs"
    )
    return logs.decode_nested(feed, dataset.token_events, dataset.watched)


def route_watched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match watched contracts' logs to token events by topic and add the event name, without decoding them."""
    dataset = Dataset(spark, data_dir)
    watched_logs = dataset.logs(dataset.token_events, dataset.watched)
    return (
        logs.route(watched_logs, dataset.token_events)
        .select(*ENVELOPE, "event_name")
        .distinct()
    )


def serve_block_request(
    spark: SparkSession, data_dir: str, start_height: int = 0
) -> DataFrame:
    """Archive the flat exports, then request blocks with the watched contracts' token logs and their transactions."""
    dataset = Dataset(spark, data_dir)
    archive = LogArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(dataset.table("raw_logs"), dataset.table("raw_transactions"))
    return archive.request(
        dataset.watched,
        {event.sig_hash for event in dataset.token_events},
        start_height,
    )


def _decode_watched(spark: SparkSession, data_dir: str, event_name: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return dataset.decoded(event_name, dataset.watched)


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' transfers from raw logs, preserving exact 256-bit values."""
    return _decode_watched(spark, data_dir, "Transfer")


def decode_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' allowance approvals from raw logs."""
    return _decode_watched(spark, data_dir, "Approval")


def decode_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' airdrop claims from raw logs."""
    return _decode_watched(spark, data_dir, "Claim")


def decode_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' delegate changes from raw logs."""
    return _decode_watched(spark, data_dir, "DelegateChanged")


def decode_vote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' voting power changes from raw logs."""
    return _decode_watched(spark, data_dir, "DelegateVotesChanged")


def decode_root_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' airdrop Merkle root changes from raw logs."""
    return _decode_watched(spark, data_dir, "MerkleRootChanged")


def decode_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the watched contracts' ownership transfers from raw logs."""
    return _decode_watched(spark, data_dir, "OwnershipTransferred")


def quarantine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable logs with a known topic to a quarantine table, along with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    quarantine = write_and_read_back(
        QUARANTINE, logs.rejects(dataset.logs(), dataset.catalog.events()).distinct()
    )
    return quarantine.select(
        *POSITION_KEY, "contract", "event_name", "reason", "topics", "data"
    )


def _join_token_logs_to_transactions(
    dataset: Dataset, raw_logs: DataFrame, transactions: DataFrame
) -> DataFrame:
    columns = [*POSITION_KEY, "transaction_hash", "contract", "event_name"]
    routed_logs = (
        logs.route(logs.normalize_raw_logs(raw_logs), dataset.token_events)
        .select(*columns)
        .distinct()
    )
    return attach_transactions(routed_logs, transactions).select(
        *columns, "has_transaction", "tx_from", "tx_to", "sighash"
    )


def join_log_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join logs that match a token event topic to their parent transactions."""
    dataset = Dataset(spark, data_dir)
    return _join_token_logs_to_transactions(
        dataset, dataset.table("raw_logs"), dataset.table("raw_transactions")
    )


def join_bucketed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both exports as identically bucketed catalog tables, then join token logs to transactions without a shuffle."""
    dataset = Dataset(spark, data_dir)
    export = BucketedExport(
        spark, new_scratch_path(spark, "bucketed"), f"export_{uuid.uuid4().hex}"
    )
    export.add(dataset.table("raw_logs"), dataset.table("raw_transactions"))
    return _join_token_logs_to_transactions(
        dataset, export.logs(), export.transactions()
    )


def decode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each transaction's calldata into a function and arguments, or report why decoding failed."""
    dataset = Dataset(spark, data_dir)
    columns = ["block_number", "transaction_hash", "to_address AS contract", "input"]
    transactions = dataset.table("raw_transactions").selectExpr(*columns).distinct()
    return calls.decode_calls(transactions, dataset.catalog.functions()).drop("input")


def decode_wrapped_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all calls in the airdrop transactions, including nested calls, with their call paths."""
    dataset = Dataset(spark, data_dir)
    decoded = wrapped_calls.decode_wrapped_calls(
        dataset.table("airdrop_transactions"), dataset.catalog.functions()
    )
    return decoded.drop("trace")


def encode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's function name and arguments as calldata, or report why encoding failed."""
    dataset = Dataset(spark, data_dir)
    encoded = calls.encode_calls(
        dataset.table("contract_calls"), dataset.catalog.functions()
    )
    return encoded.select("call_id", "status", "input")


def bundle_node_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all encodable calls into the fewest multicall requests, each with up to 100 calls at a single block."""
    dataset = Dataset(spark, data_dir)
    encoded = calls.encode_calls(
        dataset.table("contract_calls"), dataset.catalog.functions()
    )
    return multicall.bundle_calls(
        scratch_table(encoded.select("call_id", "block_number", "contract", "input"))
    )


def decode_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the return values in each raw node response, or report why decoding failed."""
    dataset = Dataset(spark, data_dir)
    decoded = calls.decode_results(
        dataset.table("contract_calls"), dataset.catalog.functions()
    )
    return decoded.select("call_id", "function_name", "status", "results")


def data_words_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each log data word to an exact decimal, to help reverse-engineer events with no ABI definition."""
    return logs.extract_data_words(Dataset(spark, data_dir).logs())


def snake_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key in the input JSON lines with its frequency and target column name."""
    return json_rows.count_key_usage(Dataset(spark, data_dir).table("json_transfers"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format timestamps in the input JSON lines, and derive Unix time and month partition."""
    return json_rows.parse_line_timestamps(
        Dataset(spark, data_dir).table("json_transfers")
    )
