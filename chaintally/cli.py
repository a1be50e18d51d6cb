"""The command line: `python -m chaintally <command>`. Any failure ends with a non-zero exit code."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from chaintally.abi import TOKEN_EVENTS, Entry
from chaintally.jobs import json_load, recovery
from chaintally.jobs.backfill import backfill
from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import DEFAULT_STREAM, Indexer
from chaintally.operators.contracts import ContractSet, build_address_table
from chaintally.plans import all_plans
from chaintally.schemas import INPUT_SCHEMAS
from chaintally.session import build_session
from chaintally.sources import blocks, settings
from chaintally.sources.dataset import Dataset
from chaintally.sources.delivery_archive import DeliveryArchive
from chaintally.sources.json_lines import write_json_lines
from chaintally.sources.log_archive import LogArchive
from chaintally.sources.tables import DEFAULT_PREFIX, SignedTable
from chaintally.sources.views import SqlConsole
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.aggregates import EventView
from chaintally.streaming.indexer import (
    index_archive_stream,
    index_block_stream,
    index_batch,
)
from chaintally.streaming.join_views import DelegatedBalancesView
from chaintally.streaming.live_views import ActiveBalanceView, BalancesView, VotesView

log = logging.getLogger("chaintally")

VIEWS = {
    "balances": BalancesView,
    "active_balance": ActiveBalanceView,
    "votes": VotesView,
    "delegated_balances": DelegatedBalancesView,
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.tables():
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _events(spark: SparkSession, args: argparse.Namespace) -> list[Entry]:
    if args.abi:
        return settings.events_from_file(args.abi)
    if args.catalog:
        wanted = (col("kind") == "event") & (
            col("abi_name") == args.abi_name if args.abi_name else True
        )
        return settings.catalog_from_table(
            _read(spark, args.catalog, "abi_entries").filter(wanted)
        ).events()
    return list(TOKEN_EVENTS.values())


def _open_event_store(spark: SparkSession, args: argparse.Namespace) -> EventStore:
    return EventStore(
        Warehouse(spark, args.warehouse), _events(spark, args), args.prefix
    )


def _resolve_contracts(
    spark: SparkSession, args: argparse.Namespace
) -> ContractSet | None:
    if not (args.contract or args.watch_list or args.all_others):
        return None
    entries = build_address_table(spark, args.contract)
    if args.watch_list:
        entries = entries.union(
            _read(spark, args.watch_list, "watched_contracts").select("address")
        )
    contracts = ContractSet.from_table(entries)
    if contracts.listed.isEmpty():
        raise ValueError("none of the listed contracts is an address")
    return contracts.others() if args.all_others else contracts


def _load_custom_view(store: EventStore, path: Path) -> EventView:
    described = json.loads(path.read_text())
    keys = {name: expr(sql) for name, sql in described["keys"].items()}
    return EventView(store, path.stem, described["event"], keys, described["measures"])


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode block files into one table per event, once or continuously."""
    contracts = _resolve_contracts(spark, args)
    indexer = Indexer(
        _open_event_store(spark, args),
        args.network,
        contracts,
        args.from_block,
        args.stream,
    )
    views = [VIEWS[name](indexer.store.warehouse) for name in args.view]
    views += [_load_custom_view(indexer.store, path) for path in args.view_file]
    if args.archive:
        archive = DeliveryArchive(spark, args.archive)
        index_archive_stream(
            indexer, archive, views, args.poll, args.files_per_batch
        ).awaitTermination()
    elif args.poll or args.files_per_batch:
        stream = blocks.stream_blocks(
            spark, args.blocks, args.format, args.files_per_batch
        )
        index_block_stream(indexer, stream, views, args.poll).awaitTermination()
    else:
        index_batch(indexer, blocks.read_blocks(spark, args.blocks, args.format), views)


def _archive_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the deliveries after an archive's end to it, as one chunk."""
    archive = DeliveryArchive(spark, args.archive)
    archive.extend(
        archive.unarchived(blocks.read_blocks(spark, args.blocks, args.format))
    )


def _archive_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a flat export of logs and transactions to an archive that answers requests."""
    export = _read(spark, args.logs, "raw_logs"), _read(
        spark, args.transactions, "raw_transactions"
    )
    LogArchive(spark, args.archive).add(*export)


def _request(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask an archive of logs for blocks with only the wanted logs and their transactions."""
    wanted = _resolve_contracts(spark, args), args.topic, args.from_block, args.to_block
    _output_result(LogArchive(spark, args.archive).request(*wanted), args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add whatever the tables lack from a flat export of logs."""
    contracts = _resolve_contracts(spark, args)
    backfill(
        _open_event_store(spark, args),
        _read(spark, args.logs, "raw_logs"),
        contracts,
        args.stream,
    )


def _restart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to the cursor, then catch up from a flat export of logs."""
    contracts = _resolve_contracts(spark, args)
    recovery.restart(
        _open_event_store(spark, args),
        _read(spark, args.logs, "raw_logs"),
        contracts,
        args.stream,
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over the signed token events and the cursor of another writer."""
    store = EventStore(
        Warehouse(spark, args.warehouse), list(TOKEN_EVENTS.values()), DEFAULT_PREFIX
    )
    recovery.adopt(store, Dataset(spark, args.data), args.stream)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo a stream's commits since an earlier cursor, or cancel what is later than an adopted one."""
    warehouse = _open_existing_warehouse(spark, args)
    tables = [warehouse.table(name) for name in args.table] or warehouse.tables()
    signed = [
        table
        for table in tables
        if isinstance(table, SignedTable) and "contract" in table.columns
    ]
    recovery.rollback(
        warehouse,
        signed,
        warehouse.cursor(args.stream, args.to_commit),
        _resolve_contracts(spark, args),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite tables without the rows that cancel or replace each other."""
    warehouse = _open_existing_warehouse(spark, args)
    warehouse.compact(
        [warehouse.table(name) for name in args.table] or warehouse.tables()
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that failed writes and compactions have left behind. Deletes nothing."""
    for path in _open_existing_warehouse(spark, args).unused_folders():
        print(path)


def _load_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON lines of transfers, setting bad lines aside."""
    lines = (
        spark.read.schema("payload string")
        .text(args.lines)
        .withColumn("line_id", monotonically_increasing_id())
    )
    json_load.load_transfers(Warehouse(spark, args.warehouse), lines)


def _export_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the live rows of one event as JSON lines."""
    store = EventStore(
        _open_existing_warehouse(spark, args), _events(spark, args), args.prefix
    )
    event = store.event(args.event)
    write_json_lines(store.warehouse.current(store.tables[event]), event, args.to)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the tables with Spark SQL and exact amounts. `<table>_signed` shows an event table's cancelled rows too."""
    _output_result(
        SqlConsole(_open_existing_warehouse(spark, args)).query(args.query), args
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job or report on a dataset folder or a warehouse."""
    _output_result(all_plans()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, stream, abi, contracts, tables, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the tables; use one per network",
    )
    stream.add_argument(
        "--stream", default=DEFAULT_STREAM, help="the name of the cursor"
    )
    source = abi.add_mutually_exclusive_group()
    source.add_argument(
        "--abi", type=Path, help="a JSON ABI file (default: the seven token events)"
    )
    source.add_argument("--catalog", help="a Parquet table of ABI entries")
    abi.add_argument("--abi-name", help="use only this ABI of the catalogue")
    abi.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="of the table names; if empty, each ABI's name",
    )
    contracts.add_argument(
        "--contract",
        action="append",
        default=[],
        help="an address to index (default: all)",
    )
    contracts.add_argument("--watch-list", help="a Parquet table of addresses to index")
    contracts.add_argument(
        "--all-others",
        action="store_true",
        help="take every contract but the listed ones",
    )
    tables.add_argument(
        "--table", action="append", default=[], help="a table to work on (default: all)"
    )
    output.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="chaintally", description="Index and analyse smart-contract event logs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    index = command(_index, warehouse, stream, abi, contracts)
    feed = index.add_mutually_exclusive_group(required=True)
    feed.add_argument("--blocks", help="a folder of block files")
    feed.add_argument(
        "--archive", help="an archive of deliveries, which is read from the cursor on"
    )
    index.add_argument("--format", default="json", choices=blocks.FORMATS)
    index.add_argument("--network", default="mainnet")
    index.add_argument(
        "--from-block", type=int, default=0, help="the first height to index"
    )
    index.add_argument(
        "--poll",
        help="keep running and look for new files at this interval, such as '10 seconds'",
    )
    index.add_argument(
        "--files-per-batch", type=int, help="commit after this many files or chunks"
    )
    index.add_argument(
        "--view",
        action="append",
        default=[],
        choices=VIEWS,
        help="also keep this view current",
    )
    index.add_argument(
        "--view-file",
        action="append",
        default=[],
        type=Path,
        help="the same for a view in JSON",
    )
    archive_blocks = command(_archive_blocks)
    archive_logs = command(_archive_logs)
    request = command(_request, contracts, output)
    for subparser in (archive_blocks, archive_logs, request):
        subparser.add_argument("--archive", required=True, help="the archive's folder")
    archive_blocks.add_argument(
        "--blocks", required=True, help="a folder of block files"
    )
    archive_blocks.add_argument("--format", default="json", choices=blocks.FORMATS)
    archive_logs.add_argument("--logs", required=True, help="Parquet logs")
    archive_logs.add_argument(
        "--transactions", required=True, help="Parquet transactions of the same blocks"
    )
    request.add_argument(
        "--topic", action="append", help="a first topic to ask for (default: all)"
    )
    request.add_argument("--from-block", type=int, default=0)
    request.add_argument("--to-block", type=int)
    for run in (_backfill, _restart):
        command(run, warehouse, stream, abi, contracts).add_argument(
            "--logs", required=True, help="Parquet logs"
        )
    command(_adopt, warehouse, stream).add_argument(
        "--data", required=True, help="the dataset folder"
    )
    rollback = command(_rollback, warehouse, stream, tables, contracts)
    rollback.add_argument(
        "--to-commit",
        type=int,
        help="go back to the cursor of this commit_seq in sync_status",
    )
    command(_compact, warehouse, tables)
    command(_unused, warehouse)
    command(_load_json, warehouse).add_argument(
        "--lines", required=True, help="a file or folder of JSON lines"
    )
    export = command(_export_json, warehouse, abi)
    export.add_argument("--event", default="Transfer")
    export.add_argument("--to", required=True, help="a new folder")
    command(_sql, warehouse, output).add_argument("query")
    plan = command(_plan, output)
    plan.add_argument(
        "name", choices=all_plans(), metavar="name", help="one of: %(choices)s"
    )
    plan.add_argument("--data", required=True, help="the dataset folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, on the active Spark session if there is one, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(args.log_level)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except Exception as error:
        log.error(
            "%s failed: %s",
            args.command,
            error,
            exc_info=log.isEnabledFor(logging.DEBUG),
        )
        return 1
    return 0
