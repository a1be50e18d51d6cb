"""Read a folder of input tables, each a Parquet file or folder named `<name>.parquet`.

The folder may also be a warehouse that the indexer writes to. Stored events and cursors are then read
from the warehouse, so reports run directly on the indexer's output. If it contains a `LogArchive` named
`log_archive`, logs are read from the archive with filters pushed down to the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from chaintally.abi import TOKEN_ABI, TOKEN_EVENTS, AbiCatalog, Entry
from chaintally.operators import changelog, claim_proofs, labels, logs
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.operators.wrapped_calls import RELAY, Wrapper, find_function_calls
from chaintally.schemas import ENVELOPE, INPUT_SCHEMAS
from chaintally.session import scratch_table
from chaintally.sources import settings
from chaintally.sources.files import Folder
from chaintally.sources.log_archive import LogArchive
from chaintally.sources.tables import DEFAULT_PREFIX, Table, event_table
from chaintally.sources.warehouse import Cursor, Warehouse

# Transfers have a dedicated table. The six other token events share one, in which `event_name`
# determines which parameter columns a row uses.
STORED_TABLES = ("evt_transfer", "evt_other")
ARCHIVE_FOLDER = "log_archive"


def union_stored_tables(transfers: DataFrame, other_events: DataFrame) -> DataFrame:
    """Union the two `STORED_TABLES` into one DataFrame in stacked format."""
    events = list(TOKEN_EVENTS.values())
    combined = transfers.selectExpr("'Transfer' AS event_name", "*").unionByName(
        other_events, allowMissingColumns=True
    )
    return combined.selectExpr("*", logs.stacked_params_sql(events)).drop(
        *(name for event in events for name in event.columns)
    )


class Dataset:
    """Access to the input tables with their declared schemas, and to the cleaned DataFrames that most jobs use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def catalog(self) -> AbiCatalog:
        """The ABI catalog of known events and functions."""
        return settings.catalog_from_table(self.table("abi_entries"))

    @cached_property
    def _token_abi(self) -> AbiCatalog:
        return settings.catalog_from_table(
            self.table("abi_entries").filter(col("abi_name") == TOKEN_ABI)
        )

    @cached_property
    def watched(self) -> ContractSet:
        """The contracts to index."""
        return ContractSet.from_table(self.table("watched_contracts"))

    @property
    def token_events(self) -> list[Entry]:
        """The events defined in the token ABI."""
        return self._token_abi.events()

    def token_entry(self, name: str) -> Entry:
        """Look up an event or function in the token ABI by name."""
        return self._token_abi.entry(TOKEN_ABI, name)

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if warehouse.commit_seq else None

    def _event_table(self, event: Entry) -> Table:
        """Resolve an event's warehouse table by the default prefix, falling back to a unique match with another prefix."""
        default_table = event_table(event, DEFAULT_PREFIX)
        suffix = default_table.name.removeprefix(DEFAULT_PREFIX)
        candidates = [
            table for table in self._warehouse.tables() if table.name.endswith(suffix)
        ]
        candidates = [
            table for table in candidates if table.columns == default_table.columns
        ]
        if len(candidates) > 1 and default_table.name not in (
            table.name for table in candidates
        ):
            raise ValueError(
                f"several tables hold {event.name} events: {[table.name for table in candidates]}"
            )
        return candidates[0] if len(candidates) == 1 else default_table

    def cursor_history(self) -> DataFrame:
        """Return all cursors saved by block or log streams."""
        if self._warehouse:
            return self._warehouse.cursor_history().filter(
                col("block_number").isNotNull()
            )
        return self.table("sync_status")

    def cursor(self, stream_id: str) -> Cursor | None:
        """Return the latest cursor saved by a stream."""
        return settings.cursor_from_table(self.cursor_history(), stream_id)

    def logs(
        self,
        events: Sequence[Entry] | None = None,
        contracts: ContractSet | None = None,
    ) -> DataFrame:
        """Read the exported logs for `contracts`, including duplicates. Logs not matching `events` may be pruned."""
        if (folder := Folder(self.spark, self.folder)).exists(ARCHIVE_FOLDER):
            topics = None if events is None else {event.sig_hash for event in events}
            return logs.normalize_raw_logs(
                LogArchive(self.spark, folder.path(ARCHIVE_FOLDER)).logs(
                    contracts, topics
                )
            )
        return filter_by_contracts(
            logs.normalize_raw_logs(self.table("raw_logs")), contracts
        )

    def decoded(
        self, event_name: str, contracts: ContractSet | None = None
    ) -> DataFrame:
        """Decode and deduplicate the exported logs of one token event type."""
        event = self.token_entry(event_name)
        return logs.decode_event(self.logs([event], contracts), event).distinct()

    def _airdrop_events(self, event_name: str) -> DataFrame:
        airdrop_logs = logs.normalize_raw_logs(self.table("airdrop_logs"))
        return logs.decode_event(airdrop_logs, self.token_entry(event_name)).distinct()

    @cached_property
    def airdrop_roots(self) -> DataFrame:
        """The Merkle root changes in the airdrop export, decoded once and materialized."""
        return scratch_table(self._airdrop_events("MerkleRootChanged"))

    def verified_claims(self, wrappers: Sequence[Wrapper] = (RELAY,)) -> DataFrame:
        """Verify each exported airdrop claim using the Merkle proof in its transaction, including calls in `wrappers`."""
        claim_calls = find_function_calls(
            self.table("airdrop_transactions"),
            self.token_entry("claimTokens"),
            wrappers,
        )
        return claim_proofs.verify_claims(
            self._airdrop_events("Claim"), self.airdrop_roots, claim_calls
        )

    def signed(self, event_name: str) -> DataFrame:
        """Return the signed changelog rows of one token event type, with typed columns."""
        if self._warehouse:
            return self._warehouse.stored(
                self._event_table(TOKEN_EVENTS[event_name])
            ).drop("month")
        if event_name == "Transfer":
            return self.table("evt_transfer")
        event_rows = self.table("evt_other").filter(col("event_name") == event_name)
        return event_rows.select(*ENVELOPE, *TOKEN_EVENTS[event_name].columns, "sign")

    def signed_stack(self) -> DataFrame:
        """Return the signed changelog rows of all token events in stacked format."""
        if self._warehouse:
            stacked_events = (
                logs.to_stacked_format(self.signed(name), event)
                for name, event in TOKEN_EVENTS.items()
            )
            return reduce(DataFrame.union, stacked_events)
        return union_stored_tables(*map(self.table, STORED_TABLES))

    def live(self, event_name: str) -> DataFrame:
        """Return the live (non-retracted) stored events of one type."""
        return changelog.live(self.signed(event_name))

    def transfers(self) -> DataFrame:
        """Return the live (non-retracted) stored transfers."""
        return self.live("Transfer")

    def labels(self) -> DataFrame:
        """Return the current label of each labeled account."""
        return labels.get_current_labels(self.table("account_labels"))

    def probes(self) -> DataFrame:
        """Return the point-in-time state lookups, with addresses normalized to lowercase."""
        return self.table("state_probes").withColumns(
            {name: lower(name) for name in ("contract", "account")}
        )
