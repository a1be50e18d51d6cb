"""Track which events each block stream owns.

On a fork, a stream retracts everything in its scope from the fork height onward, and it never rereads an
applied delivery. Scopes must therefore be disjoint, and a stream must not change its scope.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chaintally.operators.contracts import ContractSet
from chaintally.sources.tables import Table
from chaintally.sources.warehouse import Warehouse, TableWrite

# Each stream has a header row with a null contract, plus one row per listed contract.
SCOPES = Table(
    "stream_scopes",
    {
        "stream_id": "string",
        "tables": "array<string>",
        "height": "bigint",
        "all_but": "boolean",
        "contract": "string",
    },
)


@dataclass(frozen=True)
class Scope:
    """The events a stream owns, defined by tables, contracts and a start height."""

    stream_id: str
    tables: frozenset[str]
    from_block: int
    contracts: ContractSet

    def shares_events(
        self, tables: Collection[str], contracts: ContractSet | None
    ) -> bool:
        """Return whether this scope overlaps the given tables and contracts. None means all contracts."""
        return not self.tables.isdisjoint(tables) and (
            contracts is None or self.contracts.overlaps(contracts)
        )

    def differences(self, other: Scope) -> list[str]:
        """Return the names of the settings that differ between the two scopes."""
        matches = {
            "events": self.tables == other.tables,
            "start height": self.from_block == other.from_block,
            "contracts": self.contracts.same_as(other.contracts),
        }
        return [setting for setting, is_equal in matches.items() if not is_equal]

    def rows(self) -> DataFrame:
        """Return this scope as rows of the `SCOPES` table."""
        contracts_df = self.contracts.listed
        values = (
            self.stream_id,
            sorted(self.tables),
            self.from_block,
            self.contracts.inverted,
        )
        header_df = contracts_df.sparkSession.range(1, numPartitions=1).selectExpr(
            "string(NULL)"
        )
        return contracts_df.union(header_df).withColumns(
            dict(zip(SCOPES.columns, map(lit, values), strict=False))
        )


def load_scopes(warehouse: Warehouse) -> list[Scope]:
    """Load the scope of every stream that has applied a delivery."""
    if not warehouse.was_written(SCOPES):
        return []
    scopes_df, scopes = warehouse.stored(SCOPES), []
    for stream_id, tables, from_block, inverted, _ in scopes_df.filter(
        "contract IS NULL"
    ).collect():
        contracts_df = (
            scopes_df.filter(col("stream_id") == stream_id).select("contract").dropna()
        )
        scopes.append(
            Scope(
                stream_id,
                frozenset(tables),
                from_block,
                ContractSet(contracts_df, inverted),
            )
        )
    return scopes


def claim(warehouse: Warehouse, scope: Scope) -> list[TableWrite]:
    """Validate a scope and, for a new stream, return the write that registers it.

    Raises ValueError if the scope has changed or overlaps another stream's.
    """
    saved_scopes = {other.stream_id: other for other in load_scopes(warehouse)}
    if scope.stream_id in saved_scopes:
        if changed := scope.differences(saved_scopes[scope.stream_id]):
            raise ValueError(
                f"the stream {scope.stream_id} cannot change its {' and '.join(changed)}, because the blocks it has "
                "applied would keep the old ones; index what is new under another stream name"
            )
        return []
    for other in saved_scopes.values():
        if other.shares_events(scope.tables, scope.contracts):
            raise ValueError(
                f"the streams {scope.stream_id} and {other.stream_id} overlap; separate their contracts"
            )
    warehouse.create(SCOPES)
    return [TableWrite(SCOPES, scope.rows())]
