"""Store each event in its own typed, signed table, and read or write them all as one stacked DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.abi import Entry
from chaintally.functions.sqltext import ddl, is_one_of, literal
from chaintally.functions.times import utc_month
from chaintally.operators import logs
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.ranges import Range, compute_covering_ranges
from chaintally.schemas import ENVELOPE, ENVELOPE_TYPES
from chaintally.sources.files import Folder
from chaintally.sources.tables import (
    SignedTable,
    Table,
    cluster_by_block_span,
    event_table,
)
from chaintally.sources.warehouse import Cursor, StagedPartition, Warehouse, TableWrite

QUARANTINE = Table(
    "quarantine",
    ENVELOPE_TYPES
    | {
        "event_name": "string",
        "reason": "string",
        "topics": "array<string>",
        "data": "string",
    },
)


class EventStore:
    """Manages a warehouse's `<prefix>_<event>` tables and quarantine table, creating them if missing.

    The prefix defaults to the name of each event's ABI. For an overloaded event, every definition
    after the first gets its `entry_id` as a table name suffix.
    """

    def __init__(
        self, warehouse: Warehouse, events: Sequence[Entry], prefix: str | None = None
    ):
        if not events:
            raise ValueError("there are no events to index")
        self.warehouse = warehouse
        self.events = list(events)
        self.tables: dict[Entry, SignedTable] = {}
        for event in events:
            table = event_table(event, prefix or event.abi_name)
            if any(other.name == table.name for other in self.tables.values()):
                table = event_table(
                    event, prefix or event.abi_name, f"_{event.entry_id}"
                )
            self.tables[event] = table
        warehouse.create(*self.tables.values(), QUARANTINE)

    def event(self, name: str) -> Entry:
        """Return the first event with the given name."""
        for event in self.events:
            if event.name == name:
                return event
        raise KeyError(f"the event {name} is not indexed")

    def signed_stack(self, block_ranges: Sequence[Range] | None = None) -> DataFrame:
        """Union all event tables' signed rows in stacked format, with `entry_id`, `table_name` and `month`."""

        def read_stacked(event: Entry, table: Table) -> DataFrame:
            source_exprs = [
                f"{event.entry_id}L AS entry_id",
                f"{literal(table.name)} AS table_name",
            ]
            return logs.to_stacked_format(
                self.warehouse.stored(table, block_ranges), event, *source_exprs
            )

        return reduce(
            DataFrame.union,
            (read_stacked(event, table) for event, table in self.tables.items()),
        )

    def is_empty(self) -> bool:
        """Return True if no event table has ever been written to."""
        return not any(map(self.warehouse.was_written, self.tables.values()))

    def append(
        self,
        rows: DataFrame,
        cursor: Cursor | None = None,
        *extra_writes: TableWrite,
        new_blocks: bool = False,
    ) -> None:
        """Commit decoded events to their tables and rejected rows to the quarantine table.

        `rows` must be distinct `try_decode` output with a `sign` column. Rejects that are already
        quarantined are skipped, unless `new_blocks` guarantees that all rows come from new blocks.
        """
        may_repeat_rejects = not new_blocks and self.warehouse.was_written(QUARANTINE)
        self.warehouse.commit(
            [_FanOut(self, rows, may_repeat_rejects), *extra_writes], cursor
        )


class _WriteTarget(NamedTuple):
    """A target table, the `key` that routes stacked rows to it, and SQL for its non-envelope columns."""

    table: Table
    key: str
    values: Mapping[str, str]


_QUARANTINE_TARGET = _WriteTarget(
    QUARANTINE,
    "rejects",
    {name: name for name in QUARANTINE.columns if name not in ENVELOPE},
)


def _build_event_target(event: Entry, table: Table) -> _WriteTarget:
    columns = enumerate(event.columns.items())
    exprs = {
        name: param.stored_type.from_text(f"params[{index}]")
        for index, (name, param) in columns
    }
    return _WriteTarget(table, str(event.entry_id), exprs | {"sign": "tinyint(sign)"})


def _group_compatible_targets(
    targets: Sequence[_WriteTarget],
) -> list[list[_WriteTarget]]:
    """Group targets so that same-named columns in a group have the same type. There is usually one group."""
    groups: list[list[_WriteTarget]] = [[]]
    for target in targets:
        schema = target.table.columns
        compatible = (
            g
            for g in groups
            if all(schema | t.table.columns == t.table.columns | schema for t in g)
        )
        if (group := next(compatible, None)) is None:
            groups.append(group := [])
        group.append(target)
    return groups


def _project_target_columns(
    keyed_df: DataFrame, targets: Sequence[_WriteTarget]
) -> DataFrame:
    """Select the columns of all targets. Columns outside a row's table are null and omitted by its schema on read."""
    target_keys: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for target in targets:
        for column, expr in target.values.items():
            target_keys[column][expr].append(target.key)

    def build_case_expr(column: str) -> str:
        branches = (
            f"WHEN {is_one_of('_table', keys)} THEN {expr}"
            for expr, keys in target_keys[column].items()
        )
        return f"CASE {' '.join(branches)} END AS `{column}`"

    return keyed_df.selectExpr(
        *ENVELOPE, *map(build_case_expr, target_keys), "_table", "month"
    )


@dataclass(frozen=True)
class _FanOut:
    """A pending write that routes stacked rows to one table per event."""

    store: EventStore
    rows: DataFrame
    may_repeat_rejects: bool

    def save(self, folder: Folder, name: str) -> list[StagedPartition]:
        """Stage the rows in one folder per table, shuffling, sorting and writing each row only once."""
        table_key = F.expr(
            f"IF(reason IS NULL, string(entry_id), '{_QUARANTINE_TARGET.key}')"
        )
        keyed_df = self.rows.withColumns(
            {"_table": table_key, "month": utc_month("block_time")}
        )
        partitions = []
        groups = _group_compatible_targets(
            [
                _QUARANTINE_TARGET,
                *starmap(_build_event_target, self.store.tables.items()),
            ]
        )
        for group_id, targets in enumerate(groups):
            group_df = (
                keyed_df.filter(is_one_of("_table", [target.key for target in targets]))
                if len(groups) > 1
                else keyed_df
            )
            clustered_df = cluster_by_block_span(
                _project_target_columns(group_df, targets), "_table"
            ).drop("_span")
            writer = clustered_df.sortWithinPartitions(
                "_table", "month", *POSITION_KEY
            ).write
            writer.parquet(
                folder.path(f"{name}/{group_id}"),
                partitionBy=["_table", "month"],
                compression="zstd",
            )
            partitions += [
                StagedPartition(target.table, f"{name}/{group_id}/_table={target.key}")
                for target in targets
            ]
        rejects, *events = partitions
        return [
            part for part in events if folder.exists(part.folder)
        ] + self._new_rejects(rejects, folder, name)

    def _new_rejects(
        self, rejects: StagedPartition, folder: Folder, name: str
    ) -> list[StagedPartition]:
        """Report rejected rows and drop those from replayed blocks that are already quarantined."""
        if not folder.exists(rejects.folder):
            return []
        warehouse = self.store.warehouse
        rejected_df = warehouse.spark.read.schema(
            ddl(QUARANTINE.stored_columns)
        ).parquet(folder.path(rejects.folder))
        logs.report_rejects(rejected_df)
        if not self.may_repeat_rejects:
            return [rejects]
        new_rejects_df = rejected_df.subtract(
            warehouse.stored(QUARANTINE, compute_covering_ranges(rejected_df))
        )
        return TableWrite(QUARANTINE, new_rejects_df).save(
            folder, f"{name}/{QUARANTINE.name}"
        )
