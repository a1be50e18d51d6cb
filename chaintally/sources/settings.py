"""Load the manually maintained inputs that determine a job's query plan: the ABI catalog and cursors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from chaintally.abi import AbiCatalog, Entry, Param
from chaintally.sources.warehouse import Cursor


def _parse_params(param_specs: Iterable[Mapping[str, Any]]) -> tuple[Param, ...]:
    return tuple(
        Param(
            spec.get("name") or "",
            spec["type"],
            bool(spec.get("indexed")),
            _parse_params(spec.get("components") or ()),
        )
        for spec in param_specs
    )


def catalog_from_table(abi_entries_df: DataFrame) -> AbiCatalog:
    """Collect a table of ABI entries into a catalog used to build query plans. Unknown types raise an error."""
    rows = (row.asDict(recursive=True) for row in abi_entries_df.collect())
    return AbiCatalog(
        Entry(
            entry_id=row["entry_id"],
            abi_name=row["abi_name"],
            kind=row["kind"],
            name=row["entry_name"],
            sig_hash=row["sig_hash"],
            params=_parse_params(row["params"]),
            results=_parse_params(row["results"]),
        )
        for row in rows
    )


def catalog_from_json(abi_name: str, items: Sequence[Mapping[str, Any]]) -> AbiCatalog:
    """Build a catalog from a compiler's JSON ABI. Anonymous events are skipped because they have no signature topic."""
    entries = []
    for item in items:
        if item.get("type") not in ("event", "function") or item.get("anonymous"):
            continue
        is_read_only = item.get("stateMutability") in ("view", "pure")
        kind = (
            "event" if item["type"] == "event" else "view" if is_read_only else "write"
        )
        params = _parse_params(item["inputs"])
        results = _parse_params(item.get("outputs", ()))
        entries.append(
            Entry.declare(len(entries), abi_name, kind, item["name"], params, results)
        )
    return AbiCatalog(entries)


def events_from_file(path: Path) -> list[Entry]:
    """Load the events from a JSON ABI file, using the file stem as the ABI name."""
    events = [
        item for item in json.loads(path.read_text()) if item.get("type") == "event"
    ]
    return catalog_from_json(path.stem, events).events()


def cursor_from_table(sync_status_df: DataFrame, stream_id: str) -> Cursor | None:
    """Return a stream's most recently committed cursor, even if an older one has a higher block number."""
    row = (
        sync_status_df.filter(col("stream_id") == stream_id)
        .orderBy(desc("commit_seq"))
        .first()
    )
    return row and Cursor(
        stream_id, row.block_number, row.block_hash, row.block_timestamp
    )
