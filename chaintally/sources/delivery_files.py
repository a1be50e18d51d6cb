"""Executor-side logic for the delivery source: read block file splits and apply the consumer's filter."""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as arrow_json
import pyarrow.parquet as pq
from pyarrow.dataset import ParquetFileFormat
from pyarrow.fs import FileInfo, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_BATCH_BYTES = 8 << 20
_PARQUET_BATCH_ROWS = 256


def _is_in(values: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, values.type)).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class DeliveryFilter:
    """Filters deliveries by `network` and minimum block height, and their logs by contract and first topic.

    None disables a filter. Addresses must be lowercase, and `all_but` turns `contracts` into an exclusion list.
    A delivery is retained even if none of its logs match, because its header may start a fork.
    If `transactions` is False, that column is null.
    """

    network: str | None = None
    from_block: int | None = None
    contracts: Sequence[str] | None = None
    all_but: bool = False
    topics: Sequence[str] | None = None
    transactions: bool = True

    def deliveries(self) -> pc.Expression:
        """Build the delivery-level filter predicate."""
        network_predicate = (
            pc.scalar(True)
            if self.network is None
            else pc.field("network") == self.network
        )
        return (
            network_predicate
            if self.from_block is None
            else network_predicate & (pc.field("header", "number") >= self.from_block)
        )

    def wanted_logs(self, log_lists: pa.ListArray) -> pa.ListArray:
        """Filter each delivery's logs, preserving order. Null lists remain null."""
        logs = log_lists.flatten()
        keep_mask = np.ones(len(logs), bool)
        if self.contracts is not None:
            keep_mask &= (
                _is_in(pc.ascii_lower(logs.field("address")), self.contracts)
                != self.all_but
            )
        if self.topics is not None:
            first_topics = pc.list_slice(logs.field("topics"), 0, 1)
            topic_mask = np.zeros(len(logs), bool)
            topic_mask[pc.list_parent_indices(first_topics).to_numpy()] = _is_in(
                first_topics.flatten(), self.topics
            )
            keep_mask &= topic_mask
        offsets = np.append(
            0, log_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        filtered_offsets = np.append(0, keep_mask.cumsum())[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            filtered_offsets,
            logs.filter(keep_mask),
            log_lists.type,
            mask=log_lists.is_null(),
        )


class FileSplit(NamedTuple):
    """The byte range `[start, end)` of a file. Lines and row groups belong to the split in which they begin."""

    path: str
    start: int
    end: int

    @classmethod
    def cut(cls, file: FileInfo, split_bytes: int) -> list[FileSplit]:
        """Divide a file into splits of up to `split_bytes`. Compressed JSON is not splittable and yields one split."""
        step = (
            split_bytes if file.extension in ("json", "parquet") else max(file.size, 1)
        )
        return [
            cls(file.path, start, min(start + step, file.size))
            for start in range(0, max(file.size, 1), step)
        ]

    def read(
        self, fs: FileSystem, schema: pa.Schema, predicate: pc.Expression
    ) -> Iterator[pa.RecordBatch]:
        """Read the split's deliveries, skipping row groups whose statistics show that no row matches `predicate`."""
        if self.path.endswith(".parquet"):
            return self._row_groups(fs, schema, predicate)
        return self._lines(fs, schema)

    def _row_groups(
        self, fs: FileSystem, schema: pa.Schema, predicate: pc.Expression
    ) -> Iterator[pa.RecordBatch]:
        fragment = ParquetFileFormat().make_fragment(self.path, fs)
        candidate_groups = fragment.subset(predicate).row_groups
        row_group_ids = [
            group.id
            for group in candidate_groups
            if self.start <= group.metadata.column(0).data_page_offset < self.end
        ]
        with pq.ParquetFile(
            self.path, filesystem=fs, metadata=fragment.metadata
        ) as file:
            for batch in (
                file.iter_batches(
                    _PARQUET_BATCH_ROWS, row_group_ids, schema.names, use_threads=False
                )
                if row_group_ids
                else ()
            ):
                yield batch.cast(schema)

    def _lines(self, fs: FileSystem, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        is_uncompressed = self.path.endswith(".json")
        parse_options = arrow_json.ParseOptions(
            schema, unexpected_field_behavior="ignore"
        )
        with io.BufferedReader(
            (fs.open_input_file if is_uncompressed else fs.open_input_stream)(self.path)
        ) as file:
            start_offset = (
                file.seek(self.start - 1) + len(file.readline()) if self.start else 0
            )
            remaining_bytes = self.end - start_offset if is_uncompressed else math.inf
            while remaining_bytes > 0 and (
                lines := file.read(min(remaining_bytes, _JSON_BATCH_BYTES) - 1)
                + file.readline()
            ):
                remaining_bytes -= len(lines)
                read_options = arrow_json.ReadOptions(
                    use_threads=False, block_size=len(lines)
                )
                yield from arrow_json.read_json(
                    pa.BufferReader(lines), read_options, parse_options
                ).to_batches()
