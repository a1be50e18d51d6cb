"""Select the contracts that a job processes."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from chaintally.functions.sqltext import is_one_of
from chaintally.functions.words import ADDRESS_DIGITS, is_hex

log = logging.getLogger(__name__)

_MAX_REPORTED_ENTRIES = 20
# Lists up to this size are applied as a filter, which allows predicate pushdown and avoids a join.
MAX_FILTER_ENTRIES = 256


def build_address_table(
    spark: SparkSession, addresses: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with a single `address` column from `addresses`."""
    return spark.createDataFrame(
        pa.table({"address": pa.array(list(addresses), pa.string())})
    )


@dataclass(frozen=True)
class ContractSet:
    """The set of contracts in the `listed` DataFrame, or its complement if `inverted`.

    For short lists, `few` holds the addresses on the driver. Longer lists remain a DataFrame, which Spark
    broadcasts if it is small enough and shuffles otherwise.
    """

    listed: DataFrame
    inverted: bool = False
    few: frozenset[str] | None = None

    @classmethod
    def from_table(cls, addresses: DataFrame) -> ContractSet:
        """Build a set from an `address` column, ignoring case. Malformed addresses are skipped with a warning."""
        validated = addresses.select(
            "address", expr(is_hex("address", ADDRESS_DIGITS)).alias("valid")
        )
        first_rows = validated.take(MAX_FILTER_ENTRIES + 1)
        fits_in_filter = len(first_rows) <= MAX_FILTER_ENTRIES
        sample_rows = (
            first_rows
            if fits_in_filter
            else validated.filter("NOT valid").take(_MAX_REPORTED_ENTRIES)
        )
        if invalid := [address for address, is_valid in sample_rows if not is_valid]:
            log.warning(
                "ignoring contract list entries that are not addresses, such as %s",
                invalid[:_MAX_REPORTED_ENTRIES],
            )
        filter_addresses = (
            frozenset(address.lower() for address, is_valid in first_rows if is_valid)
            if fits_in_filter
            else None
        )
        return cls(
            validated.filter("valid").select(lower("address").alias("contract")),
            few=filter_addresses,
        )

    @classmethod
    def everything(cls, spark: SparkSession) -> ContractSet:
        """Return the set of all contracts."""
        return cls(
            spark.range(0).selectExpr("string(id) AS contract"),
            inverted=True,
            few=frozenset(),
        )

    @classmethod
    def of(cls, spark: SparkSession, addresses: Iterable[str | None]) -> ContractSet:
        """Build a set from an iterable of addresses, validated as in `from_table`."""
        return cls.from_table(build_address_table(spark, addresses))

    def contains(self, contract: Column) -> Column:
        """Return a predicate testing whether a lowercase address is in the set. Long lists use a subquery."""
        is_listed = contract.isin(self.listed if self.few is None else sorted(self.few))
        return ~is_listed if self.inverted else is_listed

    def others(self) -> ContractSet:
        """Return the complement of this set."""
        return replace(self, inverted=not self.inverted)

    def overlaps(self, other: ContractSet) -> bool:
        """Return whether the two sets have any contract in common."""
        if self.inverted:
            return other.inverted or other.overlaps(self)
        return not filter_by_contracts(self.listed, other).isEmpty()

    def same_as(self, other: ContractSet) -> bool:
        """Return whether the two sets contain the same contracts."""
        return not self.overlaps(other.others()) and not other.overlaps(self.others())


def filter_by_contracts(rows: DataFrame, contracts: ContractSet | None) -> DataFrame:
    """Filter to rows whose lowercase `contract` is in `contracts`. Return all rows if `contracts` is None."""
    if contracts is None:
        return rows
    if contracts.few is not None:
        return rows.filter(
            f"{'NOT' if contracts.inverted else ''} {is_one_of('contract', contracts.few)}"
        )
    listed = contracts.listed.toDF("_listed")
    return rows.join(
        listed,
        col("contract") == col("_listed"),
        "anti" if contracts.inverted else "semi",
    )
