"""Build compact range predicates from a batch's values to enable data skipping on sorted Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

# Each range adds one term to the predicate. Above this limit, the closest adjacent ranges are merged.
MAX_RANGES = 64

Range = tuple[int, int]


def compute_covering_ranges(
    rows: DataFrame, column: str = "block_number"
) -> list[Range]:
    """Return up to `MAX_RANGES` inclusive ranges that cover an integer column and exclude its widest gaps."""
    bucket_bounds = rows.groupBy(shiftright(column, 20)).agg(
        F.min(column), F.max(column)
    )
    bounds = sorted((low, high) for _, low, high in bucket_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def in_ranges(ranges: Sequence[Range], column: str = "block_number") -> Column:
    """Return a predicate that is true when the column falls within any of the ranges."""
    return expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
        or "false"
    )
