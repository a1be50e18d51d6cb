"""Read JSON lines or Parquet block files with an explicit schema.

A malformed record fails the job, because skipping it would silently leave a gap in the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.schemas import BLOCK_SCHEMA

FORMATS = ("json", "parquet")
_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}


def read_blocks(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read all deliveries from a file, or recursively from a folder."""
    return spark.read.load(path, file_format, BLOCK_SCHEMA, **_OPTIONS)


def stream_blocks(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the deliveries under a folder. Spark processes the files in order of modification time."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # With the default maxFileAge, Spark silently skips late files that are a week older than the newest one.
    return spark.readStream.load(
        path,
        file_format,
        BLOCK_SCHEMA,
        maxFileAge="36500d",
        **_OPTIONS,
        **rate_limit_options,
    )


def filter_from_height(blocks: DataFrame, network: str, start_height: int) -> DataFrame:
    """Filter to one network's deliveries at or above `start_height`. Both predicates are pushed down to Parquet scans."""
    return blocks.filter(
        (col("network") == network) & (col("header.number") >= start_height)
    )
