"""Predefined jobs and reports over a `Dataset` directory, each a function of `(spark, data_dir)`.

A plan connects sources to operators with default settings. Plans that write output use a new directory
under `spark.checkpoint.dir` and return the data read back from it.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "decoding",
    "indexing",
    "storage",
    "streams",
    "state",
    "holdings",
    "usage",
    "audits",
    "graphs",
    "estimates",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
