"""Account labels from an external source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, unix_micros

# Accounts that hold the funds of many unrelated users.
SERVICE_LABELS = ("exchange", "pool")
THIEF_LABEL = "thief"


def get_current_labels(account_labels: DataFrame) -> DataFrame:
    """Return the latest non-null `label` per lowercased `account`, breaking ties by the smallest label."""
    latest_first = struct((-unix_micros("labeled_at")).alias("age"), "label")
    return (
        account_labels.filter(col("label").isNotNull())
        .groupBy(lower("address").alias("account"))
        .agg(F.min(latest_first)["label"].alias("label"))
    )


def is_service(label_col: str = "label") -> Column:
    """Return whether the label is a service label. False for unlabelled accounts."""
    return coalesce(col(label_col).isin(*SERVICE_LABELS), lit(False))
