"""Sketch-based approximate reports and ML model predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from chaintally.operators import models, sketches
from chaintally.plans.defaults import write_and_read_back
from chaintally.sources.dataset import Dataset
from chaintally.sources.tables import Table

PREDICTION_CUTOFF = datetime(2024, 3, 1)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a mergeable sketch per token and day, and estimate monthly and overall active accounts from them."""
    daily_sketches = sketches.daily_account_sketches(
        Dataset(spark, data_dir).transfers()
    )
    return sketches.active_accounts(
        write_and_read_back(
            Table("daily_accounts", dict(daily_sketches.dtypes), ("contract", "day")),
            daily_sketches,
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each token's transfer values."""
    return sketches.estimate_value_quantiles(
        Dataset(spark, data_dir).transfers(), percentiles=(50, 90, 99)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with roughly 0.5% or more of all sender and receiver occurrences."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).transfers(), share=0.005, tolerance=0.001
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in receivers for each pair of watched tokens."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_audience_overlap(dataset.transfers(), dataset.watched)


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts with a model trained on labelled ones. Addresses ending in 0-3 are held out for testing."""
    dataset = Dataset(spark, data_dir)
    is_holdout = substring("account", -1, 1).isin("0", "1", "2", "3")
    return models.classify_accounts(dataset.transfers(), dataset.labels(), is_holdout)


def segment_accounts(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts into segments with similar behaviour."""
    return models.segment_accounts(Dataset(spark, data_dir).transfers(), segments)


def predict_account_return(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the probability that each account is active again in the 21 days from `cutoff`."""
    return models.predict_return(
        Dataset(spark, data_dir).transfers(), cutoff, horizon_days=21
    )


def score_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transfer is for its token and give the reason, for analyst triage."""
    return models.score_transfer_anomalies(Dataset(spark, data_dir).transfers())
