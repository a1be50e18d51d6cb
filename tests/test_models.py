"""Evaluate models on held-out data and check for data leakage."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from chaintally.operators import ledger, models
from chaintally.plans import estimates
from chaintally.sources.dataset import Dataset
from tests.chain import (
    FEBRUARY,
    MAX_UINT256,
    ZERO,
    A,
    B,
    C,
    address,
    make_df,
    stored,
    transfers,
)
from tests.compare import assert_same_rows, collect_sorted_rows

HELD_OUT = "right(account, 1) IN ('0', '1', '2', '3')"


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def test_classifier_beats_majority_class_baseline_without_label_leakage(spark, data):
    predictions_df = estimates.classify_accounts(spark, data.folder)
    labeled_pdf = predictions_df.join(data.labels(), "account").toPandas()
    train = labeled_pdf[labeled_pdf.split == "train"]
    test = labeled_pdf[labeled_pdf.split == "test"]
    assert len(test) >= 300
    assert (test.predicted_label == test.label).mean() >= (
        test.label == train.label.mode()[0]
    ).mean() + 0.05

    corrupted_labels_df = data.labels().withColumn(
        "label", expr(f"IF({HELD_OUT}, 'thief', label)")
    )
    assert collect_sorted_rows(
        models.classify_accounts(data.transfers(), corrupted_labels_df, expr(HELD_OUT))
    ) == collect_sorted_rows(predictions_df)


@pytest.mark.parametrize("known", [{}, {A: "bot"}, {A: "bot", B: "pool"}])
def test_classifier_predicts_only_training_labels(spark, known):
    labels_df = make_df(
        spark, "account string, label string", [*known.items(), (address(1), "thief")]
    )
    transfers_df = transfers(
        spark, [(A, B, 1), (A, address(1), MAX_UINT256), (ZERO, C, 0)]
    )
    predictions = models.classify_accounts(
        transfers_df, labels_df, expr(HELD_OUT)
    ).collect()
    assert len(predictions) == 4
    assert {row.predicted_label for row in predictions} <= (
        set(known.values()) or {None}
    )


def test_segments_explain_most_of_the_variance(spark, data):
    segments_pdf = estimates.segment_accounts(spark, data.folder).toPandas()
    log_features = np.log1p(segments_pdf[list(models.USAGE_FEATURES)])
    features = (log_features - log_features.mean()) / log_features.std()
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        segments_pdf.groupby(list(models.USAGE_FEATURES)).segment.nunique().max() == 1
    )
    assert (residuals**2).to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


def test_accounts_with_identical_features_share_one_segment(spark):
    segments_df = models.segment_accounts(
        transfers(spark, [(A, A, 0), (B, B, 1)]), segments=5
    )
    assert collect_sorted_rows(segments_df) == [(A, 1, 1, 1, 1, 0), (B, 1, 1, 1, 1, 0)]


def test_return_prediction_uses_only_data_before_cutoff(spark, data):
    cutoff = datetime(2024, 3, 1, tzinfo=UTC)
    predictions_df = estimates.predict_account_return(spark, data.folder)
    in_horizon = (col("block_time") >= cutoff) & (
        col("block_time") < cutoff + timedelta(days=21)
    )
    predictions_pdf = predictions_df.toPandas()
    returned = predictions_pdf.account.isin(
        ledger.legs(data.transfers().where(in_horizon))
        .select("account")
        .toPandas()
        .account
    )
    roc_auc = (
        predictions_pdf.probability.rank()[returned].mean() - (returned.sum() + 1) / 2
    ) / (~returned).sum()
    assert predictions_pdf.probability.between(0, 1).all()
    assert roc_auc >= 0.7

    pre_cutoff_predictions_df = models.predict_return(
        data.transfers().where(col("block_time") < cutoff), cutoff, horizon_days=21
    )
    assert_same_rows(
        collect_sorted_rows(pre_cutoff_predictions_df),
        collect_sorted_rows(predictions_df),
    )


def test_injected_anomalies_score_highest_with_per_token_baselines(splitting):
    def make_transfer(day, sender, value, contract=A, hour=12):
        timestamp = FEBRUARY + day * 86400 + hour * 3600
        return stored(
            "Transfer", sender, C, value, block=day, second=timestamp, contract=contract
        )

    baseline = [make_transfer(day, address(day), 500) for day in range(1, 60)] + [
        make_transfer(day, B, MAX_UINT256, B) for day in range(1, 9)
    ]
    burst = [make_transfer(63, B, 500 + number) for number in range(4)]
    anomalies = [
        make_transfer(60, B, MAX_UINT256),
        make_transfer(61, B, 500, hour=3),
        make_transfer(62, ZERO, 500),
        *burst,
    ]
    scored = models.score_transfer_anomalies(
        make_df(splitting, "evt_transfer", baseline + anomalies).drop("sign")
    ).collect()
    assert len(scored) == len(baseline + anomalies)
    reasons = {row.block_number: row.reason for row in scored if row.score}
    assert reasons == {60: "size", 61: "hour", 62: "kind", 63: "burst"}
    assert max(row.score for row in scored) == pytest.approx(np.log2(65))
