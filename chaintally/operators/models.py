"""Models of account and transfer behaviour, trained and applied with Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    rtrim,
    stddev_pop,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from chaintally.functions import times
from chaintally.operators import changelog, ledger
from chaintally.operators.lookup import lookup
from chaintally.session import checkpoint, store_with_metrics

SEED = 7
USAGE_FEATURES = ("sent", "received", "contracts", "active_days")


def _usage_aggregates() -> list[Column]:
    """Return the aggregate expressions for `USAGE_FEATURES`, computed over an account's legs."""
    return [
        count_if(~col("incoming")).alias("sent"),
        count_if("incoming").alias("received"),
        count_distinct("contract").alias("contracts"),
        count_distinct(times.utc_day("block_time")).alias("active_days"),
    ]


def _log1p_features(feature_cols: Sequence[str]) -> Column:
    """Build a feature vector of ln(1 + x) values, to reduce the skew of long-tailed counts and durations."""
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'log1p(coalesce({name}, 0))' for name in feature_cols)})"
        )
    )


def build_behaviour_features(transfers: DataFrame) -> DataFrame:
    """Build non-negative features per account for transfer activity, counterparties, size and timing."""
    incoming = col("incoming")
    epoch_seconds = unix_seconds("block_time")
    num_digits = length("value")
    first_received_at = F.min(when(incoming, epoch_seconds))
    first_sent_at = F.min(when(~incoming, epoch_seconds))
    return (
        ledger.account_legs(transfers)
        .groupBy("account")
        .agg(
            *_usage_aggregates(),
            count_distinct("counterparty").alias("counterparties"),
            avg(incoming.cast("int")).alias("incoming_share"),
            avg((col("counterparty") == col("contract")).cast("int")).alias(
                "token_contract_share"
            ),
            avg((~ledger.is_account("counterparty")).cast("int")).alias(
                "mint_burn_share"
            ),
            avg((col("value") == "0").cast("int")).alias("empty_share"),
            avg(num_digits).alias("mean_digits"),
            avg(length(rtrim("value", lit("0")))).alias("mean_significant_digits"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("lifetime"),
            F.abs(first_sent_at - first_received_at).alias("turnaround"),
        )
    )


def classify_accounts(
    transfers: DataFrame, labels: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict every account's label from its behaviour with a random forest.

    Labelled accounts matching `is_holdout` form the `test` split, and their labels are excluded from training.
    """
    account_features = build_behaviour_features(transfers)
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    accounts = account_features.join(labels, "account", "left").select(
        "account",
        split.alias("split"),
        when(~is_holdout, col("label")).alias("known"),
        _log1p_features(account_features.columns[1:]).alias("features"),
    )
    accounts, label_range = store_with_metrics(
        checkpoint, accounts, least="min(known)", greatest="max(known)"
    )
    if label_range["least"] == label_range["greatest"]:
        return accounts.select(
            "account",
            "split",
            lit(label_range["least"]).cast("string").alias("predicted_label"),
        )

    # Bootstrap sampling depends on partitioning and row order, so make both depend only on the training rows.
    num_partitions = accounts.sparkSession.sparkContext.defaultParallelism
    training = (
        accounts.filter("split = 'train'")
        .repartition(num_partitions, "account")
        .sortWithinPartitions("account")
    )
    # "keep" adds a class that is never predicted. This avoids a binary model, which holds a reference to the
    # session; Spark 4.1 cannot serialize the session to executors once it has observed metrics.
    label_indexer = StringIndexer(
        inputCol="known", outputCol="label", handleInvalid="keep"
    ).fit(accounts)
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=SEED
    )
    predictions = classifier.fit(label_indexer.transform(training)).transform(accounts)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels
    )
    return label_converter.transform(predictions).select(
        "account", "split", "predicted_label"
    )


def segment_accounts(transfers: DataFrame, segments: int) -> DataFrame:
    """Cluster accounts with k-means on their standardised usage features."""
    usage = checkpoint(
        ledger.account_legs(transfers).groupBy("account").agg(*_usage_aggregates())
    )
    log_features = [log1p(name) for name in USAGE_FEATURES]
    feature_stats = usage.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_features, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return usage.withColumn("segment", lit(0))

    features = array_to_vector(array(*scaled_features))
    # Most accounts share their counts with many others, so train on distinct profiles weighted by account count.
    profiles = (
        usage.groupBy(*USAGE_FEATURES)
        .agg(count("*").alias("accounts"))
        .withColumn("features", features)
    )
    k_means = KMeans(
        k=segments, weightCol="accounts", predictionCol="segment", tol=0.01, seed=SEED
    )
    return (
        k_means.fit(profiles)
        .transform(usage.withColumn("features", features))
        .drop("features")
    )


def predict_return(
    transfers: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Predict the `probability` that each account seen before `cutoff` is active in the next `horizon_days`.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are fully
    observed by the cutoff. If the history is too short to contain both classes, every account gets
    the Laplace-smoothed retention rate.
    """
    cutoff_epoch = times.unix_time(cutoff)
    horizon_seconds = horizon_days * times.DAY
    legs_before_cutoff = ledger.account_legs(
        transfers.filter(col("block_time") < timestamp_seconds(lit(cutoff_epoch)))
    )
    age = col("asked_at") - unix_seconds("block_time")
    is_before_snapshot = age > 0
    feature_exprs = {
        "idle_days": F.min(when(is_before_snapshot, age)) / times.DAY,
        "age_days": F.max(age) / times.DAY,
        "sent": count_if(is_before_snapshot & ~col("incoming")),
        "received": count_if(is_before_snapshot & col("incoming")),
        "recent": count_if(is_before_snapshot & (age <= horizon_seconds)),
        "from_token_contract": count_if(
            is_before_snapshot & (col("counterparty") == col("contract"))
        ),
        "contracts": count_distinct(when(is_before_snapshot, col("contract"))),
        "active_days": count_distinct(
            when(is_before_snapshot, times.utc_day("block_time"))
        ),
    }
    snapshots = (
        legs_before_cutoff.withColumn(
            "asked_at", explode(lit([cutoff_epoch - horizon_seconds, cutoff_epoch]))
        )
        .groupBy("account", "asked_at")
        .agg(
            F.max(when(is_before_snapshot, col("block_time"))).alias("last_seen"),
            bool_or(~is_before_snapshot).cast("double").alias("label"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(col("last_seen").isNotNull())
    )
    is_training_row = f"asked_at < {cutoff_epoch}"
    snapshots, counts = store_with_metrics(
        checkpoint,
        snapshots,
        asked=f"count_if({is_training_row})",
        returned="count_if(label = 1)",
    )
    if 0 < counts["returned"] < counts["asked"]:
        training = snapshots.filter(is_training_row).withColumn(
            "features", _log1p_features(list(feature_exprs))
        )
        model = LogisticRegression(regParam=0.01, maxIter=15).fit(training)
        terms = (
            weight * log1p(name)
            for name, weight in zip(
                feature_exprs, model.coefficients.toArray().tolist()
            )
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        probability = lit((counts["returned"] + 1) / (counts["asked"] + 2))
    return snapshots.filter(f"NOT {is_training_row}").select(
        "account", "last_seen", probability.alias("probability")
    )


def score_transfer_anomalies(transfers: DataFrame) -> DataFrame:
    """Score how anomalous each transfer is for its token, and report the top contributing feature.

    A token's baseline is one histogram per feature: `size` in decimal digits, `hour` of the day,
    `kind` of transfer, and `burst`, the sender's transfer count in that hour. Each feature adds
    log2 of the ratio between the count of the most frequent bin and that of the transfer's bin, so
    a completely typical transfer scores 0 (Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
    """
    sender_hour_keys = ["contract", "from_address", "hour_start"]
    transfers_with_hour = changelog.complete(
        transfers.withColumn("hour_start", times.utc_hour("block_time"))
    )
    bins = {
        "size": when(col("value") == "0", 0).otherwise(length("value")),
        "hour": pmod(unix_seconds("block_time"), lit(times.DAY)) / (4 * times.HOUR),
        "kind": when(~ledger.is_account("from_address"), 1)
        .when(~ledger.is_account("to_address"), 2)
        .when(col("from_address") == col("to_address"), 3)
        .otherwise(0),
        "burst": length(F.bin("count")),
    }
    binned = lookup(
        transfers_with_hour,
        transfers_with_hour.groupBy(*sender_hour_keys).count(),
        sender_hour_keys,
    )
    binned = checkpoint(
        binned.select(
            *transfers.columns,
            *(expr.cast("int").alias(feature) for feature, expr in bins.items()),
        )
    )

    max_bin_count = F.max("count").over(Window.partitionBy("contract", "trait"))
    # A token has fewer than 200 bins in total, regardless of transfer volume.
    profiles = (
        binned.unpivot("contract", list(bins), "trait", "bin")
        .groupBy("contract", "trait", "bin")
        .count()
        .withColumn("bits", log2(max_bin_count / col("count")))
        .groupBy("contract")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(concat(trait, bin), bits)))"
            ).alias("profile")
        )
    )
    feature_scores = {
        f"{feature}_bits": F.expr(f"profile[concat('{feature}', `{feature}`)]")
        for feature in bins
    }
    top_feature = greatest(
        *(
            F.expr(f"struct({feature}_bits AS bits, '{feature}' AS trait)")
            for feature in bins
        )
    )
    return (
        lookup(binned, profiles, ["contract"])
        .withColumns(feature_scores)
        .withColumn("score", F.expr(" + ".join(feature_scores)))
        .select(
            *transfers.columns,
            "score",
            when(col("score") > 0, top_feature["trait"]).alias("reason"),
            *feature_scores,
        )
    )
