"""Unsupervised outlier detection on daily wallet activity."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from ledgerwatch.functions.times import to_utc_date
from ledgerwatch.models.features import is_at_night
from ledgerwatch.operators.counterparties import counterparty
from ledgerwatch.storage.scratch import materialize

FEATURE_GROUPS = ("count", "volume", "timing", "counterparties")

# Days more than this many standard deviations from the baseline are flagged.
OUTLIER_THRESHOLD = 5

# Weight, in days, of the prior that smooths each wallet's baseline toward the global mean.
PRIOR_DAYS = 0.5

# Below-baseline activity is rarely a concern, so negative residuals are scaled by this factor.
QUIET_WEIGHT = 0.25

# Small counts are highly correlated. Shrinking correlations by this factor keeps a day with two
# transfers to the same counterparty from getting an extreme score.
CORRELATION_WEIGHT = 0.6

# Added to each variance, so that the covariance matrix is invertible even if a feature is constant.
MIN_VARIANCE = 1e-3


def aggregate_wallet_days(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by wallet and date. Unknown counterparties count as one."""
    return transactions.groupBy(
        "observed_wallet", to_utc_date("timestamp_utc").alias("tx_date")
    ).agg(
        count("*").alias("tx_count"),
        zeroifnull(F.sum(F.abs(col("amount").cast("double")))).alias("volume"),
        count_if(is_at_night()).alias("night_count"),
        count_distinct(coalesce(counterparty(), lit(""))).alias("counterparties"),
    )


def score_wallet_days(transactions: DataFrame, iterations: int = 2) -> DataFrame:
    """Return ``aggregate_wallet_days`` with an outlier score, flag and top contributing feature.

    Each day's residuals are computed against the wallet's other days. Their covariance is estimated
    across all wallets, and ``outlier_score`` is the Mahalanobis distance. A day with high count,
    volume and night activity can therefore be flagged even if no single feature is extreme. Each
    further iteration refits without the current outliers, which would distort the covariance.
    """
    wallet_days = materialize(aggregate_wallet_days(transactions))
    residuals = materialize(_compute_residuals(wallet_days))
    scored = residuals.withColumn("is_outlier", lit(False))
    for _ in range(iterations):
        scored = _add_outlier_scores(
            residuals, _compute_precision_matrix(scored.filter(~col("is_outlier")))
        )
    return scored.select(
        *wallet_days.columns, "outlier_score", "is_outlier", "main_factor"
    )


def _difference(feature_name: str) -> Column:
    return col(f"{feature_name}_difference")


def _compute_residuals(wallet_days: DataFrame) -> DataFrame:
    features = [
        log("tx_count"),
        log1p("volume"),
        col("night_count") / (col("tx_count") + 1),
        log1p("counterparties"),
    ]
    global_means = wallet_days.agg(
        *(zeroifnull(avg(feature)) for feature in features)
    ).first()
    wallet_window = Window.partitionBy("observed_wallet")
    baseline_days = count("*").over(wallet_window) - 1 + PRIOR_DAYS
    columns = {}
    for name, feature, global_mean in zip(FEATURE_GROUPS, features, global_means):
        baseline = (
            F.sum(feature).over(wallet_window) - feature + PRIOR_DAYS * global_mean
        ) / baseline_days
        residual = feature - baseline
        columns[f"{name}_difference"] = greatest(residual, residual * QUIET_WEIGHT)
    return wallet_days.withColumns(columns)


def _compute_precision_matrix(residuals: DataFrame) -> np.ndarray:
    """Return the inverse of the residuals' regularized covariance matrix, assuming zero mean."""
    products = [
        avg(_difference(a) * _difference(b))
        for a in FEATURE_GROUPS
        for b in FEATURE_GROUPS
    ]
    moments = residuals.agg(*map(zeroifnull, products)).first()
    covariance = np.reshape(moments, (len(FEATURE_GROUPS), len(FEATURE_GROUPS)))
    variances = np.diag(covariance.diagonal() * (1 - CORRELATION_WEIGHT) + MIN_VARIANCE)
    return np.linalg.inv(covariance * CORRELATION_WEIGHT + variances)


def _add_outlier_scores(residuals: DataFrame, precision: np.ndarray) -> DataFrame:
    contributions = {}
    for feature_name, weights in zip(FEATURE_GROUPS, precision.tolist()):
        weighted_sum = sum(
            _difference(other) * weight
            for other, weight in zip(FEATURE_GROUPS, weights)
        )
        contributions[feature_name] = _difference(feature_name) * weighted_sum
    named_contributions = [
        struct(contributions[name].alias("part"), lit(name).alias("name"))
        for name in FEATURE_GROUPS
    ]
    score = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    return residuals.withColumns(
        {
            "outlier_score": score,
            "is_outlier": score > OUTLIER_THRESHOLD,
            "main_factor": greatest(*named_contributions)["name"],
        }
    )
