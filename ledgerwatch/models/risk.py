"""Score the risk of new transactions with a model trained on historical labels."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    hour,
    lit,
    log1p,
    stddev_pop,
    when,
    xxhash64,
)

from ledgerwatch.functions.times import at
from ledgerwatch.models.features import (
    repartition_deterministically,
    is_incoming,
    log_amount,
    fill_and_round,
)
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

# Weight, in labels, of the prior that smooths each token's risk rate toward the base rate.
PRIOR_LABELS = 20


def score_transactions(
    transactions: DataFrame, labels: DataFrame, cutoff: datetime, seed: int = 7
) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and predict a 0-1 ``risk_score`` from then on.

    A transaction is risky if any of its labels marks it as risky. Logs the ROC AUC on the labelled
    rows at or after the cutoff.
    """
    in_scoring_period = col("timestamp_utc") >= at(cutoff)
    label = col("is_risky").cast("double")
    tx_labels = labels.groupBy("tx_id").agg(bool_or("is_risky").alias("is_risky"))
    eligible = _left_join_lookup(transactions, tx_labels, "tx_id").filter(
        in_scoring_period | label.isNotNull()
    )
    enriched, base_rate = materialize_with_metrics(
        _with_context_features(eligible, transactions),
        avg(when(~in_scoring_period, label)),
    )
    output_cols = ["tx_id", "observed_wallet", "is_risky"]
    if base_rate is None:
        return enriched.select(*output_cols, lit(0.5).alias("risk_score"))

    token_risk = (F.sum(label) + PRIOR_LABELS * base_rate) / (count("*") + PRIOR_LABELS)
    token_stats = (
        enriched.filter(~in_scoring_period)
        .groupBy("token_hash")
        .agg(token_risk.alias("token_risk"))
    )
    features = _build_features(base_rate)
    enriched = _left_join_lookup(enriched, token_stats, "token_hash").withColumns(
        features
    )
    # Regression on 0/1 labels predicts their mean, which is the probability of risk.
    forest = RandomForestRegressor(
        predictionCol="risk_score",
        numTrees=30,
        maxDepth=7,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = enriched.filter(~in_scoring_period).withColumn("label", label)
    with cached(
        repartition_deterministically(examples, ["tx_id", "observed_wallet"])
    ) as training:
        model = Pipeline(stages=[assembler, forest]).fit(training)
    scores = materialize(
        model.transform(enriched.filter(in_scoring_period)).select(
            *output_cols, "risk_score"
        )
    )
    logger.info("Area under the ROC curve on later labels: %s", compute_roc_auc(scores))
    return scores


def compute_roc_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the labelled scores, or ``None`` unless both classes are present."""
    labelled = scores.select(
        "risk_score", col("is_risky").cast("double").alias("label")
    ).dropna()
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk_score").evaluate(
        labelled
    )


def _left_join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    materialized, lookup_count = materialize_with_count(lookup)
    return join_lookup(
        df, materialized, join_key, ["tx_id", "observed_wallet"], "left", lookup_count
    )


def _with_context_features(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add per-wallet statistics, the observer count of shared transactions, and a token hash."""
    wallet_stats = transactions.groupBy("observed_wallet").agg(
        count("*").alias("wallet_rows"),
        avg(log_amount()).alias("wallet_amount"),
        stddev_pop(log_amount()).alias("wallet_spread"),
    )
    observer_counts = transactions.groupBy("tx_id").agg(count("*").alias("observers"))
    df = _left_join_lookup(df, observer_counts.filter(col("observers") > 1), "tx_id")
    return _left_join_lookup(df, wallet_stats, "observed_wallet").withColumn(
        "token_hash", xxhash64("token")
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    amount_deviation = log_amount() - col("wallet_amount")
    features = {
        "size": coalesce(log_amount(), lit(-1)),
        "surprise": amount_deviation,
        "relative_surprise": amount_deviation / (col("wallet_spread") + 0.5),
        "wallet_size": col("wallet_amount"),
        "wallet_regularity": col("wallet_spread"),
        "wallet_activity": log1p("wallet_rows"),
        "hour": hour("timestamp_utc"),
        "incoming": is_incoming().cast("int"),
        "both_sides_observed": col("observers").isNotNull().cast("int"),
        "token_risk": coalesce("token_risk", lit(base_rate)),
    }
    return {name: fill_and_round(value) for name, value in features.items()}
