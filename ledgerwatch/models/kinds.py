"""Classify wallets by kind based on their transactions."""

import logging
from functools import partial, reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_distinct,
    get,
    lit,
    log1p,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from ledgerwatch.models.features import (
    repartition_deterministically,
    is_at_night,
    is_incoming,
    log_amount,
    fill_and_round,
    share,
)
from ledgerwatch.operators.counterparties import counterparty
from ledgerwatch.operators.metrics import MAIN_TOKEN
from ledgerwatch.scaling.actions import run_together
from ledgerwatch.storage.scratch import cached, materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def _build_features() -> dict[str, Column]:
    return {
        "log_tx": log1p(count("*")),
        "typical_amount": avg(log_amount()),
        "amount_spread": stddev_pop(log_amount()),
        "largest_amount": F.max(log_amount()),
        "incoming_share": share(is_incoming()),
        "no_amount_share": share(col("amount").isNull()),
        "main_token_share": share(col("token") == MAIN_TOKEN),
        "night_share": share(is_at_night()),
        "counterparties_per_tx": count_distinct(counterparty()) / count("*"),
    }


def get_known_kinds(watchlist: DataFrame) -> DataFrame:
    """Return each watchlist wallet with its kind, or null if its entries conflict."""
    min_kind = F.min("wallet_kind")
    max_kind = F.max("wallet_kind")
    return watchlist.groupBy("wallet").agg(
        when(min_kind == max_kind, min_kind).alias("known_kind")
    )


def accuracy() -> Column:
    """Return an aggregate for the accuracy of ``classify_wallets`` output on labelled wallets."""
    return avg((col("predicted_kind") == col("known_kind")).cast("double"))


def classify_wallets(
    transactions: DataFrame, watchlist: DataFrame, fold_count: int = 3, seed: int = 7
) -> DataFrame:
    """Return the known and predicted kind of each watchlist wallet that has transactions.

    Predictions are out-of-fold: each fold is predicted by a random forest trained on the others.
    This prevents label leakage, so a mismatch suggests a mislabelled watchlist entry, and the
    logged accuracy is measured on held-out wallets.
    """
    features = [
        fill_and_round(value).alias(name) for name, value in _build_features().items()
    ]
    # Hash the wallet's transactions, so that even fold assignment is independent of its address.
    fold_hash = bit_xor(xxhash64("tx_id", "timestamp_utc")).alias("ticket")
    wallets = materialize(
        transactions.groupBy(col("observed_wallet").alias("wallet"))
        .agg(fold_hash, *features)
        .join(get_known_kinds(watchlist), "wallet")
        .withColumn("fold", pmod("ticket", lit(fold_count)))
    )
    fold_predictions = run_together(
        wallets.sparkSession,
        *(partial(_predict_fold, wallets, fold, seed) for fold in range(fold_count)),
    )
    predictions, cv_accuracy = materialize_with_metrics(
        reduce(DataFrame.unionByName, fold_predictions), accuracy()
    )
    logger.info("Accuracy on held-out wallets: %s", cv_accuracy)
    return predictions


def _predict_fold(wallets: DataFrame, fold: int, seed: int) -> DataFrame:
    held_out = wallets.filter(col("fold") == fold)
    labelled = wallets.filter((col("fold") != fold) & col("known_kind").isNotNull())
    feature_names = list(_build_features())
    training = repartition_deterministically(
        labelled.withColumnRenamed("known_kind", "kind"), ["ticket", *feature_names]
    )
    with cached(training):
        # "keep" adds an unused class. Spark 4.1 can't send a forest with exactly two classes to
        # the executors once its session has used an Observation.
        indexer = StringIndexer(
            inputCol="kind",
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ).fit(training)
        class_labels = lit(indexer.labels).cast("array<string>")
        if len(indexer.labels) < 2:
            return held_out.select(
                "wallet", "known_kind", get(class_labels, 0).alias("predicted_kind")
            )
        stages = [
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            RandomForestClassifier(
                numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=seed
            ),
        ]
        model = Pipeline(stages=stages).fit(indexer.transform(training))
    predicted_kind = class_labels[col("prediction").cast("int")]
    return model.transform(held_out).select(
        "wallet", "known_kind", predicted_kind.alias("predicted_kind")
    )
