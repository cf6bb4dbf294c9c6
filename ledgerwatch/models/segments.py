"""Cluster wallets into behavioural segments."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    zeroifnull,
)

from ledgerwatch.models.features import is_incoming, share
from ledgerwatch.storage.scratch import materialize_with_count


def compute_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Compute five features per wallet, covering activity, amounts, direction and recipients."""
    mean_abs_amount = zeroifnull(avg(F.abs(col("amount").cast("double"))))
    return transactions.groupBy("observed_wallet").agg(
        log1p(count("*")).alias("log_tx"),
        log1p(mean_abs_amount).alias("log_amount"),
        share(is_incoming()).alias("incoming_share"),
        share(col("amount").isNull()).alias("no_amount_share"),
        log1p(count_distinct("to_address")).alias("log_recipients"),
    )


def segment_wallets(
    transactions: DataFrame, segment_count: int = 6, seed: int = 7
) -> DataFrame:
    """Return ``compute_behaviour_features`` with a segment from k-means on standardized features."""
    wallets, wallet_count = materialize_with_count(
        compute_behaviour_features(transactions)
    )
    if not wallet_count:
        return wallets.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(
            inputCols=wallets.drop("observed_wallet").columns, outputCol="figures"
        ),
        StandardScaler(inputCol="figures", outputCol="features", withMean=True),
        # The default solver fails if there are fewer distinct feature vectors than segments.
        KMeans(
            k=segment_count,
            predictionCol="segment",
            solver="row",
            maxIter=100,
            tol=0.02,
            seed=seed,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(wallets)
        .transform(wallets)
        .drop("figures", "features")
    )
