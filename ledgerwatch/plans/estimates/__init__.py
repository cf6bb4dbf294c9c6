"""Approximate alternatives to expensive exact aggregations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from ledgerwatch.operators import large_amounts, sketches
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse


def approx_large_transaction_limits(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each wallet's large-transaction threshold from an approximate median."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return large_amounts.approximate_limits(transactions, as_of)


def approx_wallet_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens, senders and recipients per wallet."""
    return sketches.estimate_wallet_distinct_counts(
        read_table(spark, data_dir, "wallet_transactions")
    )


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter addresses that receive at least 0.1% of all transactions."""
    return sketches.find_heavy_hitter_recipients(
        read_table(spark, data_dir, "wallet_transactions")
    )
