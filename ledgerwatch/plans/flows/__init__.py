"""Fund flow queries by wallet, counterparty and token."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import counterparties, flows
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table


def wallet_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inflow, outflow and running net position per wallet and token."""
    return flows.compute_net_flows(read_table(spark, data_dir, "wallet_transactions"))


def top_counterparties(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each wallet's top five counterparties over the last 30 days."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return counterparties.top_counterparties(transactions, as_of)


def watched_wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfers between watched wallets, each counted once."""
    return flows.find_transfers_between_watched_wallets(
        read_table(spark, data_dir, "wallet_transactions"),
        read_table(spark, data_dir, "watched_wallets"),
    )


def token_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transfer count and volume per token, with a trailing 7-day total."""
    return flows.compute_token_volume(
        read_table(spark, data_dir, "wallet_transactions")
    )


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming transfers that a wallet forwards almost in full within an hour."""
    return flows.detect_pass_throughs(
        read_table(spark, data_dir, "wallet_transactions")
    )
