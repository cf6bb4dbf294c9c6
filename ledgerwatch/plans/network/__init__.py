"""Graph queries over the network of transfers between addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.graph import clusters, communities, rank, tracing
from ledgerwatch.operators import alerts, similarity
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into the connected components of the transfer graph."""
    return clusters.cluster_addresses(
        read_table(spark, data_dir, "wallet_transactions")
    )


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank centrality of each address."""
    return rank.compute_pagerank(read_table(spark, data_dir, "wallet_transactions"))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that transact mostly with each other."""
    return communities.address_communities(
        read_table(spark, data_dir, "wallet_transactions")
    )


def trace_alerted_funds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Trace the last week's possible fund flows from wallets with an active volume alert."""
    seeds = alerts.get_wallets_with_volume_alert(
        read_table(spark, data_dir, "alert_log"), as_of
    )
    return tracing.trace_funds(
        read_table(spark, data_dir, "wallet_transactions"), seeds, as_of
    )


def similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of wallets that share at least half of their counterparties."""
    return similarity.find_similar_wallets(
        read_table(spark, data_dir, "wallet_transactions")
    )
