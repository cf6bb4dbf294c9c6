"""Weighted transfer graph, with addresses encoded as integer node ids."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, struct, xxhash64

from ledgerwatch.scaling.joins import split_by_bloom_filter
from ledgerwatch.scaling.ranks import with_global_row_number
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import materialize, materialize_with_count


class Network(NamedTuple):
    """``nodes`` has ``node`` and ``address``; ``edges`` has ``source``, ``target``, ``weight``."""

    nodes: DataFrame
    node_count: int
    edges: DataFrame


def build_network(transactions: DataFrame) -> Network:
    """Build a sender-to-recipient graph weighted by transfer count, excluding self-transfers.

    Integer ids take a fifth of the space of addresses, which makes every iteration cheaper. They
    are assigned in address order, so they are the same on any cluster.
    """
    transfers_by_pair = _deduplicate_transfers(transactions).groupBy("source", "target")
    edges = materialize(transfers_by_pair.agg(count("tx_id").alias("weight")))
    addresses = edges.select(
        explode(array("source", "target")).alias("address")
    ).distinct()
    nodes, node_count = materialize_with_count(
        with_global_row_number(addresses, ["address"], "node")
    )
    return Network(
        nodes, node_count, materialize(relabel_endpoints(edges, nodes, node_count))
    )


def _deduplicate_transfers(transactions: DataFrame) -> DataFrame:
    """Deduplicate transfers between distinct addresses, using hashes to limit full comparisons."""
    transfers = (
        transactions.filter(col("from_address") != col("to_address"))
        .select(
            col("from_address").alias("source"),
            col("to_address").alias("target"),
            "tx_id",
        )
        .withColumn("hash", xxhash64("source", "target", "tx_id"))
    )
    duplicate_hashes = (
        transfers.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    possible_duplicates, unique_transfers = split_by_bloom_filter(
        transfers, *materialize_with_count(duplicate_hashes)
    )
    return unique_transfers.drop("hash").unionByName(
        possible_duplicates.drop("hash").distinct()
    )


def relabel_endpoints(
    edges: DataFrame, mapping: DataFrame, mapping_count: int
) -> DataFrame:
    """Relabel both endpoints of each edge using ``mapping``, whose columns are (old id, new id)."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        edges = join_lookup(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            [other_endpoint],
            "inner",
            mapping_count,
        )
    return edges.drop("source", "target").withColumnsRenamed(
        {"new_source": "source", "new_target": "target"}
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoint_pairs = [
        struct(col(source).alias("source"), col(target).alias("target"))
        for source, target in (("source", "target"), ("target", "source"))
    ]
    return edges.select(
        inline(array(*endpoint_pairs)), *edges.drop("source", "target").columns
    )
