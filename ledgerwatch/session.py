"""Spark session setup for the CLI. The library works with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run unattended, so don't open a UI port; use the event log to inspect them.
    "spark.ui.enabled": "false",
    # Jobs repeat the same few hundred plans, so cache the generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Streams retain keys indefinitely, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "ledgerwatch") -> SparkSession:
    """Get or create a session; master, memory and parallelism come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()
