"""Append-only feeds that emit each record once, regardless of repeated or late duplicates.

Duplicates can arrive arbitrarily late, so no watermark could bound Spark's state. Instead, each
micro-batch is deduplicated by key and checked against the feed table itself.
"""

from pyspark.sql import DataFrame

from ledgerwatch.operators.merge import RECORD_KEY
from ledgerwatch.operators.task_history import TASK_KEY, get_failed_runs
from ledgerwatch.storage.upsert import insert_new
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming.runner import Stream, start_batches


def start_transaction_feed(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> Stream:
    """Append each wallet transaction to ``transaction_feed`` when it is first pulled."""
    transactions_df = records.select(
        *RECORD_KEY, "timestamp_utc", "amount", "pulled_at"
    )
    return _start_feed(
        warehouse, "transaction_feed", transactions_df, list(RECORD_KEY), every
    )


def start_failure_feed(
    warehouse: Warehouse, runs: DataFrame, every: str | None = None
) -> Stream:
    """Append each failed task run to ``failure_feed``."""
    columns = [*TASK_KEY, "scheduled_time", "query_id", "error_code", "error_message"]
    return _start_feed(
        warehouse, "failure_feed", get_failed_runs(runs).select(columns), columns, every
    )


def _start_feed(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    keys: list[str],
    every: str | None,
) -> Stream:
    feed_table = warehouse.table(name, stream_df.schema, indexed_keys=keys)

    def process_batch(batch_df: DataFrame, run: str) -> None:
        insert_new(feed_table, batch_df.dropDuplicates(keys), keys)

    return Stream(
        start_batches(stream_df, warehouse, name, process_batch, every), feed_table.read
    )
