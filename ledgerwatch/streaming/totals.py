"""Running totals held in Spark's state store. Each micro-batch upserts the totals it changed.

No watermark is set: a row counts toward its event-time day or hour, however late it arrives.
"""

from pyspark.sql import DataFrame

from ledgerwatch.operators import alerts, dashboard, metrics
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import materialize_with_count
from ledgerwatch.storage.upsert import upsert
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming.runner import Stream, start_batches


def start_daily_trend(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> Stream:
    """Start a stream that maintains transaction counts per date in ``daily_trend``."""
    counts = dashboard.count_daily_transactions(transactions)
    trend = warehouse.table("daily_trend", counts.schema)

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        upsert(trend, batch_df, ["tx_date"])

    return Stream(
        start_batches(counts, warehouse, "daily_trend", upsert_batch, every), trend.read
    )


def start_alert_digest(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> Stream:
    """Start a stream that aggregates alerts into one ``alert_digest`` row per wallet and hour."""
    hourly_alerts = alerts.build_hourly_digest(log)
    digest = warehouse.table(
        "alert_digest", hourly_alerts.schema, day_column="hour_start"
    )

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        upsert(digest, batch_df, ["wallet", "hour_start"])

    return Stream(
        start_batches(hourly_alerts, warehouse, "alert_digest", upsert_batch, every),
        digest.read,
    )


def start_wallet_metrics(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> Stream:
    """Start a stream that maintains ``wallet_metrics`` from all transactions.

    Anyone can send a wallet any number of tokens, so the state has one row per wallet and token
    rather than an unbounded set of tokens per wallet.
    """
    totals = metrics.token_totals(transactions)
    totals_table = warehouse.table(
        "wallet_token_totals", totals.schema, hash_column="observed_wallet"
    )

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        updates, row_count = materialize_with_count(batch_df)
        upsert(
            totals_table, updates, ["observed_wallet", "token"], batch_rows=row_count
        )
        wallets = updates.select("observed_wallet").distinct()
        partition_totals = totals_table.read(totals_table.partitions_of(updates))
        wallet_totals = join_lookup(
            partition_totals,
            wallets,
            "observed_wallet",
            ["token"],
            "left_semi",
            row_count,
        )
        upsert(
            warehouse.wallet_metrics,
            metrics.roll_up_tokens(wallet_totals),
            ["observed_wallet"],
        )

    query = start_batches(totals, warehouse, "wallet_metrics", upsert_batch, every)
    return Stream(query, warehouse.wallet_metrics.read)
