"""Test that streaming results match batch results despite out-of-order data and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwatch import schemas
from ledgerwatch.plans import streams
from ledgerwatch.plans.catalog import load_sql_definition
from ledgerwatch.sources.dataset import read_table, stream_table
from ledgerwatch.streaming import feeds, findings, rolling, totals
from tests.support import (
    NOW,
    ago,
    run_sql,
    settings,
    transactions,
    make_tx,
)

STREAMS = {
    "stream_task_failures": ("task_runs", feeds.start_failure_feed),
    "stream_alert_digest": ("alert_log", totals.start_alert_digest),
    "stream_daily_trend": ("wallet_transactions", totals.start_daily_trend),
    "stream_wallet_metrics": ("wallet_transactions", totals.start_wallet_metrics),
    "stream_new_counterparties": (
        "wallet_transactions",
        findings.start_counterparty_checks,
    ),
    "stream_wallet_rules": (
        "wallet_transactions",
        rolling.start_rule_checks,
        lambda: NOW,
    ),
    "stream_burst_activity": (
        "wallet_transactions",
        rolling.start_burst_checks,
        lambda: NOW,
    ),
    "stream_large_transactions": (
        "wallet_transactions",
        findings.start_large_transaction_checks,
        ago(days=7),
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def remove_last_batch_commit(warehouse):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commits_dir = next(Path(warehouse.root).glob("streams/*/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_stream_with_restart(
    spark, warehouse, odd_dir, tmp_path, table_name, start_stream, *args
):
    """Stream a table in random order as two files, simulating a crash after the first.

    The second file's modification time is a month before the first's, as if restored from backup.
    """
    source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    for file_index in range(2):
        pq.write_table(
            source_table.take(shuffled_indices[file_index::2]),
            input_dir / f"{file_index}.parquet",
        )
        os.utime(
            input_dir / f"{file_index}.parquet",
            (0, time.time() - file_index * 30 * 86_400),
        )
        result_df = start_stream(
            warehouse, stream_table(spark, str(tmp_path), table_name), *args
        ).finish()
        remove_last_batch_commit(warehouse)
    return result_df


def test_transaction_feed_emits_one_source_record_per_key(
    spark, warehouse, odd_dir, tmp_path
):
    columns = "transaction_id, observed_wallet, timestamp_utc, amount, pulled_at"
    source_rows = set(run_sql(f"SELECT {columns} FROM structured_records", odd_dir))
    restarted_df = run_stream_with_restart(
        spark,
        warehouse,
        odd_dir,
        tmp_path,
        "structured_records",
        feeds.start_transaction_feed,
    )
    for feed_rows in (
        restarted_df.collect(),
        streams.stream_deduplicate_pulls(spark, odd_dir).collect(),
    ):
        assert set(feed_rows) <= source_rows
        assert sorted(row[:2] for row in feed_rows) == sorted(
            {row[:2] for row in source_rows}
        )


def test_breach_expires_when_clock_advances(spark, warehouse, tmp_path):
    rules = [("Transaction Count Rule - 1d", 1, 0.0)]
    warehouse.attach(
        alert_thresholds=spark.createDataFrame(rules, schemas.ALERT_THRESHOLDS)
    )
    for wallet, event_time in (("early", ago(days=2)), ("late", NOW)):
        batch_df = transactions(spark, [make_tx("t1", wallet, event_time)]).coalesce(1)
        batch_df.write.mode("append").parquet(f"{tmp_path}/wallet_transactions.parquet")
        stream_df = stream_table(spark, str(tmp_path), "wallet_transactions")
        stream = rolling.start_rule_checks(
            warehouse, stream_df, lambda: event_time.replace(minute=7)
        )
        assert [row.wallet for row in stream.finish().collect()] == [wallet]


def test_breaches_appear_and_expire_without_new_data(spark, warehouse, tmp_path):
    def wait_for_breaches(*wallets):
        deadline = time.monotonic() + 120
        while {row.wallet for row in breaches.read().collect()} != set(wallets):
            assert stream.query.isActive and time.monotonic() < deadline
            time.sleep(0.3)

    rules = [("Transaction Count Rule - 1d", 1, 0.0)]
    warehouse.attach(
        alert_thresholds=spark.createDataFrame(rules, schemas.ALERT_THRESHOLDS)
    )
    rows = [
        make_tx(1, "old", ago(days=1, minutes=-3)),
        make_tx(2, "new", ago(minutes=-5)),
    ]
    transactions(spark, rows).write.parquet(f"{tmp_path}/wallet_transactions.parquet")
    stream_df, now = stream_table(spark, str(tmp_path), "wallet_transactions"), NOW
    breaches = warehouse.table("current_breaches", rolling.BREACHES_SCHEMA)
    stream = rolling.start_rule_checks(
        warehouse, stream_df, lambda: now, every="1 second"
    )
    try:
        wait_for_breaches("old")
        now = ago(minutes=-10)
        wait_for_breaches("new")
    finally:
        stream.query.stop()
    assert (
        rolling.start_rule_checks(warehouse, stream_df, lambda: ago(days=-2))
        .finish()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "start", [totals.start_wallet_metrics, findings.start_counterparty_checks]
)
def test_single_wallet_batch_rewrites_only_one_file(spark, warehouse, tmp_path, start):
    def run_batch_and_get_files(rows):
        batch_df = transactions(spark, rows).coalesce(1)
        batch_df.write.mode("append").parquet(f"{tmp_path}/wallet_transactions.parquet")
        stream_df = stream_table(spark, str(tmp_path), "wallet_transactions")
        return set(start(warehouse, stream_df).finish().inputFiles())

    files_before = run_batch_and_get_files([make_tx(i, f"W{i}") for i in range(60)])
    files_after = run_batch_and_get_files(
        [make_tx("earlier", "W0", ago(days=1), recipient="C")]
    )
    assert len(files_before) > 10 and len(files_before - files_after) == 1


def test_scheduled_stream_triggers_immediately_and_stays_active(
    spark, warehouse, odd_dir
):
    stream_df = stream_table(spark, odd_dir, "wallet_transactions")
    stream = totals.start_daily_trend(warehouse, stream_df, every="10 minutes")
    try:
        deadline = time.monotonic() + 120
        while stream.query.isActive and not stream.query.lastProgress:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        assert stream.query.isActive and stream.read().count()
    finally:
        stream.query.stop()
