"""Tests for the anomaly report's shuffle and output volume."""

import hashlib
import random
from pathlib import Path

import pytest

from ledgerwatch import schemas
from ledgerwatch.jobs.monitoring import report_anomalies
from ledgerwatch.operators.anomalies import detect_anomalies
from ledgerwatch.storage.exports import read_export
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    settings,
    shuffled,
    transactions,
    make_tx,
)


@pytest.fixture
def rows(spark):
    # Synthetic transaction IDs: a mix of hex digests and malformed variants.
    def make_row(index):
        digest = hashlib.sha256(str(index).encode()).hexdigest()
        tx_id = rng.choice(
            [digest, digest.upper(), digest[1:], f"{digest}\n", f"é{index}"]
        )
        wallet = f"W{index % 5}" if index < 340 else f"quiet{index % 20}"
        amount = "9000" if index % 67 == 0 else rng.choice([None, "1", "2"])
        time = ago(days=rng.randrange(9))
        recipient = rng.choice([None, f"R{index}", "B"])
        return make_tx(tx_id, wallet, time, amount, recipient=recipient)

    rng = random.Random(1)
    return transactions(spark, map(make_row, range(400)))


def test_anomaly_checks_share_one_shuffle(spark, warehouse, rows):
    with shuffled(spark) as shuffle_metrics:
        report_anomalies(warehouse.attach(transactions=rows), NOW)
    assert 400 <= shuffle_metrics["rows"] < 500


def test_large_report_is_gzipped_and_contains_all_anomalies(
    spark, warehouse, rows, either_size
):
    with settings(spark, {"spark.ledgerwatch.maxPlainExportRecords": "399"}):
        path = report_anomalies(warehouse.attach(transactions=rows), NOW)
    assert {file.suffix for file in Path(path).glob("part-*")} == {".gz"}
    expected = detect_anomalies(rows, NOW).collect()
    assert_same_rows(read_export(spark, path, schemas.ANOMALIES), expected)
