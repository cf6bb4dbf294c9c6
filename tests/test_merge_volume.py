"""Shuffle volume tests for upserts into an existing table."""

import pytest
from pyspark.sql.functions import col, sha2

from ledgerwatch.functions.times import at
from ledgerwatch.scaling import joins
from ledgerwatch.storage.table import Table
from ledgerwatch.storage.upsert import upsert
from tests.support import NOW, ago, shuffled


def test_upsert_avoids_shuffling_unchanged_rows_in_large_file(
    spark, tmp_path, either_size, monkeypatch
):
    def make_df(start, end, timestamp):
        key = sha2(col("id").cast("string"), 256).alias("key")
        return spark.range(start, end).select(key, at(timestamp).alias("happened"))

    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 50)
    batch_df = make_df(-50, 100, ago(days=1))
    table = Table(spark, tmp_path, batch_df.schema, "happened", indexed_keys=["key"])
    with shuffled(spark) as overwrite_metrics:
        table.replace(make_df(0, 30_000, NOW))
    with shuffled(spark) as upsert_metrics:
        upsert(table, batch_df, ["key"])
    assert upsert_metrics["bytes"] < overwrite_metrics["bytes"] / 3
    assert table.read().count() == 30_050 and table.read(["2025-03-30"]).count() == 150
    assert make_df(100, 30_000, NOW).union(batch_df).exceptAll(table.read()).isEmpty()
