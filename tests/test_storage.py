from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, raise_error, when

from ledgerwatch.scaling.skew import KeySkew
from ledgerwatch.storage import table as tables
from ledgerwatch.storage.exports import export_json
from ledgerwatch.storage.scratch import (
    IterationState,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_folder,
)
from ledgerwatch.storage.table import Table
from ledgerwatch.storage.upsert import find_existing_rows, upsert
from tests.support import NOW, assert_same_rows, read_json_lines, settings

SCHEMA = "key string, happened date, value int"
MARCH_1, MARCH_30, MARCH_31 = (date(2025, 3, day) for day in (1, 30, 31))
ROWS = [("a", MARCH_1, 1), ("b", MARCH_30, 2), (None, MARCH_31, None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame):
    seeded_table = Table(spark, tmp_path / "table", SCHEMA, day_column="happened")
    seeded_table.replace(frame(*ROWS))
    return seeded_table


def get_table_files(table):
    return set(table.read().inputFiles())


def test_create_initializes_empty_table_with_schema(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    assert table.version() == 0
    table.create()
    assert table.version() == 1 and table.is_empty()
    assert (
        table.read().columns == table.stored_columns() == ["key", "happened", "value"]
    )


def test_date_range_reads_prune_partitions(table):
    assert len(table.read_recent(NOW, 1).inputFiles()) == 2
    assert len(table.read_between(MARCH_31).inputFiles()) == 1


def test_failed_replace_leaves_table_unchanged(table, frame):
    failing_df = frame(*ROWS).withColumn(
        "value", when(col("key") == "b", raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), ROWS)


def test_reader_keeps_snapshot_after_replace(table, frame):
    snapshot_df = table.read()
    table.replace(frame(("z", MARCH_1, 9)))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(), [("z", MARCH_1, 9)])


def test_append_is_idempotent_per_run_id(table, frame):
    for run_id in ("first", "second", "first"):
        table.append(frame((run_id, MARCH_1, 0)), run_id)
    assert_same_rows(
        table.read(), [*ROWS, ("first", MARCH_1, 0), ("second", MARCH_1, 0)]
    )
    assert_same_rows(table.read_run("first"), [("first", MARCH_1, 0)])


def test_upsert_moves_row_without_rewriting_other_partitions(table, frame):
    files_before = get_table_files(table)
    upsert(table, frame((None, MARCH_30, 7), ROWS[0]), ["key"])
    assert_same_rows(table.read(), [*ROWS[:2], (None, MARCH_30, 7)])
    assert [
        "day=2025-03-31" in file for file in files_before - get_table_files(table)
    ] == [True]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2025-03-31"
    ]


def test_upsert_fails_on_concurrent_write_conflict(table, frame):
    def stage_with_concurrent_append(rows, files, original_stage=table.stage):
        Table(table.spark, table.path, SCHEMA, "happened").append(
            frame(("other", MARCH_1, 5))
        )
        return original_stage(rows, files=files)

    with patch.object(table, "stage", stage_with_concurrent_append), pytest.raises(
        FileExistsError
    ):
        upsert(table, frame(("a", MARCH_1, 9)), ["key"])
    assert_same_rows(table.read(), [*ROWS, ("other", MARCH_1, 5)])


def test_upsert_is_noop_for_unchanged_rows_and_empty_batches(table, frame):
    paths_before = sorted(Path(table.path).rglob("*"))
    upsert(table, frame(*ROWS), ["key"])
    upsert(table, frame(), ["key"])
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_upsert_compacts_partition_exceeding_part_limit(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS_PER_PARTITION", 2)
    new_rows = [("c", MARCH_1, 3), ("d", MARCH_1, 4)]
    for row, file_count in zip(new_rows, (2, 1)):
        upsert(table, frame(row), ["key"])
        assert len(table.read(["2025-03-01"]).inputFiles()) == file_count
    assert_same_rows(table.read(), ROWS + new_rows)


def test_small_upsert_reads_and_rewrites_only_file_with_matching_key(
    spark, tmp_path, frame
):
    table = Table(spark, tmp_path, SCHEMA, "happened", indexed_keys=["key"])
    rows = [(f"k{i}", (MARCH_1, MARCH_30)[i % 2], i) for i in range(12)]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(frame(*rows))
    files_before = get_table_files(table)
    updated_row = ("k0", MARCH_1, 99)
    assert (
        len(find_existing_rows(table, frame(updated_row), ["key"], 1).inputFiles()) == 1
    )
    upsert(table, frame(updated_row), ["key"])
    assert (
        len(files_before),
        len(files_before & get_table_files(table)),
        len(table.unused_folders()),
    ) == (6, 5, 1)
    assert_same_rows(table.read(), [updated_row, *rows[1:]])


def test_append_compacts_small_files_and_preserves_run_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS_PER_PARTITION", 3)
    table = Table(spark, tmp_path, "id bigint")
    table.append(spark.range(-50_000, 0, numPartitions=1))
    large_files = get_table_files(table)
    for i in [*range(8), 0]:
        table.append(spark.range(i, i + 1, numPartitions=1), f"run:{i}")
    assert large_files < get_table_files(table) and len(get_table_files(table)) <= 3
    assert table.read().count() == 50_008 and table.read_run("run:1").collect() == [
        (1,)
    ]


def test_export_preserves_row_order_and_never_overwrites(spark, tmp_path):
    sorted_df = spark.range(100).orderBy(desc("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        path = export_json(sorted_df, f"{tmp_path}/out", "run")
    assert export_json(spark.range(3), f"{tmp_path}/out", "run") == path
    assert [line["id"] for line in read_json_lines(path)] == list(reversed(range(100)))


def test_empty_export_leaves_no_files(frame, tmp_path):
    assert export_json(frame(), f"{tmp_path}/out", "run") is None
    assert not list(tmp_path.iterdir())


def test_materialized_files_stay_in_checkpoint_folder_until_scope_exits(spark):
    with scratch_scope():
        df, total = materialize_with_metrics(spark.range(5), F.sum("id"))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert total == 10 and file.is_relative_to(
            get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState()
    (first_df,) = state.advance(spark.range(3))
    file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    second_df, total = state.advance(
        first_df.withColumn("id", col("id") + 1), F.sum("id")
    )
    assert not file.exists() and total == 6 and second_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder_regardless_of_data_size(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        KeySkew.measure(Mock(sparkSession=mock_spark), "wallet", row_count=1)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
