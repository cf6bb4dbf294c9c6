"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.functions.times import format_file_timestamp
from ledgerwatch.operators.rules import Rules, load_rules
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.plans.catalog import get_all_queries
from ledgerwatch.scaling.skew import MAX_GROUP_ROWS_SETTING
from ledgerwatch.sources.dataset import TABLE_SCHEMAS

NOW = DEFAULT_AS_OF
NOW_MILLIS = 1_743_444_000_000

# Sentinel for a field that is omitted from a record, as opposed to null.
ABSENT = object()


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_tx(
    tx_id, wallet="A", time=NOW, amount="1", sender="A", recipient="B", token="USDT"
) -> tuple:
    """Build a row for the transactions table."""
    decimal_amount = None if amount is None else Decimal(amount)
    return (str(tx_id), time, sender, recipient, token, decimal_amount, wallet)


def transactions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.TRANSACTIONS)


def make_rules(spark: SparkSession, *rows: tuple) -> Rules:
    return load_rules(spark.createDataFrame(rows, schemas.ALERT_THRESHOLDS).coalesce(1))


def structured(
    tx_id, amount="1", pulled_at=NOW, position=0, time=NOW, wallet="A", token="USDT"
):
    """Build a row for the structured records table."""
    return (tx_id, time, "A", "B", token, amount, wallet, pulled_at, position)


def record(**fields) -> dict:
    """Build a synthetic raw record, overriding valid defaults and omitting ``ABSENT`` fields."""
    defaults = {
        "hash": "t1",
        "timestamp": NOW_MILLIS,
        "ownerAddress": "A",
        "toAddress": "B",
        "amount": "1500000",
        "tokenInfo": {"tokenAbbr": "coin", "tokenDecimal": 6},
    }
    return {
        name: value
        for name, value in (defaults | fields).items()
        if value is not ABSENT
    }


def make_pull(*records, wallet="A", time=NOW) -> tuple[str, str]:
    """Return the name and JSON content of a pull file."""
    return f"{wallet}_{format_file_timestamp(time)}.json", json.dumps(records, indent=2)


def write_landing_files(folder: Path, *pulls: tuple[str, str]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, body in pulls:
        (folder / name).write_text(body)
    return folder


def read_json_lines(folder: str) -> list[dict]:
    """Read the rows of a JSON Lines export in file name order."""
    files = sorted(Path(folder).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcasts and lowering the skew threshold."""
    overrides = {
        MAX_GROUP_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, overrides), patch(
        "ledgerwatch.scaling.joins.MAX_BROADCAST_ROWS", 0
    ):
        yield


@contextmanager
def results_ahead(
    request, spark: SparkSession, folder: str
) -> Iterator[dict[str, Future]]:
    """Run the queries for a class's selected tests concurrently to keep all cores busy."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]
    queries = get_all_queries()
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            n: pool.submit(lambda n: queries[n](spark, folder).collect(), n)
            for n in query_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's shuffle write metrics (``rows`` and ``bytes``), populated on exit."""
    sc = spark.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    metrics = Counter()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, range(first_job_id, scheduler.numTotalJobs())
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_sql(sql: str, folder: str) -> list[tuple]:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Only doubles get a tolerance, for summation error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    formatted = [
        f"{value:.18f}" if isinstance(value, Decimal) else repr(value)
        for value in non_floats
    ]
    return formatted, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
