import pytest

from ledgerwatch import schemas
from ledgerwatch.functions.times import utc_now
from ledgerwatch.jobs import monitoring
from ledgerwatch.plans.catalog import load_sql_definition
from ledgerwatch.sources.dataset import read_table
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    transactions,
)

ANY_TRANSACTION_RULE = ("Transaction Count Rule - any", 1, 0.0)


@pytest.fixture
def watchlist(spark):
    return spark.createDataFrame([("A",), ("A",), (None,)], "wallet string")


def test_failures_in_lookback_window_are_logged_once_per_run(spark, warehouse):
    failure = (
        "task",
        "schema",
        "FAILED",
        ago(hours=1),
        None,
        None,
        None,
        "007",
        "two\nlines",
    )
    task_runs_df = spark.createDataFrame([failure], schemas.TASK_RUNS)
    for run_time in (NOW, NOW, ago(hours=-1), ago(hours=-2)):
        monitoring.log_failures(warehouse, task_runs_df, run_time)
    logged_df = warehouse.failure_log.read().select("log_timestamp")
    assert_same_rows(logged_df, [(NOW,), (ago(hours=-1),)])
