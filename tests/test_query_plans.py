"""Tests for the query plan properties needed to scale to large tables."""

import re

import pytest
from ledgerwatch.jobs.monitoring import report_anomalies
from ledgerwatch.operators import normalize
from ledgerwatch.operators.flows import find_transfers_between_watched_wallets
from ledgerwatch.plans.catalog import get_all_queries
from ledgerwatch.sources.dataset import read_pulls, read_table
from tests.support import NOW, get_plan_text, settings

# Methods above this bytecode size are interpreted by the JVM instead of JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, odd_dir):
    def explain(name):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with settings(spark, conf):
            return get_plan_text(get_all_queries()[name](spark, odd_dir))

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "volume_rule_breaches",
        "rule_backtest",
        "burst_activity",
        "top_wallets_by_volume",
    ],
)
def test_single_scan_pushes_down_time_filters_and_prunes_wide_columns(plan_of, name):
    lines = plan_of(name).splitlines()
    (scan,) = [line for line in lines if "wallet_transactions.parquet" in line]
    assert (
        "GreaterThanOrEqual(timestamp_utc" in scan
        and "LessThanOrEqual(timestamp_utc" in scan
    )
    assert "tx_id" not in scan and "address" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "large_transactions",
        "large_transactions_unmasked",
        "large_transactions_backtest",
        "pass_through_transfers",
        "transaction_revisions",
    ],
)
def test_unskewed_groups_use_one_shuffle_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan


def test_rules_are_broadcast_joined_to_daily_wallet_totals(plan_of):
    plan = plan_of("count_rule_breaches")
    assert plan.count("hashpartitioning(wallet") == 2
    assert re.findall(r"\w+Join", plan) == [
        "BroadcastHashJoin",
        "BroadcastNestedLoopJoin",
    ]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (lambda warehouse, watchlist_df: report_anomalies(warehouse, NOW), 1),
        (
            lambda warehouse, watchlist_df: find_transfers_between_watched_wallets(
                warehouse.transactions.read(), watchlist_df
            ).count(),
            2,
        ),
    ],
    ids=["anomalies", "flows between watched wallets"],
)
def test_transaction_scan_count_per_job(spark, warehouse, odd_dir, job, scans):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    transactions_df = read_table(spark, odd_dir, "wallet_transactions")
    warehouse.attach(
        transactions=transactions_df.mapInArrow(count_scans, transactions_df.schema)
    )
    job(warehouse, read_table(spark, odd_dir, "watched_wallets"))
    assert scan_count.value == scans


@pytest.mark.parametrize("name", ["top_counterparties", "alert_evidence"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_new_counterparties_scans_once(plan_of):
    assert plan_of("new_counterparties").count("FileScan") == 1


def test_parsing_stays_in_compiled_jvm_code(spark, odd_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = normalize.parse_pulls(read_pulls(spark, odd_dir))
        plan = get_plan_text(normalize.structured_records(parsed_df), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_COMPILED_METHOD_BYTES
    assert "BatchEvalPython" not in plan
