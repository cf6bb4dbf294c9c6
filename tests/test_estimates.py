"""Tests that approximate queries stay within their documented error bounds."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, when

from ledgerwatch.operators.sketches import SUMMARY_BUCKETS, find_heavy_hitter_recipients
from ledgerwatch.plans import estimates
from ledgerwatch.plans.catalog import load_sql_definition
from tests.support import assert_same_rows, data_dir, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def assert_estimates(estimated_df, exact_rows, abs_tolerance):
    """Assert that each row's key and count match and its remaining values are within tolerance."""
    for actual, expected in zip(
        sorted(estimated_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        for estimate, exact in zip(actual[2:], expected[2:], strict=True):
            assert abs(estimate - exact) <= (
                max(0.05 * exact, abs_tolerance) if exact else 0
            )


def test_distinct_counts_per_wallet(spark, folder):
    exact_sql = """
        SELECT observed_wallet, count(*), count(DISTINCT token), count(DISTINCT from_address),
            count(DISTINCT to_address)
        FROM wallet_transactions GROUP BY ALL
    """
    assert_estimates(
        estimates.approx_wallet_distincts(spark, folder), run_sql(exact_sql, folder), 2
    )


def test_heavy_hitter_recipients_match_reference_sql(spark):
    folder = data_dir("sf0.1")
    expected = run_sql(load_sql_definition("approx_heavy_recipients"), folder)
    assert_same_rows(estimates.approx_heavy_recipients(spark, folder), expected)


@pytest.mark.parametrize("splits", [1, SUMMARY_BUCKETS + 7])
def test_finds_uniform_and_clustered_heavy_hitters_at_threshold(spark, splits):
    row_id = col("id")
    recipient = (
        when(row_id % 50 == 0, "spread")
        .when((row_id < 2000) & (row_id % 2 == 1), "bunched")
        .when((row_id % 50 == 2) & (row_id > 2), "one short")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(50_000, numPartitions=splits).select(recipient.alias("to_address"))
    expected = [("bunched", 1000, 50_000), ("spread", 1000, 50_000)]
    assert_same_rows(find_heavy_hitter_recipients(df, one_in=50), expected)


def test_limits_from_approximate_median(spark, folder):
    exact_sql = f"""
        SELECT observed_wallet, list(amount::DOUBLE ORDER BY amount)
        FROM ({load_sql_definition("last_month")}) WHERE amount IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1
    """
    limits = sorted(estimates.approx_large_transaction_limits(spark, folder).collect())
    for row, (wallet, amounts) in zip(
        limits, sorted(run_sql(exact_sql, folder)), strict=True
    ):
        n, limit = len(amounts), row.amount_limit
        lower_bound = amounts[max(1, math.floor(0.49 * n)) - 1]
        upper_bound = amounts[min(n, math.ceil(0.51 * n) + 1) - 1]
        assert (row.observed_wallet, row.amount_count) == (wallet, n)
        assert row.approx_median == pytest.approx(
            min(max(row.approx_median, lower_bound), upper_bound)
        )
        assert row.stddev_amount == pytest.approx(statistics.stdev(amounts))
        assert limit == pytest.approx(row.approx_median + 3 * row.stddev_amount)
        assert row.flagged_count == sum(
            value - limit > 1e-9 * abs(limit) for value in amounts
        )
