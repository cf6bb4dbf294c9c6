"""Tests for the anomaly checks, using inputs small enough to verify by hand."""

from datetime import date

from pyspark.sql.functions import median

from ledgerwatch.operators import bursts, counterparties, large_amounts
from ledgerwatch.operators.rules import to_activity
from tests.support import NOW, ago, assert_same_rows, transactions, make_tx


def make_txs_with_amounts(wallet, amounts, time=NOW):
    return [
        make_tx(f"{time}/{n}", wallet, time, amount) for n, amount in enumerate(amounts)
    ]


def make_txs_with_daily_counts(wallet, counts):
    """Build transactions with the given daily counts on every third day, ending at ``NOW``."""
    days = [ago(days=3 * offset) for offset in reversed(range(len(counts)))]
    return [
        row
        for day, n in zip(days, counts)
        for row in make_txs_with_amounts(wallet, [None] * n, day)
    ]


def test_flags_only_amounts_above_median_plus_three_stddevs(spark, either_size):
    rows = [
        *make_txs_with_amounts("spike", ["1"] * 15 + ["101", None]),
        *make_txs_with_amounts("on the limit", ["1"] * 8 + ["10"]),
        *make_txs_with_amounts("flat", ["0.1"] * 20),
        *make_txs_with_amounts("single", ["1000000"]),
    ]
    flagged_df = large_amounts.large_transactions(transactions(spark, rows), NOW)
    assert_same_rows(
        flagged_df.drop("transaction_id"), [("spike", rows[15][5], 1.0, 25.0, 76.0)]
    )


def test_medians_are_exact_for_high_volume_wallets(spark):
    # Unsorted squares in one even-sized and one odd-sized group, both far above sketch capacity.
    df = spark.range(240_001, numPartitions=16).selectExpr(
        "string(id) AS tx_id",
        f"TIMESTAMP_NTZ '{NOW}' AS timestamp_utc",
        "cast(if(id < 2, 1e15, pow(id * 7919 % 240001, 2)) AS decimal(38, 8)) AS amount",
        "string(id % 2) AS observed_wallet",
    )
    expected_df = df.groupBy("observed_wallet").agg(median("amount"))
    flagged_df = large_amounts.large_transactions(df, NOW).select(
        "wallet", "median_amount"
    )
    assert sorted(flagged_df.collect()) == sorted(expected_df.collect())


def test_iterative_detection_finds_masked_outliers(spark):
    rows = make_txs_with_amounts("A", ["1"] * 15 + ["101", "1000000"])
    flagged_df = large_amounts.detect_outliers_iteratively(
        transactions(spark, rows), NOW
    )
    assert dict(flagged_df.select("amount", "flagged_round").collect()) == {
        1000000: 1,
        101: 2,
    }


def test_backtest_baseline_uses_only_prior_days(spark):
    rows = make_txs_with_amounts("A", ["1", "2", "3"], ago(days=20))
    rows += make_txs_with_amounts(
        "A", ["5", "6", "1000"], ago(days=2)
    ) + make_txs_with_amounts("A", ["6"])
    flagged_df = large_amounts.backtest(transactions(spark, rows), NOW)
    assert sorted(flagged_df.drop("wallet", "transaction_id").collect()) == [
        (6, 3, 5),
        (1000, 3, 5),
    ]


def test_burst_requires_seven_active_days_and_count_above_twice_mean(spark):
    rows = [
        *make_txs_with_daily_counts("bursting", [9, 1, 1, 1, 1, 1, 1, 8]),
        *make_txs_with_daily_counts("too young", [1, 1, 1, 1, 1, 50]),
        *make_txs_with_daily_counts("just twice", [5, 2, 2, 2, 2, 2, 6]),
        *make_txs_with_daily_counts("calmed down", [1, 1, 1, 1, 1, 1, 8, 1]),
    ]
    bursts_df = bursts.current_bursts(to_activity(transactions(spark, rows)), NOW)
    assert bursts_df.collect() == [("bursting", date(2025, 3, 31), 8, 2.0)]


def test_new_counterparties_depend_on_history_scope(spark):
    rows = [
        make_tx("old", time=ago(days=40), recipient="B"),
        make_tx("first of the month", time=ago(days=9), recipient="C"),
        make_tx("old friend", time=ago(days=8), recipient="B"),
        make_tx("unnamed 2", recipient=None),
        make_tx("unnamed 1", recipient=None),
    ]
    for all_history, expected in [(False, "old friend"), (True, "first of the month")]:
        result_df = counterparties.new_counterparties(
            transactions(spark, rows), NOW, 30, all_history
        )
        assert_same_rows(
            result_df.select("transaction_id"), [(expected,), ("unnamed 1",)]
        )
