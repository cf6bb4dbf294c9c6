"""Tests for model quality on held-out data and for data leakage."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, concat, desc, lit

from ledgerwatch.models import forecast, kinds, outliers, risk, segments
from ledgerwatch.plans import models
from ledgerwatch.plans.catalog import load_sql_definition
from ledgerwatch.sources.dataset import read_table
from tests.support import (
    ago,
    assert_same_rows,
    data_dir,
    run_sql,
    transactions,
    make_tx,
)


@pytest.fixture
def odd_transactions(spark, odd_dir):
    return read_table(spark, odd_dir, "wallet_transactions")


def test_segments_are_compact_and_wallets_match_nearest_centroid(spark):
    wallets_pdf = models.wallet_segments(spark, data_dir("sf0.1")).toPandas()
    features = wallets_pdf.drop(columns=["observed_wallet", "segment"])
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(wallets_pdf.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == wallets_pdf.segment).mean() >= 0.95
    assert (
        distances[wallets_pdf.index, wallets_pdf.segment].sum()
        <= (scaled.values**2).sum() / 2
    )


def test_segment_features_match_reference_sql(odd_transactions, odd_dir):
    expected_sql = """
        SELECT observed_wallet, ln(1 + count(*)), ln(1 + coalesce(avg(abs(amount)), 0)),
            count(*) FILTER (to_address = observed_wallet) / count(*),
            count(*) FILTER (amount IS NULL) / count(*), ln(1 + count(DISTINCT to_address))
        FROM wallet_transactions GROUP BY 1
    """
    assert_same_rows(
        segments.compute_behaviour_features(odd_transactions),
        run_sql(expected_sql, odd_dir),
    )


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [1, 1, 3]])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, sizes):
    rows = [
        make_tx(i, f"w{w}", recipient=str(i))
        for w, size in enumerate(sizes)
        for i in range(size)
    ]
    segment_ids = [
        row.segment
        for row in segments.segment_wallets(transactions(spark, rows)).collect()
    ]
    assert (len(segment_ids), len(set(segment_ids))) == (len(sizes), len(set(sizes)))


def test_classifier_is_accurate_on_held_out_wallets(spark):
    predictions_df = models.wallet_kind_classifier(spark, data_dir("sf0.1"))
    assert predictions_df.agg(kinds.accuracy()).first()[0] >= 0.8
    assert predictions_df.where(col("predicted_kind").isNull()).isEmpty()


def test_wallet_prediction_ignores_own_label_and_address(spark, odd_transactions):
    def predict(prefix, own_label):
        renamed_df = odd_transactions.withColumns(
            {
                column: concat(lit(prefix), column)
                for column in ("observed_wallet", "from_address", "to_address")
            }
        )
        labels = {"busy": own_label, **dict(zip("AaBCDEé", ["bot", "shop"] * 4))}
        rows = [(prefix + wallet, label) for wallet, label in labels.items()]
        watchlist_df = spark.createDataFrame(rows, "wallet string, wallet_kind string")
        predictions_df = kinds.classify_wallets(renamed_df, watchlist_df)
        return (
            predictions_df.where(col("wallet") == f"{prefix}busy")
            .first()
            .predicted_kind
        )

    assert (
        predict("", "a kind of its own") == predict("other-", None) in ("bot", "shop")
    )


def test_risk_scores_meet_auc_threshold_on_held_out_transactions(spark):
    scores_df = models.risky_transaction_scores(spark, data_dir("sf0.1"))
    assert scores_df.where(
        ~coalesce(col("risk_score").between(0, 1), lit(False))
    ).isEmpty()
    assert risk.compute_roc_auc(scores_df) >= 0.8


def test_risk_scores_cover_all_held_out_rows_without_label_leakage(
    spark, odd_transactions, odd_dir
):
    cutoff = datetime(2025, 3, 17)
    labels_df = read_table(spark, odd_dir, "risk_labels")
    scores_df = risk.score_transactions(odd_transactions, labels_df, cutoff)
    expected_sql = f"""
        SELECT tx_id, observed_wallet, bool_or(is_risky)
        FROM wallet_transactions LEFT JOIN risk_labels USING (tx_id)
        WHERE timestamp_utc >= '{cutoff}' GROUP BY ALL
    """
    assert_same_rows(scores_df.drop("risk_score"), run_sql(expected_sql, odd_dir))
    train_df = odd_transactions.where(f"timestamp_utc < TIMESTAMP_NTZ '{cutoff}'")
    no_leakage_df = risk.score_transactions(
        odd_transactions, labels_df.join(train_df, "tx_id", "semi"), cutoff
    )
    assert_same_rows(
        scores_df.drop("is_risky"), no_leakage_df.drop("is_risky").collect()
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    dataset_dir = data_dir("sf0.1")
    daily_rates_sql = """
        SELECT observed_wallet, count(*) / 28 FROM wallet_transactions
        WHERE timestamp_utc >= '2025-02-24' AND timestamp_utc < '2025-03-24' GROUP BY ALL
    """
    forecast_pdf = models.wallet_activity_forecast(spark, dataset_dir).toPandas()
    scale = 1 + forecast_pdf.observed_wallet.map(
        dict(run_sql(daily_rates_sql, dataset_dir))
    ).fillna(0)
    loss, naive_loss = (
        ((prediction - forecast_pdf.actual_count) ** 2 / scale).sum()
        for prediction in (forecast_pdf.forecast_count, forecast_pdf.last_week_count)
    )
    assert (
        np.isfinite(forecast_pdf.forecast_count).all()
        and (forecast_pdf.forecast_count >= 0).all()
    )
    assert loss <= 0.75 * naive_loss


def test_forecast_reports_actual_counts_without_future_leakage(
    odd_transactions, odd_dir
):
    start = date(2025, 3, 24)
    forecast_df = forecast.forecast_week(odd_transactions, start)
    expected_sql = f"""
        WITH days AS (
            SELECT DISTINCT observed_wallet, DATE '{start}' + unnest(range(7))::INT AS day
            FROM wallet_transactions WHERE timestamp_utc < '{start}'
        )
        SELECT observed_wallet, day, count(*) FILTER (timestamp_utc::DATE = day),
            count(*) FILTER (timestamp_utc::DATE = day - 7)
        FROM days JOIN wallet_transactions USING (observed_wallet) GROUP BY ALL
    """
    assert_same_rows(forecast_df.drop("forecast_count"), run_sql(expected_sql, odd_dir))
    history_df = odd_transactions.where(f"timestamp_utc < TIMESTAMP_NTZ '{start}'")
    no_leakage_df = forecast.forecast_week(history_df, start)
    assert_same_rows(
        forecast_df.drop("actual_count"), no_leakage_df.drop("actual_count").collect()
    )


def test_short_history_keeps_forecast_near_four_week_rate(spark):
    def run_forecast(counts_by_day):
        rows = [
            ("w", datetime(2025, 3, day))
            for day, n in counts_by_day.items()
            for _ in range(n)
        ]
        history_df = spark.createDataFrame(
            rows, "observed_wallet string, timestamp_utc timestamp_ntz"
        )
        forecast_df = forecast.forecast_week(history_df, date(2025, 3, 24))
        return [row.forecast_count for row in forecast_df.collect()]

    last_week = dict.fromkeys(range(17, 24), 3)
    week_before = dict.fromkeys(range(10, 17), 1)
    assert run_forecast(last_week) == pytest.approx([3] * 7)
    # Week-over-week growth affects the forecast, but a single wallet is weak evidence of a trend.
    assert all(2 < count < 3 for count in run_forecast(week_before | last_week))


def test_injected_outlier_days_get_highest_scores(spark):
    rng, rows = random.Random(1), []

    def add_transactions(wallet, days_ago, count, base_amount, hours_ago=6):
        for _ in range(count):
            amount = f"{base_amount * rng.uniform(0.5, 2):.2f}"
            counterparty = f"shop{rng.randrange(9)}"
            timestamp = ago(days=days_ago, hours=hours_ago)
            rows.append(
                make_tx(len(rows), wallet, timestamp, amount, wallet, counterparty)
            )

    # Amounts vary far more between wallets than within a wallet.
    for i in range(30):
        for days_ago in range(1, 21):
            add_transactions(
                f"w{i}", days_ago, rng.randrange(2, 5), base_amount=10 ** (i % 6)
            )
    add_transactions("w0", 0, 3, base_amount=10_000)
    add_transactions("w1", 0, 3, base_amount=10, hours_ago=15)
    add_transactions("w2", 0, 90, base_amount=3)
    rows.append(make_tx("void", "w3", ago(days=1), None, None, None))
    scores_df = outliers.score_wallet_days(transactions(spark, rows))
    ranked_days = scores_df.orderBy(desc("outlier_score")).collect()
    top_outliers = {
        (day.observed_wallet, day.main_factor)
        for day in ranked_days[:3]
        if day.is_outlier
    }
    assert top_outliers == {("w0", "volume"), ("w1", "timing"), ("w2", "count")}
    assert len(ranked_days) == 603 and sum(day.is_outlier for day in ranked_days) <= 15
