"""Forecast each wallet's daily transaction count for the coming week."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from ledgerwatch.functions.times import to_utc_date, start_of_day
from ledgerwatch.storage.scratch import materialize

DAYS_PER_WEEK = 7

# Window lengths, in days, of the moving averages that the forecast combines.
LOOKBACK_WINDOWS = (7, 28, 56)

# L2 penalty that shrinks the forecast toward the four-week rate. It is fixed, so its effect fades
# quickly as the training set grows.
RIDGE_PENALTY = 100.0


def forecast_week(transactions: DataFrame, start: date) -> DataFrame:
    """Forecast each wallet's counts for the seven days from ``start``, using earlier transactions.

    Most wallets have too little activity to estimate their own weekly seasonality, so their recent
    rates are scaled by the global seasonality. The weights of these rates, which also capture the
    overall trend, are fitted on the previous week; the less training data there is, the closer the
    forecast stays to the four-week rate. ``actual_count`` is included for comparison.
    """
    end = start_of_day(lit(start + timedelta(days=DAYS_PER_WEEK)))
    daily_counts = materialize(
        transactions.filter(col("timestamp_utc") < end)
        .groupBy("observed_wallet", to_utc_date("timestamp_utc").alias("day"))
        .count()
    )
    prediction = _fit_ridge_correction(
        _build_examples(daily_counts, start - timedelta(days=DAYS_PER_WEEK))
    )
    return _build_examples(daily_counts, start).select(
        "observed_wallet",
        "forecast_date",
        "actual_count",
        "last_week_count",
        greatest(prediction, lit(0.0)).alias("forecast_count"),
    )


def _fit_ridge_correction(examples: DataFrame) -> Column:
    """Return the four-week rate plus a ridge regression correction, fitted in one aggregation."""
    features = [
        lit(1.0),
        *(col(f"rate_{days}") for days in LOOKBACK_WINDOWS),
        col("own_weekday"),
    ]
    baseline = col("rate_28")
    # Variance grows with the count, so downweight busy wallets to keep them from dominating the fit.
    weight = 1 / (1 + col("mean_28"))
    products = [
        weight * a * b
        for a in features
        for b in [*features, col("actual_count") - baseline]
    ]
    sums = examples.agg(*(zeroifnull(F.sum(product)) for product in products)).first()
    normal_equations = np.reshape(sums, (len(features), -1))
    coefs = np.linalg.solve(
        normal_equations[:, :-1] + RIDGE_PENALTY * np.eye(len(features)),
        normal_equations[:, -1],
    )
    return sum(
        (feature * coef for feature, coef in zip(features, coefs.tolist())), baseline
    )


def _build_examples(daily_counts: DataFrame, start: date) -> DataFrame:
    """Build one row per wallet seen before ``start`` and per day of the week starting then."""
    offset = datediff("day", lit(start))

    def sum_counts(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def is_recent_same_weekday(horizon: int) -> Column:
        return offset.between(-4 * DAYS_PER_WEEK, -1) & (
            pmod(offset, DAYS_PER_WEEK) == horizon
        )

    weekday_totals = daily_counts.agg(
        *(
            zeroifnull(sum_counts(is_recent_same_weekday(day))) + 1
            for day in range(DAYS_PER_WEEK)
        )
    )
    global_counts = weekday_totals.first()
    day_structs = [
        struct(
            lit(start + timedelta(days=horizon)).alias("forecast_date"),
            sum_counts(offset == horizon).alias("actual_count"),
            sum_counts(offset == horizon - DAYS_PER_WEEK).alias("last_week_count"),
            (sum_counts(is_recent_same_weekday(horizon)) / 4).alias("own_weekday"),
            lit(global_counts[horizon] * DAYS_PER_WEEK / sum(global_counts)).alias(
                "rhythm"
            ),
        )
        for horizon in range(DAYS_PER_WEEK)
    ]
    # Average a new wallet's counts over the days since it was first seen, with a one-week minimum.
    age_days = greatest(-F.min(offset), lit(DAYS_PER_WEEK))
    means = {
        days: sum_counts(offset.between(-days, -1)) / least(age_days, lit(days))
        for days in LOOKBACK_WINDOWS
    }
    return (
        daily_counts.groupBy("observed_wallet")
        .agg(
            F.min(offset).alias("first_offset"),
            array(*day_structs).alias("week"),
            *(mean.alias(f"mean_{days}") for days, mean in means.items()),
        )
        .filter(col("first_offset") < 0)
        .select("*", inline("week"))
        .withColumns(
            {
                f"rate_{days}": col(f"mean_{days}") * col("rhythm")
                for days in LOOKBACK_WINDOWS
            }
        )
        .drop("week")
    )
