"""Combined report of the three anomaly checks, and a review queue that includes rule breaches."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    format_string,
    lit,
    lower,
    unhex,
    when,
)

from ledgerwatch.functions.times import in_lookback_window
from ledgerwatch.operators.bursts import current_bursts
from ledgerwatch.operators.counterparties import new_counterparties
from ledgerwatch.operators.large_amounts import large_transactions
from ledgerwatch.operators.rules import Rules, to_activity, find_breaches
from ledgerwatch.operators.watchlist import distinct_wallets
from ledgerwatch.scaling.ranks import with_global_row_number
from ledgerwatch.scaling.skew import KeySkew
from ledgerwatch.storage.scratch import cached

LOOKBACK_DAYS = 30

# The values of ``anomaly_type``.
LARGE_TRANSACTION = "large_transaction"
BURST_ACTIVITY = "burst_activity"
NEW_COUNTERPARTY = "new_counterparty"


def select_check_inputs(
    transactions: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select the rows and columns the checks need. Cache the result so they share one scan."""
    recent = transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
    return recent.select(
        "observed_wallet", "tx_id", "timestamp_utc", "to_address", "amount"
    )


def detect_anomalies(
    transactions: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    by_wallet: bool = False,
) -> DataFrame:
    """Return one row per anomaly with a readable reason. A transaction can trigger two checks.

    Set ``by_wallet`` if the input is already partitioned by wallet.
    """
    amount_anomalies = large_transactions(transactions, as_of, days).select(
        "wallet",
        "transaction_id",
        lit(LARGE_TRANSACTION).alias("anomaly_type"),
        col("amount").cast("double"),
        format_string(
            "Amount %.2f is above the wallet's limit of %.2f (median %.2f)",
            col("amount").cast("double"),
            "amount_limit",
            "median_amount",
        ).alias("reason"),
    )
    burst_anomalies = current_bursts(to_activity(transactions), as_of, days).select(
        "wallet",
        lit(BURST_ACTIVITY).alias("anomaly_type"),
        format_string(
            "%d transactions on %s, against a recent daily mean of %.1f",
            "tx_count",
            col("burst_date").cast("string"),
            "mean_count",
        ).alias("reason"),
    )
    recipient = coalesce("to_address", lit("an unnamed recipient"))
    counterparty_anomalies = new_counterparties(
        transactions, as_of, days, by_wallet=by_wallet
    ).select(
        "wallet",
        "transaction_id",
        lit(NEW_COUNTERPARTY).alias("anomaly_type"),
        col("amount").cast("double"),
        concat(lit("First transfer to "), recipient).alias("reason"),
    )
    return amount_anomalies.unionByName(
        burst_anomalies, allowMissingColumns=True
    ).unionByName(counterparty_anomalies)


@contextmanager
def anomalies_from_one_shuffle(
    checked: DataFrame, row_count: int, as_of: datetime
) -> Iterator[DataFrame]:
    """Run ``detect_anomalies`` on cached ``select_check_inputs`` output, for use in the context.

    Non-skewed wallets are shuffled once for all three checks. Skewed wallets stay distributed.
    """
    skew = KeySkew.measure(checked, "observed_wallet", row_count=row_count)
    with cached(_repartition_by_wallet(checked.filter(~skew.is_busy))) as partitioned:
        # Materialize the cache first; Spark doesn't know its partitioning until then.
        partitioned.count()
        anomalies = detect_anomalies(partitioned, as_of, by_wallet=True)
        if skew.salts:
            anomalies = anomalies.unionByName(
                detect_anomalies(checked.filter(skew.is_busy), as_of)
            )
        yield anomalies


def _repartition_by_wallet(checked: DataFrame) -> DataFrame:
    """Repartition by wallet while minimizing shuffle size.

    Sorting lets the shuffle compress repeated addresses. IDs don't compress that way, so
    hexadecimal IDs are shuffled as binary, which halves their size.
    """
    tx_id = col("tx_id")
    return (
        checked.withColumn("bytes", when(tx_id.rlike(r"^[0-9a-f]{64}\z"), unhex(tx_id)))
        .withColumn("tx_id", when(col("bytes").isNull(), tx_id))
        .sortWithinPartitions("observed_wallet", "to_address")
        .repartition("observed_wallet")
        .withColumn("tx_id", coalesce(tx_id, lower(F.hex("bytes"))))
        .drop("bytes")
    )


def triage_wallets(
    transactions: DataFrame, rules: Rules, watchlist: DataFrame, as_of: datetime
) -> DataFrame:
    """Return watched wallets with any breach or anomaly, ranked by review priority."""

    def count_anomalies(anomaly_type: str) -> Column:
        return count_if(col("anomaly_type") == anomaly_type)

    recent = select_check_inputs(
        transactions, as_of, max(LOOKBACK_DAYS, rules.longest_period)
    )
    breaches = find_breaches(to_activity(recent), rules, as_of).select(
        "wallet", "rule_name"
    )
    signals = {
        "breached_rules": count("rule_name"),
        "has_burst": count_anomalies(BURST_ACTIVITY) > 0,
        "large_count": count_anomalies(LARGE_TRANSACTION),
        "new_counterparty_count": count_anomalies(NEW_COUNTERPARTY),
    }
    with cached(recent):
        wallets = (
            detect_anomalies(recent, as_of)
            .unionByName(breaches, allowMissingColumns=True)
            .groupBy("wallet")
            .agg(*(signal.alias(name) for name, signal in signals.items()))
            .join(distinct_wallets(watchlist), "wallet", "left_semi")
        )
        return with_global_row_number(
            wallets, [*map(desc, signals), "wallet"], "review_rank"
        )
