"""Count and volume rule queries: current breaches, backtests and threshold calibration."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwatch.jobs import monitoring
from ledgerwatch.operators import rule_history, rules
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse


def _load_rules(
    spark: SparkSession, data_dir: str, with_drafts: bool = False
) -> rules.Rules:
    return rules.load_rules(
        read_table(spark, data_dir, "alert_thresholds"), with_drafts
    )


def _find_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime, rule_prefix: str
) -> DataFrame:
    thresholds = read_table(spark, data_dir, "alert_thresholds")
    matching_rules = rules.load_rules(
        thresholds.filter(col("rule_name").startswith(rule_prefix))
    )
    activity = rules.to_activity(read_table(spark, data_dir, "wallet_transactions"))
    return rules.find_breaches(activity, matching_rules, as_of)


def count_rule_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return wallets whose transaction count exceeds a count rule's threshold."""
    breaches = _find_breaches(spark, data_dir, as_of, rules.COUNT_RULE)
    return breaches.withColumn("metric_value", col("metric_value").cast("bigint"))


def volume_rule_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return wallets whose transaction volume exceeds a volume rule's threshold."""
    return _find_breaches(spark, data_dir, as_of, rules.VOLUME_RULE)


def rule_status_all_wallets(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the status of every rule for every watched wallet."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    watchlist = read_table(spark, data_dir, "watched_wallets")
    return rules.compute_rule_status(
        transactions, _load_rules(spark, data_dir), watchlist, as_of
    )


def threshold_calibration(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return percentiles of each rule's metric across wallets."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return rules.compute_calibration_percentiles(
        transactions, _load_rules(spark, data_dir, with_drafts=True), as_of
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the breaches the rules would have found at midnight on each of the last 30 days."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return rule_history.backtest(transactions, _load_rules(spark, data_dir), as_of)


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which a wallet's rolling count or volume rose above a threshold."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return rule_history.find_threshold_crossings(
        transactions, _load_rules(spark, data_dir)
    )
