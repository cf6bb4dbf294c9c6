"""Rolling-window checks, re-evaluated whenever transactions arrive or the clock advances.

A 30-day sliding window would assign every row to thousands of windows. Instead, the few columns
the checks need are appended to a table partitioned by day, and the batch checks run over the days
in the lookback period. Results are exact at any instant, and rules can change without a restart.
"""

from collections.abc import Callable
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from ledgerwatch.functions import times
from ledgerwatch.operators import bursts, rules
from ledgerwatch.schemas import AMOUNT_TYPE
from ledgerwatch.storage.table import Table
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming.runner import Stream, repeat_while_active, start_batches

ACTIVITY_SCHEMA = (
    f"wallet string, timestamp_utc timestamp_ntz, tx_count bigint, amount {AMOUNT_TYPE}"
)
BREACHES_SCHEMA = (
    "rule_name string, wallet string, metric_value double, threshold double"
)
BURSTS_SCHEMA = "wallet string, burst_date date, tx_count bigint, mean_count double"

Clock = Callable[[], datetime]


def start_rule_checks(
    warehouse: Warehouse,
    transactions: DataFrame,
    clock: Clock = times.utc_now,
    every: str | None = None,
) -> Stream:
    """Start a stream that maintains ``current_breaches`` as of the time given by ``clock``."""

    def check_rules(activity: Table, as_of: datetime) -> DataFrame:
        active_rules = rules.load_rules(warehouse.alert_thresholds.read())
        recent_activity = activity.read_recent(as_of, active_rules.longest_period)
        return rules.find_breaches(recent_activity, active_rules, as_of)

    return _start_rolling_check(
        warehouse,
        transactions,
        "current_breaches",
        BREACHES_SCHEMA,
        check_rules,
        clock,
        every,
    )


def start_burst_checks(
    warehouse: Warehouse,
    transactions: DataFrame,
    clock: Clock = times.utc_now,
    every: str | None = None,
) -> Stream:
    """Start a stream that maintains ``current_bursts``, removing wallets whose burst has ended."""

    def check_bursts(activity: Table, as_of: datetime) -> DataFrame:
        return bursts.current_bursts(
            activity.read_recent(as_of, bursts.LOOKBACK_DAYS), as_of
        )

    return _start_rolling_check(
        warehouse,
        transactions,
        "current_bursts",
        BURSTS_SCHEMA,
        check_bursts,
        clock,
        every,
    )


def _start_rolling_check(
    warehouse: Warehouse,
    transactions: DataFrame,
    name: str,
    schema: str,
    check: Callable[[Table, datetime], DataFrame],
    clock: Clock,
    every: str | None,
) -> Stream:
    activity = warehouse.table(
        f"{name}_activity", ACTIVITY_SCHEMA, day_column="timestamp_utc"
    )
    findings = warehouse.table(name, schema)
    refresh_lock, last_checked = Lock(), None

    def refresh_findings() -> DataFrame:
        nonlocal last_checked
        with refresh_lock:
            now, version = times.as_utc(clock()), activity.version()
            if last_checked != (now, version):
                findings.replace(check(activity, now))
                last_checked = now, version
            return findings.read()

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        activity.append(batch_df, run_id)
        refresh_findings()

    activity_stream = rules.to_activity(transactions).drop("tx_id")
    query = start_batches(activity_stream, warehouse, name, process_batch, every)
    if every:
        repeat_while_active(query, every, refresh_findings)
    return Stream(query, refresh_findings)
