"""Tests for rules and alerts, using inputs small enough to verify by hand."""

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import alerts, rule_history, rules
from ledgerwatch.operators.rules import COUNT_RULE, VOLUME_RULE
from ledgerwatch.plans.catalog import load_sql_definition
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    get_plan_text,
    make_rules,
    transactions,
    make_tx,
)

MANY_RULES = [
    (f"{rule_type} {i}", i % 41, i % 23 * scale)
    for rule_type, scale in [(COUNT_RULE, 1.0), (VOLUME_RULE, 4.5)]
    for i in range(1000)
]
RULE_QUERIES = """
    etl_cycle count_rule_breaches volume_rule_breaches check_wallet_rules rules_to_alert_export
    rule_status_all_wallets threshold_calibration rule_backtest threshold_crossings alert_audit
    wallet_triage stream_wallet_rules
""".split()


def test_only_complete_rules_of_known_type_are_active(spark):
    complete = (COUNT_RULE, 7, 1.0)
    draft = (f"{VOLUME_RULE} - draft", 7, None)
    invalid_rules = [
        (VOLUME_RULE, None, 1.0),
        (COUNT_RULE.lower(), 7, 1.0),
        ("Dormancy Rule", 7, 1.0),
    ]
    thresholds_df = spark.createDataFrame(
        [complete, draft, *invalid_rules], schemas.ALERT_THRESHOLDS
    )
    for include_drafts, expected in [(False, [complete]), (True, [complete, draft])]:
        rules_df = rules.load_rules(thresholds_df, include_drafts).rows
        assert_same_rows(rules_df.select("rule_name", "days", "threshold"), expected)


def test_breach_requires_exceeding_threshold_within_lookback_window(spark):
    rows = [
        make_tx(1, "above", ago(days=1), "5"),
        make_tx(2, "above", NOW, "5.00000001"),
        make_tx(3, "at", NOW, "10"),
        make_tx(4, "at", ago(days=1, microseconds=1)),
        make_tx(5, "at", ago(microseconds=-1)),
        make_tx(6, "no value", amount=None),
        make_tx(7, "no value", amount=None),
    ]
    active_rules = make_rules(spark, (COUNT_RULE, 1, 1.0), (VOLUME_RULE, 1, 10.0))
    breaches_df = rules.find_breaches(
        rules.to_activity(transactions(spark, rows)), active_rules, NOW
    )
    expected = [(COUNT_RULE, "above"), (VOLUME_RULE, "above"), (COUNT_RULE, "no value")]
    assert_same_rows(breaches_df.select("rule_name", "wallet"), expected)


def test_max_lookback_window_covers_full_history(spark):
    transactions_df = transactions(
        spark, [make_tx(1, time=ago(days=15_000)), make_tx(2, time=ago(hours=18))]
    )
    max_lookback_rules = make_rules(spark, (COUNT_RULE, 2**31 - 1, 1.0))
    assert (
        rules.find_breaches(
            rules.to_activity(transactions_df), max_lookback_rules, NOW
        ).count()
        == 1
    )
    assert rule_history.backtest(transactions_df, max_lookback_rules, NOW).count() == 1
    assert (
        rule_history.find_threshold_crossings(
            transactions_df, max_lookback_rules
        ).count()
        == 1
    )


def test_wallet_crosses_threshold_again_after_breach_clears(spark):
    hours_ago = [100, 90, 76, 52, 20, 20]
    transactions_df = transactions(
        spark, [make_tx(i, time=ago(hours=hours)) for i, hours in enumerate(hours_ago)]
    )
    crossings_df = rule_history.find_threshold_crossings(
        transactions_df, make_rules(spark, (COUNT_RULE, 1, 1.0))
    )
    expected = [
        (ago(hours=90), 1.0, 2.0),
        (ago(hours=52), 1.0, 2.0),
        (ago(hours=20), 0.0, 2.0),
    ]
    assert_same_rows(crossings_df.drop("rule_name", "wallet"), expected)


def test_alert_session_ends_when_gap_exceeds_one_hour(spark):
    statuses = {300: "ALERT", 240: "ALERT", 200: "OK", 179: "ALERT"}
    rows = [
        (
            minutes_ago,
            COUNT_RULE,
            "A",
            None,
            float(minutes_ago),
            None,
            status,
            ago(minutes=minutes_ago),
        )
        for minutes_ago, status in statuses.items()
    ]
    sessions_df = alerts.sessionize_alerts(
        spark.createDataFrame(rows, schemas.ALERT_LOG)
    )
    assert_same_rows(
        sessions_df.select("alert_count", "peak_value"), [(2, 300.0), (1, 179.0)]
    )


def test_plan_size_does_not_grow_with_rule_count(spark):
    activity_df = rules.to_activity(transactions(spark, [make_tx(1)]))
    few_rules, many_rules = (
        make_rules(spark, *rule_rows) for rule_rows in (MANY_RULES[:2], MANY_RULES)
    )
    plan_sizes = [
        len(get_plan_text(rules.find_breaches(activity_df, rule_set, NOW)))
        for rule_set in (few_rules, many_rules)
    ]
    assert plan_sizes[1] < 1.1 * plan_sizes[0]
