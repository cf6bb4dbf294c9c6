"""Test queries on small tables against hand-computed results for ties, nulls and boundaries.

All rows, including the malformed ones, are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pytest

from ledgerwatch.plans.catalog import get_all_queries
from tests.odd_tables import write_tables
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_pull,
    record,
    structured,
    make_tx,
)

COUNT = "Transaction Count Rule"
VOLUME = "Transaction Volume Rule"
YESTERDAY = date(2025, 3, 30)
TODAY = date(2025, 3, 31)
TOMORROW = date(2025, 4, 1)
MIDNIGHT = ago(hours=18)
JUST_AFTER = ago(microseconds=-1)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and assert its result; expected decimals may be strings."""

    def assert_query_result(query_name, expected, **tables):
        result_df = get_all_queries()[query_name](spark, write_tables(tmp_path, tables))
        decimal_mask = [dtype.startswith("decimal") for _, dtype in result_df.dtypes]
        rows = [
            [
                Decimal(v) if v and is_decimal else v
                for v, is_decimal in zip(row, decimal_mask)
            ]
            for row in expected
        ]
        assert_same_rows(result_df, rows)

    return assert_query_result


def alert(alert_id, rule=COUNT, wallet="A", time=NOW, status="ALERT", value=9.0):
    return (alert_id, rule, wallet, None, value, 0.0, status, time)


def run(
    state,
    minutes_ago,
    duration_seconds=None,
    task="T",
    query=None,
    code=None,
    message=None,
):
    start_time = ago(minutes=minutes_ago)
    end_time = (
        None
        if duration_seconds is None
        else ago(minutes=minutes_ago, seconds=-duration_seconds)
    )
    return (task, "S", state, start_time, end_time, None, query, code, message)


def make_watchlist(*wallets):
    return [(wallet,) for wallet in wallets]


def test_net_flows(check):
    rows = [
        make_tx(1, time=ago(hours=18, microseconds=1), amount="5"),
        make_tx(2, time=MIDNIGHT, amount="2", sender=None, recipient="A"),
        make_tx(3, amount="7", recipient="A"),
        make_tx(4, amount="1", token=None),
        make_tx(5, amount=None, token="no value"),
        make_tx(6, sender="C", token="not a party"),
    ]
    expected = [
        ("A", "USDT", YESTERDAY, "0", "5", "-5"),
        ("A", "USDT", TODAY, "9", "7", "-3"),
        ("A", None, TODAY, "0", "1", "-1"),
    ]
    check("wallet_net_flows", expected, wallet_transactions=rows)


def test_top_counterparties(check):
    rows = [make_tx(name, recipient=name, amount="2") for name in "aCDE"] + [
        make_tx(1, time=ago(days=30), amount="1"),
        make_tx(2, sender="B", recipient="A", amount="2", token=None),
        make_tx(3, recipient="F", amount=None),
        make_tx(4, recipient="G", amount=None),
        make_tx(5, time=ago(days=30, microseconds=1), recipient="too old"),
        make_tx(6, time=JUST_AFTER, recipient="too new"),
        make_tx(7, recipient="A"),
        make_tx(8, recipient=None),
    ]
    tied_rows = [
        ("A", rank, name, 1, "2", 0.125) for rank, name in enumerate("CDEa", 2)
    ]
    check(
        "top_counterparties",
        [("A", 1, "B", 2, "3", 0.25), *tied_rows],
        wallet_transactions=rows,
    )


def test_flows_between_watched_wallets(check):
    rows = [
        *(
            make_tx(1, "A", ago(hours=1), "5"),
            make_tx(1, "B", NOW, "99", recipient="stale"),
        ),
        make_tx(2, "B", ago(hours=2), "1"),
        *(make_tx(3, "A", recipient="unwatched"), make_tx(3, "B")),
        make_tx(4, "A", amount=None, sender="B", recipient="A", token=None),
        make_tx(5, recipient="A"),
        make_tx(6, recipient=None),
    ]
    expected = [
        ("A", "B", "USDT", 2, "6", ago(hours=1), 1),
        ("B", "A", None, 1, None, NOW, 0),
    ]
    watchlist = make_watchlist("A", "B", "B", None)
    check(
        "watched_wallet_flows",
        expected,
        wallet_transactions=rows,
        watched_wallets=watchlist,
    )


def test_token_volume(check):
    rows = [
        make_tx(1, time=ago(days=7), amount="100"),
        make_tx(2, time=ago(days=6), amount="10"),
        *(make_tx(3, "B", amount="1"), make_tx(3, "a", amount="999")),
        make_tx(4, amount=None, sender=None),
        make_tx(5, amount=None, token=None),
    ]
    expected = [
        ("USDT", date(2025, 3, 24), 1, 1, "100", "100"),
        ("USDT", date(2025, 3, 25), 1, 1, "10", "110"),
        ("USDT", TODAY, 2, 1, "1", "11"),
        (None, TODAY, 1, 1, "0", "0"),
    ]
    check("token_daily_volume", expected, wallet_transactions=rows)


def test_pass_through_transfers(check):
    received_at = ago(hours=1)
    rows = [
        make_tx("in1", time=received_at, amount="50", sender="X", recipient="A"),
        make_tx("in2", time=received_at, amount="100", sender="X", recipient="A"),
        *(
            make_tx(amount, amount=amount)
            for amount in ["50", "89.99999999", "90", "100", "100.1"]
        ),
        make_tx("same instant", time=received_at, amount="95"),
        make_tx("too late", time=JUST_AFTER, amount="95"),
        make_tx("other token", amount="95", token="usdt"),
    ]
    expected = [
        ("A", "USDT", amount, NOW, amount, "in2", received_at, "100")
        for amount in ("90", "100")
    ]
    check("pass_through_transfers", expected, wallet_transactions=rows)


def test_alert_audit(check):
    alerts = [
        alert(1),
        alert(2, time=JUST_AFTER),
        alert(3, VOLUME, value=None),
        alert(4, "Retired"),
    ]
    check(
        "alert_audit",
        [
            (1, 9.0, 2.0, "confirmed"),
            (2, 9.0, 1.0, "withdrawn"),
            (3, None, 0.0, "confirmed"),
            (4, 9.0, None, "unknown_rule"),
        ],
        alert_log=[*alerts, alert(5, status="alert")],
        alert_thresholds=[(COUNT, 1, 1.0), (VOLUME, 1, -1.0), ("Retired", 1, 0.0)],
        wallet_transactions=[
            make_tx(1, time=ago(days=1), amount=None),
            make_tx(2, amount=None),
        ],
    )


def test_alert_evidence(check):
    alert_time = ago(hours=1)
    window_start = ago(hours=25)
    rows = [make_tx(tx_id, time=alert_time, amount="5") for tx_id in "baB"] + [
        make_tx("oldest", time=window_start, amount="6"),
        make_tx("too old", time=ago(hours=25, microseconds=1), amount="9"),
        make_tx("after the alert", amount="9"),
        make_tx("no value", time=alert_time, amount=None),
    ]
    top_rows = [
        ("oldest", window_start, "USDT", "6"),
        ("B", alert_time, "USDT", "5"),
        ("a", alert_time, "USDT", "5"),
    ]
    check(
        "alert_evidence",
        [(2, "A", COUNT, rank, *row) for rank, row in enumerate(top_rows, 1)],
        alert_log=[
            *(alert(n, time=alert_time) for n in (1, 2)),
            alert(3, status="OK"),
            alert(4, "X"),
        ],
        alert_thresholds=[(COUNT, 1, None), ("X", None, 1.0)],
        wallet_transactions=rows,
    )


def test_threshold_calibration(check):
    amounts = ["1", "2", "2", "3", "4", "5", "6", "7", "8", "50", None]
    check(
        "threshold_calibration",
        [
            (VOLUME, 7.0, 10, 2, 4.0, 8.0, 50.0, 50.0),
            (COUNT, None, 11, 0, 1.0, 1.0, 1.0, 1.0),
            (f"{COUNT} - instant", 1.0, 0, 0, None, None, None, None),
        ],
        alert_thresholds=[
            (VOLUME, 1, 7.0),
            (COUNT, 1, None),
            (f"{COUNT} - instant", 0, 1.0),
        ],
        wallet_transactions=[
            make_tx(1, str(n), ago(days=1), amount) for n, amount in enumerate(amounts)
        ],
    )


def test_rule_status(check):
    check(
        "rule_status_all_wallets",
        [
            (COUNT, "A", 2.0, 1.0, "ALERT"),
            (VOLUME, "A", 5.0, 5.0, "OK"),
            (COUNT, "a", 0.0, 1.0, "OK"),
            (VOLUME, "a", 0.0, 5.0, "OK"),
        ],
        alert_thresholds=[
            (COUNT, 2, 1.0),
            (VOLUME, 1, 5.0),
            (f"{COUNT} - draft", 1, None),
        ],
        watched_wallets=make_watchlist("A", "A", "a", None),
        wallet_transactions=[
            make_tx(1, amount="5"),
            make_tx(2, time=ago(days=2)),
            make_tx(3, "unlisted"),
        ],
    )


def test_triage(check):
    rows = [make_tx(n, "rule", amount="1000") for n in range(2)]
    rows += [make_tx(n, "burst", ago(days=max(n - 9, 0))) for n in range(16)]
    rows += [make_tx(n, "large", amount="1" if n else "100") for n in range(12)]
    rows += [
        make_tx(n, wallet, recipient=str(n))
        for n in range(2)
        for wallet in ("a", "B", "unlisted")
    ]
    check(
        "wallet_triage",
        [
            ("rule", 1, False, 0, 0, 1),
            ("burst", 0, True, 0, 0, 2),
            ("large", 0, False, 1, 0, 3),
            ("B", 0, False, 0, 1, 4),
            ("a", 0, False, 0, 1, 5),
        ],
        alert_thresholds=[(VOLUME, 1, 1999.0)],
        watched_wallets=make_watchlist("rule", "burst", "large", "a", "a", "B", "calm"),
        wallet_transactions=[*rows, make_tx(1, "calm")],
    )


def test_burst_activity_24h(check):
    hours_ago = {
        "at": [0, 24, 25, 30, 40, 50, 168],
        "above": [24, 25, 168, 169],
        "new": [0, -1],
    }
    rows = [
        make_tx(n, wallet, ago(hours=n), None)
        for wallet in hours_ago
        for n in hours_ago[wallet]
    ]
    expected = [("above", 1, 3, 3 / 7), ("new", 1, 1, 1 / 7)]
    check("burst_activity_24h", expected, wallet_transactions=rows)


def test_load_audit(check):
    overflow_record = record(hash="t2", amount="1e40")
    first_pull = make_pull(
        record(),
        record(),
        record(hash="stored"),
        None,
        overflow_record,
        time=ago(hours=1),
    )
    files = [
        first_pull,
        make_pull(record(), record(hash="t2")),
        make_pull(wallet="B"),
        ("bad name", "[1]"),
    ]
    file_metrics = [
        (True, 5, 1, 1, 1, 2),
        (True, 2, 0, 0, 1, 1),
        (True, *[0] * 5),
        (False, *[0] * 5),
    ]
    expected = [
        (file_name, *metrics) for (file_name, _), metrics in zip(files, file_metrics)
    ]
    rows = [make_tx("stored"), make_tx("t1", "B")]
    check("load_audit", expected, raw_pulls=files, wallet_transactions=rows)


def test_reconciliation(check):
    records = [
        *(
            structured("latest", "2", ago(hours=1), 9),
            structured("latest", "1.000000004", NOW, 0),
        ),
        structured("zero", "0", position=1, token=""),
        structured("changed", "2", position=2, time=ago(hours=1), token=None),
        structured("elsewhere", position=3),
        structured("skipped", "many", position=4),
    ]
    rows = [
        make_tx("latest"),
        make_tx("zero", amount=None, token=None),
        make_tx("changed"),
        make_tx("elsewhere", "B"),
    ]
    check(
        "reconcile_structured_with_table",
        [
            ("latest", "A", "equal", None),
            ("zero", "A", "equal", None),
            ("changed", "A", "different", "timestamp_utc,token,amount"),
            ("elsewhere", "A", "missing", None),
        ],
        structured_records=records,
        wallet_transactions=rows,
    )


def test_coverage_gaps(check):
    # Map pull time to {transaction ID: transaction time}, with all times in hours before NOW.
    pulls = {
        9: {"a": 20, "b": 18},
        8: {"c": 18},
        7: {"d": 17, "e": 16},
        6: {"e": 15, "f": 14},
    }
    records = [
        structured(tx_id, "none", ago(hours=pull_age), position, ago(hours=tx_age))
        for pull_age, tx_ages in pulls.items()
        for position, (tx_id, tx_age) in enumerate(tx_ages.items())
    ]
    expected = [("A", ago(hours=7), ago(hours=8), ago(hours=18), ago(hours=17))]
    check("pull_coverage_gaps", expected, structured_records=records)


def test_ingest_lag(check):
    lags = [-1, 600, 600.5, 7200]
    records = [
        structured(str(n), position=n, time=ago(seconds=lag))
        for n, lag in enumerate(lags)
    ]
    records += [
        structured("0", position=9, time=ago(days=9)),
        structured("0", "1", ago(days=-1)),
    ]
    expected = [
        (TODAY, 5, 4, 2, 600.0, 7200.0, 7200.0),
        (TOMORROW, 1, 0, 0, None, None, None),
    ]
    check("ingest_lag", expected, structured_records=records)


def test_revisions(check):
    observations = [("1", 3, 0), ("1", 2, 0), ("1.0", 1, 0), ("1", 1, 1)]
    records = [
        structured("t", amount, ago(hours=h), n, token=None)
        for amount, h, n in observations
    ]
    versions = [
        ("1", ago(hours=3), ago(hours=1), 2),
        ("1.0", ago(hours=1), ago(hours=1), 1),
    ]
    versions += [("1", ago(hours=1), None, 1)]
    expected = [
        ("t", "A", n, NOW, "A", "B", None, *fields)
        for n, fields in enumerate(versions, 1)
    ]
    check("transaction_revisions", expected, structured_records=records)


def test_token_transfers(check):
    def make_contract_call(tx_id, result="SUCCESS", method="transfer", **params):
        trigger_info = {
            "methodName": method,
            "contract_address": "K",
            "parameter": params,
        }
        return record(hash=tx_id, contractRet=result, trigger_info=trigger_info)

    records = [
        make_contract_call("plain", _to="R", _value="007"),
        make_contract_call("other names", _to="", to="S", value="9" * 38),
        make_contract_call("null value", _value=None, value="5"),
        make_contract_call("number", _value=5),
        *(
            make_contract_call("reverted", _value="5"),
            make_contract_call("reverted", "REVERT", _value="5"),
        ),
        make_contract_call("approval", method="approve", _value="5"),
    ]
    decoded = [("plain", "R", "7"), ("other names", "S", "9" * 38)]
    decoded += [("null value", None, None), ("number", None, None)]
    expected = [
        (tx_id, "A", "A", recipient, "K", None, units)
        for tx_id, recipient, units in decoded
    ]
    check("decode_token_transfers", expected, raw_pulls=[make_pull(*records)])


def test_fees(check):
    max_fee_cost = {"fee": 2**63 - 1, "energy_usage_total": 4}
    records = [
        record(hash="t1", contractType=31, contractRet="SUCCESS", cost=max_fee_cost),
        record(hash="t2", contractType=31, contractRet="success", cost=max_fee_cost),
        record(hash="t3", contractType="31", contractRet=0, cost={"fee": "5"}),
        record(hash="t4", ownerAddress="B", contractType=31, cost=max_fee_cost),
    ]
    files = [make_pull(*records), make_pull(record(cost={"fee": 1}), time=ago(hours=1))]
    expected = [("A", 31, 2, 1, str(2**64 - 2), "8"), ("A", None, 1, 0, "0", "0")]
    check("wallet_fees", expected, raw_pulls=files)


def test_task_reliability(check):
    runs = [
        run("SUCCEEDED", 60, 1.9),
        run("SUCCEEDED", 60, 1.9),
        run("SUCCEEDED", 45, 30),
    ]
    runs += [run("SUCCEEDED", 30), run("FAILED", 15, 99), run("SKIPPED", 0)]
    runs += [run("failed", 0, task="t")]
    expected = [
        ("S", "T", 5, 3, 1, 0.25, ago(minutes=30), 1, 30),
        ("S", "t", 1, 0, 0, *[None] * 4),
    ]
    check("task_reliability", expected, task_runs=runs)


def test_task_outages(check):
    runs = [run("FAILED", minutes) for minutes in (90, 90, 60, 45, 15)]
    runs += [run("SKIPPED", 75), run("SUCCEEDED", 45), run("CANCELLED", 0)]
    expected = [
        ("S", "T", ago(minutes=90), ago(minutes=60), 2, ago(minutes=45)),
        ("S", "T", ago(minutes=15), ago(minutes=15), 1, None),
    ]
    check("task_outages", expected, task_runs=runs)


def test_failed_run_queries(check):
    runs = [run("FAILED", 0, query="q", code="007")] * 2 + [
        run("SUCCEEDED", 0, query="q")
    ]
    check(
        "failed_run_queries",
        [
            ("S", "T", NOW, "q", True, "small", "call x()", "007", "broke"),
            ("S", "T", NOW, "Q", False, None, None, None, None),
            ("S", "T", NOW, None, False, None, None, None, "own"),
        ],
        task_runs=[*runs, run("FAILED", 0, query="Q"), run("FAILED", 0, message="own")],
        query_log=[
            ("q", "user", "small", NOW, NOW, "FAIL", "042", "broke", "call x()")
        ],
    )


SCHEDULES = [
    ("T", "S", ago(minutes=100), 20, "started"),
    ("T", "S", ago(minutes=50), 20, "suspended"),
    ("T", "S", ago(minutes=30), 15, "started"),
    ("T", "S", ago(minutes=-5), 1, "started"),
    ("no interval", "S", ago(days=1), 0, "started"),
    ("planned", "S", JUST_AFTER, 15, "started"),
]
SCHEDULED_RUNS = {
    "task_schedules": SCHEDULES,
    "older_task_runs": [run("FAILED", 80)[:5]] * 2,
    "task_runs": [
        run("SKIPPED", 40),
        run("SCHEDULED", 0),
        run("SCHEDULED", -1, task="by hand"),
    ],
}


def test_task_inventory(check):
    expected = [
        ("S", "T", "started", 15, ago(minutes=30), True, NOW, ago(minutes=-15)),
        ("S", "no interval", "started", 0, ago(days=1), True, None, None),
        ("S", "planned", None, None, None, False, None, None),
        ("S", "by hand", None, None, None, False, None, None),
    ]
    check("task_inventory", expected, **SCHEDULED_RUNS)


def test_missed_runs(check):
    expected = [
        ("S", "T", ago(minutes=100), 20, None),
        ("S", "T", ago(minutes=60), 20, ago(minutes=80)),
        ("S", "T", ago(minutes=30), 15, ago(minutes=40)),
        ("S", "T", ago(minutes=15), 15, ago(minutes=40)),
    ]
    check("missed_task_runs", expected, **SCHEDULED_RUNS)


def test_row_count_and_transfer_mismatches(check):
    rows = [
        make_tx(1),
        make_tx(1, "B"),
        make_tx(2),
        make_tx(2, "B", amount=None),
        make_tx(2, "C", token="usdt"),
        make_tx(3),
    ]
    check("transaction_row_count", [(6,)], wallet_transactions=rows)
    check(
        "transfer_disagreements", [("2", 3, "token,amount")], wallet_transactions=rows
    )
