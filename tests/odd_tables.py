"""Small synthetic input tables that consist mostly of edge cases.

The data is skewed, with a third of the rows in one wallet. It includes tied timestamps, timestamps
exactly on window boundaries, amounts that are null, zero, negative or huge, strings that are null,
empty or differ only in case, and corrupt files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwatch.sources.dataset import TABLE_SCHEMAS
from tests.support import ABSENT, NOW, NOW_MILLIS, ago, make_pull, record, make_tx

WALLETS = ["busy"] * 5 + ["A", "a", "B", "B ", "C", "D", "E", "é", "～", "\U0001f600"]
COUNTERPARTIES = [None, "", *(f"x{index}" for index in range(12))]
TOKENS = ["USDT", "USDT", "USDT", "usdt", "USDT ", "USDТ", "", None]
AMOUNTS = [
    None,
    "0",
    "9",
    "10",
    "10",
    "0.00000001",
    "-4.5",
    "75000.5",
    "123456789012345678901.5",
]

RULES = [
    ("Transaction Count Rule - 7d", 7, 12.0),
    ("Transaction Count Rule - 1d", 1, 2.0),
    ("Transaction Count Rule - instant", 0, 1.0),
    ("Transaction Count Rule - always", 2, -1.0),
    ("Transaction Count Rule - backwards", -3, 0.0),
    ("Transaction Count Rule - draft", 14, None),
    ("Transaction Volume Rule - 30d", 30, 75000.5),
    ("Transaction Volume Rule - 2d", 2, 20.0),
    ("Transaction Volume Rule - overdraft", 1, -1.0),
    ("Transaction Volume Rule - paused", None, 1.0),
    ("transaction count rule - trial", 3, 1.0),
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        with duckdb.connect() as connection:
            connection.sql(
                f"CREATE TABLE t ({schema.replace('timestamp_ntz', 'timestamp')})"
            )
            arrow_schema = connection.sql("FROM t").to_arrow_table().schema
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    watched_wallets = [*WALLETS[:-3], None, " A", "never seen"]
    return write_tables(
        folder,
        {
            "wallet_transactions": _generate_transactions(rng),
            "structured_records": _generate_structured_records(rng),
            "raw_pulls": _generate_pulls(rng),
            "watched_wallets": [
                (w, None, rng.choice(["bot", "shop", None])) for w in watched_wallets
            ],
            "alert_thresholds": RULES,
            "alert_log": _generate_alerts(rng),
            "risk_labels": [
                (f"t{n % 300}", rng.choice([True, False, None])) for n in range(400)
            ],
            "task_runs": _generate_task_runs(rng),
            "query_log": _generate_statements(rng),
            "older_task_runs": [
                ("OLD", "one", "FAILED", _generate_timestamp(rng, 4), None)
                for _ in range(9)
            ],
            "task_schedules": _generate_schedules(rng),
        },
    )


def _generate_timestamp(rng: random.Random, days: int = 45) -> datetime:
    days_ago = rng.choice([0, 1, 2, 7, 30, 37, *rng.choices(range(days), k=10)]) % days
    boundary = ago(days=days_ago, hours=rng.choice([0, 0, 1, 2, 18]))
    jitter_micros = rng.choice(
        [0, 0, 0, 1, -1, rng.randrange(-3_600_000_000, 1_800_000_000)]
    )
    return boundary + timedelta(microseconds=jitter_micros)


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = {}
    for _ in range(700):
        wallet = rng.choice(WALLETS)
        counterparty = rng.choice(WALLETS + COUNTERPARTIES)
        parties = rng.choice(
            [(wallet, counterparty), (counterparty, wallet)] * 5
            + [(counterparty, "x1")]
        )
        amount = rng.choice(
            AMOUNTS if rng.random() < 0.3 else ["9", "10", "11.25", "2", "40"]
        )
        tx_id = f"t{rng.randrange(900)}"
        time = _generate_timestamp(rng)
        token = rng.choice(TOKENS)
        for observed_wallet in (
            [wallet, counterparty]
            if counterparty in WALLETS and rng.random() < 0.5
            else [wallet]
        ):
            rows[tx_id, observed_wallet] = make_tx(
                tx_id, observed_wallet, time, amount, *parties, token
            )
    isolated_txs = [
        make_tx("only", "single", sender="single", recipient="single"),
        *(
            make_tx(f"flat{n}", "flat", ago(days=n), "0.1", "flat", "island")
            for n in range(12)
        ),
        *(
            make_tx(f"void{n}", "void", ago(days=n), None, "void", None)
            for n in range(3)
        ),
    ]
    pass_through_txs = [
        make_tx(
            f"relay{n}",
            "relay",
            _generate_timestamp(rng, 1),
            rng.choice(["9", "10", "8.99999999"]),
            *parties,
        )
        for n, parties in enumerate([("x1", "relay"), ("relay", "x2")] * 30)
    ]
    return [*rows.values(), *isolated_txs, *pass_through_txs]


def _generate_structured_records(rng: random.Random) -> list[tuple]:
    amounts = [
        "1",
        "1",
        "1",
        "1.0",
        "0",
        "0E-18",
        "3.5E-7",
        "4.2E-15",
        "1.000000025",
        "1E+30",
        "x",
    ]
    rows = {}
    for _ in range(120):
        wallet = rng.choice(WALLETS)
        pulled_at = _generate_timestamp(rng, 9)
        for position in range(rng.randrange(1, 5)):
            tx_id = rng.choice(
                ["t1", f"t{rng.randrange(900)}", f"t{rng.randrange(900)}"]
            )
            event_time = pulled_at - timedelta(seconds=rng.choice([-1, 5, 600, 600.5]))
            values = rng.choice(
                [(ago(days=3), "A", "B", None, "1")] * (tx_id == "t1")
                + [
                    (
                        event_time,
                        rng.choice(["A", ""]),
                        rng.choice(COUNTERPARTIES),
                        "",
                        rng.choice(amounts),
                    )
                ]
            )
            rows[wallet, pulled_at, position] = (
                tx_id,
                *values,
                wallet,
                pulled_at,
                position,
            )
    return list(rows.values())


def _generate_raw_record(rng: random.Random, wallet: str) -> object:
    value = rng.choice(["25", None, "9" * 78])
    parameter = rng.choice([{"_to": "C", "_value": value}, {"to": "D", "value": "7"}])
    token = {"tokenName": "name", "tokenDecimal": rng.choice(["18", None])}
    variations = {
        "hash": [ABSENT, "", None, 7],
        "transaction_id": ["t2", ""],
        "timestamp": [ABSENT, 0, "1", NOW_MILLIS * 1000, NOW_MILLIS - 86_400_001],
        "ownerAddress": [ABSENT, None, "", "B"],
        "toAddress": [ABSENT, None, ""],
        "toAddressTag": ["tag é \U0001f600"],
        "amount": [ABSENT, None, "", "0", 0, 12, "12,5"],
        "contractData": [None, {"receiver_address": "R", "amount": 3}, "text"],
        "tokenInfo": [ABSENT, None, token, token],
        "trigger_info": [None, {"methodName": "transfer", "parameter": parameter}],
        "contractType": [31, "31"],
        "cost": [{"fee": 2**62, "energy_usage_total": "5"}, {}],
    }
    fields = {
        "hash": f"t{rng.randrange(60)}",
        "ownerAddress": wallet,
        "confirmed": True,
    }
    fields["contractRet"] = rng.choice(["SUCCESS", "SUCCESS", "REVERT", 1])
    fields |= {
        name: rng.choice(variations[name]) for name in rng.sample(list(variations), 3)
    }
    return rng.choice([record(**fields)] * 30 + [None, "text", 5, [record()]])


def _generate_pulls(rng: random.Random) -> list[tuple]:
    pulls = []
    for index in range(40):
        wallet = rng.choice(WALLETS)
        records = [_generate_raw_record(rng, wallet) for _ in range(rng.randrange(16))]
        pulls.append(make_pull(*records, wallet=wallet, time=ago(minutes=10 * index)))
    name, body = make_pull(record(), time=ago(days=1))
    return [
        *pulls,
        (name, body[:-9]),
        (f"{name}.tmp", body),
        ("A_20251301T000000Z.json", body),
        ("A_20250301T000000Z.json", ""),
        ("A_20250302T000000Z.json", '{"message": "busy"}'),
    ]


def _generate_alerts(rng: random.Random) -> list[tuple]:
    rule_names = [name for name, _, _ in RULES] + ["Transaction Volume Rule - retired"]
    return [
        (
            alert_id,
            rng.choice(rule_names),
            rng.choice([*WALLETS[:9], "never seen"]),
            rng.choice(["7 days", None]),
            rng.choice([None, 1.5, 300.0]),
            rng.choice([None, 1.0]),
            rng.choice(["ALERT"] * 5 + ["OK", "alert", None]),
            _generate_timestamp(rng, 2),
        )
        for alert_id in rng.sample(range(1000), 300)
    ]


def _generate_task_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(200):
        scheduled_at = _generate_timestamp(rng, 2)
        duration = timedelta(seconds=rng.choice([0.6, 1, 59.9, rng.randrange(300)]))
        row = (
            rng.choice(["REFRESH_WALLET_METRICS", "REFRESH_WALLET_METRICS", "OTHER"]),
            rng.choice(["one", "One"]),
            rng.choice(["SUCCEEDED", "FAILED", "FAILED", "SKIPPED", "failed"]),
            scheduled_at,
            rng.choice([scheduled_at + duration, scheduled_at + duration, None]),
            rng.choice([None, "done"]),
            rng.choice([None, "q0", f"q{index}"]),
            rng.choice([None, "007"]),
            rng.choice([None, "two\nlines"]),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_statements(rng: random.Random) -> list[tuple]:
    query_texts = [
        None,
        "select 1",
        "call\nrefresh wallet\nmetrics()",
        "REFRESH__WALLET_METRICS",
    ]
    return [
        (
            f"q{n}",
            "user",
            "small",
            _generate_timestamp(rng, 1),
            NOW,
            "FAIL",
            "042",
            "broke",
            rng.choice(query_texts),
        )
        for n in range(100)
    ]


def _generate_schedules(rng: random.Random) -> list[tuple]:
    start_times = {
        ago(hours=-1),
        NOW,
        *(_generate_timestamp(rng, 3) for _ in range(12)),
    }
    states = ["started"] * 5 + ["suspended", "STARTED", None]
    return [
        (
            name,
            schema,
            start,
            rng.choice([15, 60, 60, 1440, 0, -5, None]),
            rng.choice(states),
        )
        for name in ("REFRESH_WALLET_METRICS", "OLD", "NEVER_RAN")
        for schema in ("one", "One")
        for start in rng.sample(sorted(start_times), 5)
    ]
