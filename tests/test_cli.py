from pathlib import Path

import pytest

from ledgerwatch import cli
from ledgerwatch.plans.catalog import get_all_queries
from ledgerwatch.streaming.findings import LIMITS_SCHEMA
from tests.support import (
    NOW,
    ago,
    read_json_lines,
    write_landing_files,
    make_pull,
    record,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return run_command


def test_end_to_end_from_landing_files_to_alert_export(run, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing", make_pull(record(amount="600000000000"))
    )
    watchlist = tmp_path / "wallets.csv"
    watchlist.write_text("wallet\nA\n")
    common_args = [
        "--warehouse",
        tmp_path / "first",
        "--as-of",
        "2025-03-31T13:00-05:00",
    ]
    run("setup", *common_args)
    run("cycle", *common_args, "--landing", landing_dir, "--watchlist", watchlist)
    (alert,) = read_json_lines(tmp_path / "first/out/alerts/alerts_20250331T180000Z")
    assert (alert["RULE"], alert["VALUE"]) == ("Transaction Volume Rule - 7d", 600000)

    write_landing_files(
        landing_dir, make_pull(record(hash="t2", amount="0"), None, time=ago(hours=1))
    )
    run(
        "service",
        *common_args,
        "--landing",
        landing_dir,
        "--watchlist",
        watchlist,
        "--once",
    )
    for export_type in ("raw", "structured"):
        exports = (tmp_path / "first/out" / export_type).iterdir()
        assert [len(read_json_lines(export)) for export in exports] == [1, 1]

    common_args = ["--warehouse", tmp_path / "second", "--as-of", NOW]
    run("load", *common_args, "--records", tmp_path / "first/out/structured/*")
    assert "600000.00000000" in run(
        "sql", *common_args, "SELECT vol_7d FROM wallet_metrics_7d"
    )


def test_stream_restart_preserves_stored_limits(run, spark, warehouse, odd_dir):
    common_args = ["--warehouse", warehouse.root, "--data", odd_dir, "--once"]
    run("stream", "large_arrivals", *common_args, "--as-of", NOW)
    run("stream", "large_arrivals", *common_args)
    assert warehouse.table("amount_limits", LIMITS_SCHEMA).last_run() == NOW.isoformat()
    assert run("unused-folders", "--warehouse", warehouse.root) == ""


def test_query_uses_as_of_timestamp(run, spark, odd_dir, tmp_path):
    output = tmp_path / "result"
    run(
        "query",
        "dashboard_kpis",
        "--data",
        odd_dir,
        "--as-of",
        "2030-01-01",
        "--output",
        output,
    )
    assert spark.read.parquet(str(output)).collect() == [(0, 0, 0)]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in query_docs] == []
