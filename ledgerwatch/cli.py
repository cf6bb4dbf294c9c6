"""Command-line interface with one subcommand per job, for use with cron or another scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.functions.times import as_utc, format_file_timestamp, utc_now
from ledgerwatch.jobs import archive, cycle, load, metrics, monitoring, setup
from ledgerwatch.operators.task_history import health_check
from ledgerwatch.operators.watchlist import watched_pulls
from ledgerwatch.plans.catalog import get_all_queries
from ledgerwatch.session import build_session
from ledgerwatch.sources.dataset import read_table, stream_table
from ledgerwatch.sources.landing import read_landing_folder, stream_landing_folder
from ledgerwatch.sources.watchlist import read_watchlist
from ledgerwatch.storage.exports import read_export
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming import feeds, findings, rolling, service, totals
from ledgerwatch.streaming.runner import Stream

MAX_DISPLAY_ROWS = 50

# Maps each streaming target table to its source table and the function that starts the stream.
STREAMS = {
    "transaction_feed": ("structured_records", feeds.start_transaction_feed),
    "failure_feed": ("task_runs", feeds.start_failure_feed),
    "alert_digest": ("alert_log", totals.start_alert_digest),
    "daily_trend": ("wallet_transactions", totals.start_daily_trend),
    "wallet_metrics": ("wallet_transactions", totals.start_wallet_metrics),
    "current_breaches": ("wallet_transactions", rolling.start_rule_checks),
    "current_bursts": ("wallet_transactions", rolling.start_burst_checks),
    "first_transfers": ("wallet_transactions", findings.start_counterparty_checks),
    "large_arrivals": ("wallet_transactions", findings.start_large_transaction_checks),
}

OPTIONS = {
    "--landing": {"required": True, "help": "folder of pulled JSON files"},
    "--watchlist": {
        "required": True,
        "help": "watch list in YAML, CSV, JSON or Parquet",
    },
    "--data": {"required": True, "help": "folder of input tables in Parquet"},
    "--existing": {
        "help": "folder of input tables to take transactions, rules and alerts from"
    },
    "--records": {"required": True, "help": "folder of structured records in JSON"},
    "--minutes": {
        "type": int,
        "default": service.POLLING_MINUTES,
        "help": "time between batches",
    },
    "--once": {"action": "store_true", "help": "work off what has arrived, then end"},
    "--load-only": {
        "action": "store_true",
        "help": "leave rules and exports to other jobs",
    },
    "--output": {
        "help": "new folder to write the result to in Parquet, instead of showing it"
    },
    "table": {"choices": STREAMS, "help": "the table to keep current"},
    "statement": {"help": "Spark SQL over the warehouse's tables and views"},
}


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or utc_now()


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and seed them with the default rules or existing data."""
    names = (
        ("wallet_transactions", "alert_thresholds", "alert_log")
        if args.existing
        else ()
    )
    setup.set_up(
        warehouse, *(read_table(warehouse.spark, args.existing, name) for name in names)
    )


def _run_cycle_command(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new landing files, refresh metrics, evaluate rules and export the findings."""
    watchlist = read_watchlist(warehouse.spark, args.watchlist)
    file_ledger = load.loaded_files(warehouse)
    pulls = read_landing_folder(
        warehouse.spark,
        args.landing,
        lambda files: file_ledger.unseen(watched_pulls(files, watchlist)),
    )
    cycle.run_cycle(warehouse, pulls, watchlist, _resolve_as_of(args))


def _run_stream(start: Callable[..., Stream], args: Namespace) -> None:
    if args.once:
        start(every=None).finish()
    else:
        service.keep_running(
            lambda: start(every=f"{args.minutes} minutes"), args.minutes * 60
        )


def _run_service(warehouse: Warehouse, args: Namespace) -> None:
    """Run a cycle immediately and then on a schedule, resuming after a shutdown or failure."""
    source = stream_landing_folder(warehouse.spark, args.landing)
    inputs = warehouse, source, partial(read_watchlist, warehouse.spark, args.watchlist)
    if not args.once:
        service.serve(
            *inputs,
            args.minutes,
            lambda: _resolve_as_of(args),
            with_checks=not args.load_only,
        )
    elif args.load_only:
        service.load_arrivals(*inputs)
    else:
        service.run_service_cycle(*inputs, _resolve_as_of(args))


def _run_stream_command(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update a table as new files arrive in its source table."""
    source_table, start = STREAMS[args.table]
    start = partial(
        start, warehouse, stream_table(warehouse.spark, args.data, source_table)
    )
    if args.table == "large_arrivals":
        start = partial(start, cutoff=args.as_of)
    elif args.table in ("current_breaches", "current_bursts"):
        start = partial(start, clock=lambda: _resolve_as_of(args))
    _run_stream(start, args)


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the landing files of watchlisted wallets to the archive."""
    pulls = read_landing_folder(warehouse.spark, args.landing)
    watchlist_pulls = watched_pulls(
        pulls, read_watchlist(warehouse.spark, args.watchlist)
    )
    archive.archive_pulls(
        warehouse, watchlist_pulls, format_file_timestamp(_resolve_as_of(args))
    )


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Reprocess all archived files to restore lost rows or apply parsing fixes."""
    load.replay_archive(warehouse)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Merge structured records into the transactions table."""
    records = read_export(warehouse.spark, args.records, schemas.STRUCTURED_FILES)
    load.load_structured(
        warehouse, records, format_file_timestamp(_resolve_as_of(args))
    )


def _refresh_metrics(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the metrics table. Intended to run every 15 minutes."""
    metrics.refresh_metrics(warehouse)


def _log_failures(warehouse: Warehouse, args: Namespace) -> None:
    """Append task failures from the last two hours to the failure log. Intended to run hourly."""
    task_runs = read_table(warehouse.spark, args.data, "task_runs")
    monitoring.log_failures(warehouse, task_runs, _resolve_as_of(args))


def _health_check(warehouse: Warehouse, args: Namespace) -> None:
    """Show the refresh task's latest runs and queries, and the size of the transactions table."""
    logs = (
        read_table(warehouse.spark, args.data, name)
        for name in ("task_runs", "query_log")
    )
    _write_or_show(
        health_check(*logs, warehouse.transactions.read(), _resolve_as_of(args)), args
    )


def _run_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse's tables and views."""
    setup.open_warehouse(warehouse.spark, warehouse.root, args.as_of)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _list_unused_paths(warehouse: Warehouse, args: Namespace) -> None:
    """List directories and files that no table references, for cleanup by a retention policy."""
    for path in warehouse.unused_folders():
        print(path)


def _make_as_of_command(job: Callable[[Warehouse, datetime], object]) -> Callable:
    def command(warehouse: Warehouse, args: Namespace) -> None:
        job(warehouse, _resolve_as_of(args))

    command.__doc__ = job.__doc__
    return command


WAREHOUSE_COMMANDS = {
    "setup": (_setup, "--existing"),
    "cycle": (_run_cycle_command, "--landing", "--watchlist"),
    "service": (
        _run_service,
        "--landing",
        "--watchlist",
        "--minutes",
        "--once",
        "--load-only",
    ),
    "stream": (_run_stream_command, "table", "--data", "--minutes", "--once"),
    "archive": (_archive, "--landing", "--watchlist"),
    "replay": (_replay,),
    "load": (_load, "--records"),
    "refresh-metrics": (_refresh_metrics,),
    "snapshot-metrics": (_make_as_of_command(metrics.append_snapshot),),
    "backfill-metrics": (_make_as_of_command(metrics.backfill_snapshots),),
    "check-rules": (_make_as_of_command(monitoring.check_rules),),
    "export-alerts": (_make_as_of_command(monitoring.export_alerts),),
    "detect-anomalies": (_make_as_of_command(monitoring.report_anomalies),),
    "refresh-dashboard": (_make_as_of_command(monitoring.refresh_dashboard),),
    "log-failures": (_log_failures, "--data"),
    "health-check": (_health_check, "--data", "--output"),
    "sql": (_run_sql, "statement", "--output"),
    "unused-folders": (_list_unused_paths,),
}


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = get_all_queries()[args.name]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    _write_or_show(
        query(spark, args.data, **({"as_of": args.as_of} if use_as_of else {})), args
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=70)


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerwatch", description="Monitor wallets on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="ISO time to take as the present; UTC if bare",
    )
    for name, (handler, *options) in WAREHOUSE_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), parents=[as_of_parser]
        )
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--keep-raw", action="store_true", help="store original records too"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query", help=_get_doc_summary(_run_query), parents=[as_of_parser]
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the command list"
    )
    for option in ("--data", "--output"):
        query_parser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
    elif args.command == "query":
        _run_query(build_session(), args)
    else:
        handler, *_ = WAREHOUSE_COMMANDS[args.command]
        handler(Warehouse(build_session(), args.warehouse, args.keep_raw), args)
