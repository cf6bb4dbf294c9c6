"""Ingestion queries: read, validate and load pulls, and audit the loads."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.amounts import parse_decimal
from ledgerwatch.functions.times import format_file_timestamp
from ledgerwatch.jobs import cycle
from ledgerwatch.operators import load_checks, normalize, record_details
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_pulls, read_table
from ledgerwatch.storage.exports import read_export
from ledgerwatch.storage.warehouse import Warehouse


def _read_parsed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parse_pulls(read_pulls(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, inserted and updated records per file."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return load_checks.load_audit(_read_parsed_pulls(spark, data_dir), transactions)


def reconcile_structured_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify structured records that are missing from or differ from the transactions table."""
    records = read_table(spark, data_dir, "structured_records")
    return load_checks.reconcile_records(
        records, read_table(spark, data_dir, "wallet_transactions")
    )


def transaction_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the transactions table."""
    return load_checks.row_count(read_table(spark, data_dir, "wallet_transactions"))


def transfer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose rows conflict across wallets, with the mismatched columns."""
    return load_checks.find_conflicting_transfers(
        read_table(spark, data_dir, "wallet_transactions")
    )


def pull_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between a wallet's pulls in which transactions may have been missed."""
    return load_checks.find_coverage_gaps(
        read_table(spark, data_dir, "structured_records")
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of new records and their ingestion lag."""
    return load_checks.ingest_lag(read_table(spark, data_dir, "structured_records"))


def transaction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's version history, which upserts do not preserve."""
    return load_checks.build_version_history(
        read_table(spark, data_dir, "structured_records")
    )


def decode_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the actual recipient, token and value from token contract calls."""
    return record_details.extract_token_transfers(_read_parsed_pulls(spark, data_dir))


def wallet_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fees, energy and failed calls per wallet and transaction type."""
    return record_details.wallet_fees(_read_parsed_pulls(spark, data_dir))
