"""Last-write-wins logic for upserting structured records into the transactions table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, nullif, struct, when

from ledgerwatch.functions.amounts import is_zero_text, parse_decimal

# A transfer between two watched wallets is stored once per wallet.
MERGE_KEY = ("tx_id", "observed_wallet")
RECORD_KEY = ("transaction_id", "observed_wallet")
WRITE_ORDER_COLUMNS = ("pulled_at", "record_pos")
VALUE_COLUMNS = ("timestamp_utc", "from_address", "to_address", "token", "amount")


def has_valid_amount() -> Column:
    """Check whether a structured record's amount is numeric and fits the table's decimal type."""
    return parse_decimal(col("amount")).isNotNull()


def get_latest_records(
    records: DataFrame, value_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest ``value_cols`` per key. Duplicates are reduced before the shuffle."""
    latest = max_by(
        struct(*value_cols, *WRITE_ORDER_COLUMNS), struct(*WRITE_ORDER_COLUMNS)
    )
    return (
        records.groupBy(*RECORD_KEY)
        .agg(latest.alias("latest"))
        .select(*RECORD_KEY, "latest.*")
    )


def to_transaction_rows(
    records: DataFrame, keep_raw: bool = False, zero_as_null: bool = True
) -> DataFrame:
    """Convert structured records to one table row per key, skipping those with invalid amounts.

    Empty strings become null. With ``zero_as_null``, amounts of exactly zero also become null,
    which excludes zero-value calls from means and medians.
    """
    value_cols = [*VALUE_COLUMNS, "raw"] if keep_raw else VALUE_COLUMNS
    latest_records = get_latest_records(records.filter(has_valid_amount()), value_cols)
    amount_text = col("amount")
    cleaned_cols = {
        name: nullif(name, lit("")) for name in ("from_address", "to_address", "token")
    }
    cleaned_cols["amount"] = when(
        ~(is_zero_text(amount_text) & lit(zero_as_null)), parse_decimal(amount_text)
    )
    return latest_records.withColumns(cleaned_cols).withColumnRenamed(
        "transaction_id", "tx_id"
    )


def filter_superseded_records(updates: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Drop rows superseded by a later record in ``merge_log``, which has one row per key."""
    last_merged = merge_log.select(
        *MERGE_KEY, struct(*WRITE_ORDER_COLUMNS).alias("merged")
    )
    is_current = col("merged").isNull() | (
        struct(*WRITE_ORDER_COLUMNS) >= col("merged")
    )
    return (
        updates.join(last_merged, list(MERGE_KEY), "left")
        .filter(is_current)
        .drop("merged")
    )
