"""Identify each wallet's new and top counterparties."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, nullif, row_number, struct, when

from ledgerwatch.functions.amounts import zero_if_null
from ledgerwatch.functions.times import at, in_lookback_window
from ledgerwatch.scaling.joins import join_null_safe

LOOKBACK_DAYS = 30


def counterparty() -> Column:
    """Return the counterparty address, or null if there is none or the wallet is neither party."""
    wallet = col("observed_wallet")
    sender = col("from_address")
    recipient = col("to_address")
    other_party = when(sender == wallet, recipient).when(recipient == wallet, sender)
    return nullif(other_party, wallet)


def to_transfers(transactions: DataFrame) -> DataFrame:
    """Project transactions to the new-counterparty output schema."""
    return transactions.select(
        col("observed_wallet").alias("wallet"),
        "to_address",
        col("tx_id").alias("transaction_id"),
        "timestamp_utc",
        "amount",
    )


def first_transfers(transfers: DataFrame) -> DataFrame:
    """Return the earliest transfer per wallet and recipient. Null recipients form one group."""
    earliest = F.min(struct("timestamp_utc", "transaction_id", "amount")).alias("first")
    first_per_pair = transfers.groupBy("wallet", "to_address").agg(earliest)
    return first_per_pair.select(
        "wallet",
        "to_address",
        "first.transaction_id",
        "first.timestamp_utc",
        "first.amount",
    )


def get_first_transfers(transfers: DataFrame) -> DataFrame:
    """Return the ID of each wallet's earliest transfer, which has no baseline to deviate from."""
    earliest = F.min(struct("timestamp_utc", "transaction_id"))
    return transfers.groupBy("wallet").agg(
        earliest["transaction_id"].alias("transaction_id")
    )


def new_counterparties(
    transactions: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    all_history: bool = False,
    by_wallet: bool = False,
) -> DataFrame:
    """Return first transfers to a recipient in the window (first ever, with ``all_history``).

    Set ``by_wallet`` to avoid a shuffle if the input is already partitioned by wallet.
    """
    in_period = in_lookback_window("timestamp_utc", as_of, days)
    history_filter = col("timestamp_utc") <= at(as_of) if all_history else in_period
    first_per_pair = first_transfers(to_transfers(transactions.filter(history_filter)))
    if by_wallet:
        earliest = F.min(struct("timestamp_utc", "transaction_id"))
        with_earliest = first_per_pair.withColumn(
            "opening", earliest.over(Window.partitionBy("wallet"))
        )
        is_earliest = col("transaction_id").eqNullSafe(col("opening.transaction_id"))
        return with_earliest.filter(~is_earliest & in_period).drop("opening")
    # Including the ID in the join key distributes a skewed wallet's recipients across tasks. A
    # null-safe join adds no filter to either side, so both share one scan and one shuffle.
    join_keys = ["wallet", "transaction_id"]
    return join_null_safe(
        first_per_pair, get_first_transfers(first_per_pair), join_keys, "left_anti"
    ).filter(in_period)


def top_counterparties(
    transactions: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS, top_n: int = 5
) -> DataFrame:
    """Return each wallet's top counterparties by volume, with their share of its transfer count."""
    transfers = (
        transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
        .select("observed_wallet", counterparty().alias("counterparty"), "amount")
        .dropna(subset=["counterparty"])
    )
    totals = transfers.groupBy("observed_wallet").agg(count("*").alias("all_tx"))
    # Spark applies the rank limit within each task before shuffling by wallet.
    volume_window = Window.partitionBy("observed_wallet").orderBy(
        desc("volume"), "counterparty"
    )
    return (
        transfers.groupBy("observed_wallet", "counterparty")
        .agg(
            count("*").alias("tx_count"), zero_if_null(F.sum("amount")).alias("volume")
        )
        .withColumn("volume_rank", row_number().over(volume_window))
        .filter(col("volume_rank") <= top_n)
        .join(totals, "observed_wallet")
        .select(
            "observed_wallet",
            "volume_rank",
            "counterparty",
            "tx_count",
            "volume",
            (col("tx_count") / col("all_tx")).alias("tx_share"),
        )
    )
