"""Analyze wallet inflows, outflows and transfers between wallets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from ledgerwatch.functions.amounts import (
    is_at_least_percent,
    negate_exact,
    zero_if_null,
)
from ledgerwatch.functions.times import to_utc_date, in_lookback_window
from ledgerwatch.operators.watchlist import distinct_wallets
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.joins import semi_join_on_keys
from ledgerwatch.scaling.skew import KeySkew, join_lookup
from ledgerwatch.storage.scratch import materialize, materialize_with_count


def deduplicate_transfers(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``tx_id``, keeping the row with the smallest ``observed_wallet``."""
    canonical_row = min_by(struct(*columns), "observed_wallet").alias("chosen")
    return transactions.groupBy("tx_id").agg(canonical_row).select("tx_id", "chosen.*")


def compute_net_flows(transactions: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and cumulative net flow per wallet and token."""
    wallet = col("observed_wallet")
    amount = col("amount")
    is_incoming = col("to_address").eqNullSafe(wallet)
    is_outgoing = col("from_address").eqNullSafe(wallet)
    signed_amount = when(~is_outgoing, amount).when(~is_incoming, negate_exact(amount))
    cumulative_window = Window.partitionBy("observed_wallet", "token").orderBy(
        "flow_date"
    )
    return (
        transactions.filter(amount.isNotNull() & (is_incoming | is_outgoing))
        .groupBy(
            "observed_wallet", "token", to_utc_date("timestamp_utc").alias("flow_date")
        )
        .agg(
            zero_if_null(F.sum(when(is_incoming, amount))).alias("inflow"),
            zero_if_null(F.sum(when(is_outgoing, amount))).alias("outflow"),
            F.sum(signed_amount).alias("net"),
        )
        .withColumn("running_net", zero_if_null(F.sum("net").over(cumulative_window)))
        .drop("net")
    )


def find_transfers_between_watched_wallets(
    transactions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Aggregate transfers between watched wallets, including how many both parties recorded.

    The first scan finds transaction IDs with any row between watched wallets, and the second
    fetches all rows for those IDs. Only those rows are shuffled.
    """
    address_cols = ("from_address", "to_address")
    watched, watched_count = materialize_with_count(distinct_wallets(watchlist))

    def filter_between_watched(df: DataFrame) -> DataFrame:
        for address_col in address_cols:
            df = join_lookup(
                df,
                watched.toDF(address_col),
                address_col,
                ["tx_id"],
                "left_semi",
                watched_count,
            )
        return df.filter(col("from_address") != col("to_address"))

    candidate_ids, id_count = materialize_with_count(
        filter_between_watched(transactions).select("tx_id").distinct()
    )
    candidates = materialize(semi_join_on_keys(transactions, candidate_ids, id_count))
    transfers = filter_between_watched(
        deduplicate_transfers(
            candidates, *address_cols, "token", "amount", "timestamp_utc"
        )
    )
    for address_col in address_cols:
        observed_flags = candidates.select(
            "tx_id",
            col("observed_wallet").alias(address_col),
            lit(True).alias(f"{address_col}_has_it"),
        )
        transfers = transfers.join(observed_flags, ["tx_id", address_col], "left")
    return transfers.groupBy(*address_cols, "token").agg(
        count("*").alias("transfers"),
        F.sum("amount").alias("volume"),
        F.max("timestamp_utc").alias("last_tx"),
        count_if(col("from_address_has_it") & col("to_address_has_it")).alias(
            "seen_by_both"
        ),
    )


def compute_token_volume(transactions: DataFrame) -> DataFrame:
    """Compute daily transfers, distinct senders, volume and seven-day rolling volume per token."""
    rolling_window = (
        Window.partitionBy("token").orderBy(unix_date("tx_date")).rangeBetween(-6, 0)
    )
    return (
        deduplicate_transfers(
            transactions, "token", "timestamp_utc", "from_address", "amount"
        )
        .groupBy("token", to_utc_date("timestamp_utc").alias("tx_date"))
        .agg(
            count("*").alias("transfers"),
            count_distinct("from_address").alias("senders"),
            zero_if_null(F.sum("amount")).alias("volume"),
        )
        .withColumn("volume_7d", F.sum("volume").over(rolling_window))
    )


def detect_pass_throughs(
    transactions: DataFrame, hours: int = 1, min_percent: int = 90
) -> DataFrame:
    """Find transfers that forward at least ``min_percent`` of the latest inflow within ``hours``.

    Incoming and outgoing transfers are sorted together to perform an as-of join, so each outgoing
    transfer is matched only to the latest incoming transfer before it.
    """

    def with_latest_incoming(df: DataFrame, groups: Groups) -> DataFrame:
        incoming_transfer = when(
            col("incoming"), struct("timestamp_utc", "tx_id", "amount")
        )
        # Outgoing transfers sort first on timestamp ties, so they match only strictly earlier rows.
        order_by = ["timestamp_utc", "incoming", "tx_id"]
        return groups.running(
            df, order_by, receipt=RunningAggregate(F.max, incoming_transfer)
        )

    is_incoming = col("to_address") == col("observed_wallet")
    is_outgoing = col("from_address") == col("observed_wallet")
    amount = col("amount")
    received_amount = col("receipt.amount")
    transfers = transactions.filter(
        (amount > 0) & col("token").isNotNull() & (is_incoming != is_outgoing)
    )
    transfers = transfers.select(
        "observed_wallet",
        "token",
        "timestamp_utc",
        "tx_id",
        "amount",
        is_incoming.alias("incoming"),
    )
    return (
        KeySkew.measure(transfers, "observed_wallet", "token")
        .per_group(transfers, with_latest_incoming)
        .filter(
            ~col("incoming")
            & in_lookback_window("receipt.timestamp_utc", "timestamp_utc", hours=hours)
        )
        .filter(
            (amount <= received_amount)
            & is_at_least_percent(amount, received_amount, min_percent)
        )
        .select(
            col("observed_wallet").alias("wallet"),
            "token",
            col("tx_id").alias("out_tx_id"),
            col("timestamp_utc").alias("out_time"),
            amount.alias("out_amount"),
            col("receipt.tx_id").alias("in_tx_id"),
            col("receipt.timestamp_utc").alias("in_time"),
            received_amount.alias("in_amount"),
        )
    )
