"""Flag individual transactions as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwatch.functions.times import as_utc, at, utc_now
from ledgerwatch.operators import counterparties, large_amounts
from ledgerwatch.scaling.actions import run_together
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.schemas import AMOUNT_TYPE
from ledgerwatch.storage.scratch import materialize, materialize_with_count
from ledgerwatch.storage.upsert import find_existing_rows, stage_upsert
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming.runner import Stream, start_batches

LIMITS_SCHEMA = "wallet string, amount_limit double"

LARGE_TRANSACTIONS_SCHEMA = f"""
    wallet string, transaction_id string, timestamp_utc timestamp_ntz, amount {AMOUNT_TYPE},
    amount_limit double
"""

FIRST_TRANSFERS_SCHEMA = f"""
    wallet string, to_address string, transaction_id string, timestamp_utc timestamp_ntz,
    amount {AMOUNT_TYPE}, is_finding boolean
"""


def start_large_transaction_checks(
    warehouse: Warehouse,
    transactions: DataFrame,
    cutoff: datetime | None = None,
    every: str | None = None,
) -> Stream:
    """Append transactions after ``cutoff`` that exceed their wallet's limit to ``large_arrivals``.

    Limits are computed from the warehouse's transactions in the month up to ``cutoff`` and stored
    before the stream starts. Without a cutoff, the first start uses the current time and restarts
    reuse the stored limits.
    """
    limits_table = warehouse.table("amount_limits", LIMITS_SCHEMA)
    previous_cutoff = limits_table.last_run() and datetime.fromisoformat(
        limits_table.last_run()
    )
    cutoff = as_utc(cutoff or previous_cutoff or utc_now())
    if cutoff != previous_cutoff:
        baseline_df = warehouse.transactions.read_recent(
            cutoff, large_amounts.BASELINE_DAYS
        )
        limits_table.replace(
            large_amounts.amount_limits(baseline_df, cutoff), run=cutoff.isoformat()
        )
    limits_df = limits_table.read()
    wallet_count = limits_df.count()
    findings_table = warehouse.table("large_arrivals", LARGE_TRANSACTIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, run: str) -> None:
        joined_df = join_lookup(
            batch_df, limits_df, "wallet", ["transaction_id"], side_rows=wallet_count
        )
        findings_table.append(joined_df.filter(large_amounts.exceeds_limit()), run)

    after_cutoff_df = transactions.filter(col("timestamp_utc") > at(cutoff)).dropna(
        subset=["amount"]
    )
    transfers_df = counterparties.to_transfers(after_cutoff_df).drop("to_address")
    return Stream(
        start_batches(transfers_df, warehouse, "large_arrivals", process_batch, every),
        findings_table.read,
    )


def start_counterparty_checks(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> Stream:
    """Upsert each wallet's first transfer to every recipient into ``first_transfers``.

    All except the wallet's earliest transfer are findings. A late-arriving row can become the
    earliest for its wallet-recipient pair or its wallet, so each micro-batch re-evaluates both.
    """
    pair_keys = ["wallet", "to_address"]
    pairs_table = warehouse.table(
        "first_transfers",
        FIRST_TRANSFERS_SCHEMA,
        hash_column="wallet",
        indexed_keys=pair_keys,
    )
    # Also store each wallet's earliest transfer separately, so lookups don't scan all pairs.
    earliest_table = warehouse.table(
        "first_transfers",
        FIRST_TRANSFERS_SCHEMA,
        hash_column="wallet",
        section="openings",
    )

    def flag_findings(df: DataFrame) -> DataFrame:
        pairs_df = counterparties.first_transfers(df)
        earliest_df = counterparties.get_first_transfers(pairs_df).withColumn(
            "is_finding", lit(False)
        )
        joined_df = pairs_df.join(earliest_df, ["wallet", "transaction_id"], "left")
        return joined_df.fillna({"is_finding": True})

    def process_batch(batch_df: DataFrame, run: str) -> None:
        version, existing_pairs_df, existing_earliest_df = (
            pairs_table.version(),
            None,
            None,
        )
        if pairs_table.has_files():
            incoming_df, row_count = materialize_with_count(
                counterparties.first_transfers(batch_df)
            )
            existing_earliest_df = materialize(
                find_existing_rows(earliest_table, incoming_df, ["wallet"], row_count)
            )
            affected_pairs_df = incoming_df.union(
                existing_earliest_df.select(incoming_df.columns)
            )
            existing_pairs_df = materialize(
                find_existing_rows(
                    pairs_table, affected_pairs_df, pair_keys, 2 * row_count
                )
            )
            batch_df = incoming_df.union(existing_pairs_df.select(incoming_df.columns))
        flagged_df, row_count = materialize_with_count(flag_findings(batch_df))
        earliest_df = flagged_df.filter(~col("is_finding"))
        changes = run_together(
            warehouse.spark,
            lambda: stage_upsert(
                pairs_table, flagged_df, pair_keys, row_count, existing_pairs_df
            ),
            lambda: stage_upsert(
                earliest_table, earliest_df, ["wallet"], row_count, existing_earliest_df
            ),
        )
        pairs_table.commit(*changes, based_on=version)

    transfers_df = counterparties.to_transfers(transactions)
    query = start_batches(
        transfers_df, warehouse, "first_transfers", process_batch, every
    )
    return Stream(
        query, lambda: pairs_table.read().filter("is_finding").drop("is_finding")
    )
