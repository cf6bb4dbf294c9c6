"""Replay recorded pulls through the service to see what it would have reported and when."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from ledgerwatch.functions.times import at
from ledgerwatch.jobs.archive import read_archive
from ledgerwatch.jobs.cycle import summarize_cycle
from ledgerwatch.operators.pulls import with_pull_identity
from ledgerwatch.sources.dataset import stream_pulls
from ledgerwatch.storage.scratch import PARQUET_CODEC
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming.service import Watchlist, run_service_cycle


def simulate_service_cycles(
    warehouse: Warehouse,
    pulls: DataFrame,
    watchlist: Watchlist,
    cycle_times: Sequence[datetime],
) -> DataFrame:
    """Restart the service at each cycle time and return a summary per wallet and cycle.

    ``cycle_times`` must be ascending. Each file is delivered in the first cycle at or after its
    pull time, or in the last cycle if there is none.
    """
    inbox, reports = f"{warehouse.root}/inbox", []
    eligible_cycles = (
        when(col("pulled_at") <= at(time), at(time)) for time in cycle_times
    )
    arrival_time = coalesce(*eligible_cycles, at(cycle_times[-1]))
    for time in cycle_times:
        cycle_pulls = (
            with_pull_identity(pulls)
            .filter(arrival_time == at(time))
            .select(pulls.columns)
        )
        cycle_pulls.write.parquet(
            f"{inbox}/raw_pulls.parquet", "append", compression=PARQUET_CODEC
        )
        result = run_service_cycle(
            warehouse, stream_pulls(warehouse.spark, inbox), watchlist, time
        )
        summary = summarize_cycle(warehouse, result)
        reports.append(
            summary.join(
                _count_stored_records(warehouse), "observed_wallet", "left"
            ).select(
                at(time).alias("cycle_time"),
                "observed_wallet",
                zeroifnull("archived_records").alias("archived_records"),
                zeroifnull("rejected_records").alias("rejected_records"),
                *summary.drop("observed_wallet").columns,
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _count_stored_records(warehouse: Warehouse) -> DataFrame:
    """Count archived and quarantined records per wallet."""
    archived = read_archive(warehouse).select("observed_wallet", "record_count")
    rejected = with_pull_identity(
        warehouse.quarantine.read().filter(col("stage") != "file")
    )
    return (
        archived.unionByName(
            rejected.select("observed_wallet", "reason"), allowMissingColumns=True
        )
        .groupBy("observed_wallet")
        .agg(
            F.sum("record_count").alias("archived_records"),
            count("reason").alias("rejected_records"),
        )
    )
