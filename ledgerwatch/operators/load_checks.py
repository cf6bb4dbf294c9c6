"""Ingestion quality checks for loaded, missing, late-arriving and overwritten records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    min_by,
    struct,
    when,
)

from ledgerwatch.functions.times import to_utc_date, elapsed_seconds
from ledgerwatch.operators.merge import (
    MERGE_KEY,
    RECORD_KEY,
    VALUE_COLUMNS,
    WRITE_ORDER_COLUMNS,
    to_transaction_rows,
)
from ledgerwatch.operators.normalize import get_valid_records
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.ranks import compute_distribution, percentile
from ledgerwatch.scaling.skew import KeySkew
from ledgerwatch.storage.scratch import materialize

POLLING_SECONDS = 600


def load_audit(parsed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the records a load would reject, insert and update for each file."""
    outcomes = materialize(
        parsed.select(
            "file_name",
            "readable",
            "stage",
            "reason",
            *RECORD_KEY,
            *WRITE_ORDER_COLUMNS,
        )
    )
    existing_keys = transactions.select(
        col("tx_id").alias("transaction_id"), "observed_wallet"
    )
    insert_counts = (
        get_valid_records(outcomes)
        .groupBy(*RECORD_KEY)
        .agg(min_by("file_name", "pulled_at").alias("file_name"))
        .join(existing_keys, list(RECORD_KEY), "left_anti")
        .groupBy("file_name")
        .agg(count("*").alias("inserted"))
    )
    file_stats = outcomes.groupBy("file_name").agg(
        bool_or("readable").alias("readable"),
        count("record_pos").alias("record_count"),
        count_if(col("stage") == "parse").alias("parse_rejects"),
        count_if(col("stage") == "load").alias("load_rejects"),
    )
    loaded_count = col("record_count") - col("parse_rejects") - col("load_rejects")
    return (
        file_stats.join(insert_counts, "file_name", "left")
        .fillna({"inserted": 0})
        .withColumn("updated", loaded_count - col("inserted"))
    )


def reconcile_records(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the latest structured record for each key with the transactions table."""
    target = transactions.select(*MERGE_KEY, struct(*VALUE_COLUMNS).alias("stored"))
    differing_cols = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(col(f"stored.{name}")), name)
            for name in VALUE_COLUMNS
        ),
    )
    outcome = (
        when(col("stored").isNull(), "missing")
        .when(differing_cols != "", "different")
        .otherwise("equal")
    )
    joined = to_transaction_rows(records).join(target, list(MERGE_KEY), "left")
    return joined.select(
        col("tx_id").alias("transaction_id"),
        "observed_wallet",
        outcome.alias("outcome"),
        when(outcome == "different", differing_cols).alias("differing_columns"),
    )


def find_conflicting_transfers(transactions: DataFrame) -> DataFrame:
    """Find transfers whose values differ between wallets, which indicates a stale row."""

    def get_name_if_conflicting(col_name: str) -> Column:
        # Inside a struct, null is compared like any other value.
        return when(F.min(struct(col_name)) != F.max(struct(col_name)), col_name)

    return (
        transactions.groupBy("tx_id")
        .agg(
            count("*").alias("wallets"),
            concat_ws(",", *map(get_name_if_conflicting, VALUE_COLUMNS)).alias(
                "differing_columns"
            ),
        )
        .filter(col("differing_columns") != "")
    )


def row_count(transactions: DataFrame) -> DataFrame:
    """Count the loaded rows. A transfer stored for two wallets counts twice."""
    return transactions.agg(count("*").alias("total_transactions"))


def find_coverage_gaps(records: DataFrame) -> DataFrame:
    """Find uncovered time ranges between consecutive pulls of a wallet.

    A pull returns only the latest records. If it starts after the previous one ended and shares
    no transaction with it, any transactions in between were never fetched.
    """

    def with_previous_pull(pulls: DataFrame, groups: Groups) -> DataFrame:
        previous = RunningAggregate(
            F.max, struct("pulled_at", "latest"), with_current_row=False
        )
        return groups.running(pulls, ["pulled_at"], previous=previous)

    skew = KeySkew.measure(records, "observed_wallet")
    pulls = records.groupBy("observed_wallet", "pulled_at").agg(
        F.min("timestamp_utc").alias("earliest"), F.max("timestamp_utc").alias("latest")
    )
    candidate_gaps = materialize(
        skew.per_group(pulls, with_previous_pull)
        .filter(col("earliest") > col("previous.latest"))
        .select(
            "observed_wallet",
            "pulled_at",
            col("previous.pulled_at").alias("previous_pulled_at"),
            col("previous.latest").alias("gap_start"),
            col("earliest").alias("gap_end"),
        )
    )
    # A transaction with a corrected timestamp can be in both pulls despite disjoint time ranges.
    adjacent_pulls = candidate_gaps.select(
        "observed_wallet",
        col("pulled_at").alias("later_pull"),
        explode(array("previous_pulled_at", "pulled_at")).alias("pulled_at"),
    )
    overlapping_pulls = (
        skew.join(records, adjacent_pulls, ["record_pos"], also_on=["pulled_at"])
        .groupBy("observed_wallet", "later_pull", "transaction_id")
        .agg((F.min("pulled_at") < F.max("pulled_at")).alias("in_both"))
        .filter("in_both")
        .select("observed_wallet", col("later_pull").alias("pulled_at"))
        .distinct()
    )
    return candidate_gaps.join(
        overlapping_pulls, ["observed_wallet", "pulled_at"], "left_anti"
    )


def ingest_lag(records: DataFrame, polling_seconds: int = POLLING_SECONDS) -> DataFrame:
    """Compute new record counts and ingestion lag statistics per pull date."""
    earliest_record = F.min(struct(*WRITE_ORDER_COLUMNS, "timestamp_utc"))
    first_seen = (
        records.groupBy(*RECORD_KEY)
        .agg(earliest_record.alias("first"))
        .select(
            to_utc_date("first.pulled_at").alias("pull_date"),
            elapsed_seconds("first.timestamp_utc", "first.pulled_at").alias("lag"),
        )
    )
    lag_stats = (
        compute_distribution(first_seen, ["pull_date"], col("lag"))
        .groupBy("pull_date")
        .agg(
            F.sum("rows").alias("first_sightings"),
            F.sum(when(col("value") > polling_seconds, col("rows"))).alias(
                "late_sightings"
            ),
            percentile(50).alias("lag_p50"),
            percentile(95).alias("lag_p95"),
            F.max("value").alias("lag_max"),
        )
    )
    by_date = records.groupBy(to_utc_date("pulled_at").alias("pull_date"))
    return (
        by_date.agg(count("*").alias("record_count"))
        .join(lag_stats, "pull_date", "left")
        .fillna({"first_sightings": 0, "late_sightings": 0})
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction, with validity ranges based on pull time."""

    def build_versions(df: DataFrame, groups: Groups) -> DataFrame:
        content = struct(*VALUE_COLUMNS)
        previous = RunningAggregate(
            F.max, struct(*WRITE_ORDER_COLUMNS, content.alias("content")), False
        )
        df = groups.reusable(groups.running(df, WRITE_ORDER_COLUMNS, previous=previous))
        df = df.withColumn("changed", ~content.eqNullSafe(col("previous.content")))
        change_count = RunningAggregate(F.sum, col("changed").cast("bigint"))
        df = groups.running(
            df.drop("previous"), WRITE_ORDER_COLUMNS, version_no=change_count
        )
        next_change = RunningAggregate(
            F.min, when(col("changed"), col("pulled_at")), False
        )
        return (
            groups.running(
                df, [desc(name) for name in WRITE_ORDER_COLUMNS], valid_to=next_change
            )
            .groupBy(
                *RECORD_KEY,
                col("version_no").cast("int").alias("version_no"),
                *VALUE_COLUMNS,
            )
            .agg(
                F.min("pulled_at").alias("valid_from"),
                F.max("valid_to").alias("valid_to"),
                count("*").alias("sightings"),
            )
        )

    observations = records.select(*RECORD_KEY, *WRITE_ORDER_COLUMNS, *VALUE_COLUMNS)
    return KeySkew.measure(observations, *RECORD_KEY).per_group(
        observations, build_versions
    )
