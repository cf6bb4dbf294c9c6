"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.sources.landing import (
    PullSource,
    create_file_stream_reader,
    read_landing_folder,
    stream_landing_folder,
)
from ledgerwatch.storage.files import Location

TABLE_SCHEMAS = {
    "raw_pulls": schemas.RAW_PULLS,
    "structured_records": schemas.STRUCTURED_RECORDS,
    "wallet_transactions": schemas.TRANSACTIONS,
    "watched_wallets": schemas.WATCHED_WALLETS,
    "alert_thresholds": schemas.ALERT_THRESHOLDS,
    "alert_log": schemas.ALERT_LOG,
    "risk_labels": schemas.RISK_LABELS,
    "task_runs": schemas.TASK_RUNS,
    "older_task_runs": schemas.OLDER_TASK_RUNS,
    "task_schedules": schemas.TASK_SCHEDULES,
    "query_log": schemas.QUERY_LOG,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into micro-batches."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # File streams require a folder or a glob. The glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_pulls(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> DataFrame:
    """Read pulls from the ``landing`` folder if it exists, otherwise from ``raw_pulls``.

    ``raw_pulls`` is repartitioned only if ``for_parsing`` is set, as only parsing justifies a shuffle.
    """
    if Location(spark, f"{data_dir}/landing").exists():
        return read_landing_folder(spark, f"{data_dir}/landing")
    pulls_df = read_table(spark, data_dir, "raw_pulls")
    return _repartition_for_parsing(pulls_df) if for_parsing else pulls_df


def stream_pulls(spark: SparkSession, data_dir: str) -> PullSource:
    """Stream pulls from the ``landing`` folder if it exists, otherwise from ``raw_pulls``."""
    if Location(spark, f"{data_dir}/landing").exists():
        return stream_landing_folder(spark, f"{data_dir}/landing")
    return PullSource(
        _repartition_for_parsing(stream_table(spark, data_dir, "raw_pulls"))
    )


def _repartition_for_parsing(pulls_df: DataFrame) -> DataFrame:
    """Repartition ``raw_pulls`` rows so that parsing uses all cores.

    JSON compresses so well in Parquet that one file split can hold gigabytes of it, and shuffling
    that text is much cheaper than parsing it.
    """
    spark = pulls_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pulls_df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "file_name"
    )
