"""JSON exports for downstream systems: one folder of JSON Lines files per run."""

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgerwatch.functions.json_values import UNLIMITED_LENGTH_OPTIONS
from ledgerwatch.storage.files import Location, WorkFolder
from ledgerwatch.storage.table import create_empty_df

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    **UNLIMITED_LENGTH_OPTIONS,
}

MAX_PLAIN_RECORDS_SETTING = "spark.ledgerwatch.maxPlainExportRecords"
DEFAULT_MAX_PLAIN_RECORDS = 100_000


def export_json(
    df: DataFrame, folder: str, name: str, source_count: int = 0
) -> str | None:
    """Write ``df`` to ``folder/name`` and return the path, or ``None`` if there is nothing to export.

    The export is published atomically. A rerun never overwrites an existing export, because
    consumers may already have read it. See ``write_json`` for ``source_count``.
    """
    spark = df.sparkSession
    target = Location(spark, f"{folder}/{name}")
    if target.exists():
        return str(target)
    # Count rows during the staging write to avoid evaluating the DataFrame again to check for rows.
    with WorkFolder(spark, posixpath.dirname(folder.rstrip("/")) or ".") as work_folder:
        staging_folder = work_folder / name
        if not write_json(df, staging_folder, source_count):
            return None
        staging_folder.publish_as(target)
    return str(target)


def write_json(df: DataFrame, folder: Location, source_count: int = 0) -> int:
    """Write JSON Lines files to a folder and return the row count.

    ``source_count`` is the number of source records that ``df`` was derived from. The output is
    gzipped if that exceeds the configured threshold.
    """
    max_plain_records = df.sparkSession.conf.get(
        MAX_PLAIN_RECORDS_SETTING, str(DEFAULT_MAX_PLAIN_RECORDS)
    )
    codec = "gzip" if source_count > int(max_plain_records) else None
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("append").options(**JSON_OPTIONS).json(
        str(folder), compression=codec
    )
    return observation.get["rows"]


def read_export(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a path returned by ``export_json``, or return an empty DataFrame if it is ``None``."""
    if path is None:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)
