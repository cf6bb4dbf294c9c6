"""Read the landing folder, where each wallet pull arrives as one JSON file."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, replace, unix_micros, url_decode
from pyspark.sql.streaming import DataStreamReader

from ledgerwatch.schemas import RAW_PULLS
from ledgerwatch.storage.files import Location
from ledgerwatch.storage.scratch import create_scratch_folder
from ledgerwatch.storage.table import create_empty_df

READ_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


class PullSource(NamedTuple):
    """A ``stream`` of pulls and an optional reader for the ``unlisted`` files that streams skip."""

    stream: DataFrame
    unlisted: Callable[[], DataFrame] | None = None


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that ingests each new file once and splits a backlog into micro-batches."""
    # By default a stream ignores files a week older than the newest, such as restored ones.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one ``(file_name, body)`` row per file, optionally filtered by name with ``file_filter``.

    Files modified before the oldest selected file are pruned without being opened.
    """
    files_df = spark.read.load(str(folder), "text", **READ_OPTIONS)
    unlisted_df = read_unlisted_files(spark, folder)
    if file_filter is None:
        return _to_pulls(files_df).union(unlisted_df)
    mtime = unix_micros("_metadata.file_modification_time")
    listing_df = spark.read.load(str(folder), "binaryFile", **READ_OPTIONS)
    (min_mtime,) = (
        file_filter(listing_df.select(_file_name(), mtime.alias("landed")))
        .agg(F.min("landed"))
        .first()
    )
    return file_filter(
        _to_pulls(files_df.filter(mtime >= lit(min_mtime))).union(unlisted_df)
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> PullSource:
    """Stream one ``(file_name, body)`` row per file as files arrive."""
    # A batch's file list is fixed at planning time, so a file renamed afterwards would fail every
    # retry. Spark logs the missing file instead, and the next batch reads it under its new name.
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "ignoreMissingFiles", "true"
    )
    files_df = reader.load(str(folder), "text", **READ_OPTIONS)
    return PullSource(_to_pulls(files_df), lambda: read_unlisted_files(spark, folder))


def read_unlisted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files that Spark's readers skip: empty files and those treated as hidden.

    Hidden files are copied to scratch space under a visible name and read from there.
    """
    root = Location(spark, folder)
    file_sizes = dict(root.walk())
    empty_files = [
        (path.rpartition("/")[2], "") for path, size in file_sizes.items() if not size
    ]
    empty_files_df = (
        spark.createDataFrame(empty_files, RAW_PULLS)
        if empty_files
        else create_empty_df(spark, RAW_PULLS)
    )
    hidden_paths = [
        path for path, size in file_sizes.items() if size and _is_hidden_path(path)
    ]
    if not hidden_paths:
        return empty_files_df
    scratch_folder = create_scratch_folder(spark)
    for index, path in enumerate(hidden_paths):
        (root / path).copy_to(scratch_folder / f"{index}/+{path.rpartition('/')[2]}+")
    hidden_files_df = _to_pulls(
        spark.read.load(str(scratch_folder), "text", **READ_OPTIONS)
    )
    original_name = col("file_name").substr(lit(2), length("file_name") - 2)
    return empty_files_df.union(hidden_files_df.withColumn("file_name", original_name))


def _is_hidden_path(path: str) -> bool:
    return any(
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name[0] == "_" and "=" not in name)
        for name in path.split("/")
    )


def _file_name() -> Column:
    # The name is URL-encoded, but plus signs are literal and must not be decoded as spaces.
    encoded = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")


def _to_pulls(files_df: DataFrame) -> DataFrame:
    return files_df.select(_file_name(), col("value").alias("body"))
