"""Shared helpers for transaction feature engineering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, log1p, rint, zeroifnull

# UTC hours before this one count as night.
NIGHT_END_HOUR = 6


def log_amount() -> Column:
    """Log-transform the absolute amount, since amounts span twenty orders of magnitude."""
    return log1p(F.abs(col("amount").cast("double")))


def is_incoming() -> Column:
    return col("to_address").eqNullSafe(col("observed_wallet"))


def is_at_night() -> Column:
    return hour("timestamp_utc") < NIGHT_END_HOUR


def share(condition: Column) -> Column:
    """Return the fraction of a group's rows for which the condition is true."""
    return count_if(condition) / count("*")


def fill_and_round(feature: Column) -> Column:
    """Fill nulls with zero and round to six decimals to remove noise from summation order."""
    return rint(zeroifnull(feature) * 1e6) / 1e6


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``keys``, so that a seeded estimator samples reproducibly."""
    partition_count = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(partition_count, *keys).sortWithinPartitions(*keys)
