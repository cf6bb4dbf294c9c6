"""Exact row numbers and percentiles without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from ledgerwatch.scaling.groups import Groups, SortOrder, RunningAggregate
from ledgerwatch.scaling.skew import KeySkew
from ledgerwatch.storage.scratch import materialize, materialize_with_count


def with_global_row_number(
    rows: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, starting at ``first``.

    Each sorted partition is numbered locally, then offset by the sizes of the preceding partitions.
    The indexed rows are materialized first, so a task retry can't change the numbering.
    """
    indexed = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = first - min_row_id
        first += row_count
    row_number = col("_place") + lit(offsets)[col("_slice")]
    return indexed.withColumn(output_col, row_number).drop("_slice", "_place")


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute each group's cumulative distribution of non-null values, for use with ``percentile``.

    Each distinct ``value`` has its frequency (``rows``), inclusive cumulative count
    (``rows_up_to``) and group total (``group_rows``).
    """

    def add_cumulative_counts(counts: DataFrame, groups: Groups) -> DataFrame:
        with_totals = groups.totals(counts, group_rows=F.sum("rows"))
        return groups.running(
            with_totals, ["value"], rows_up_to=RunningAggregate(F.sum, col("rows"))
        )

    counts, distinct_count = materialize_with_count(
        rows.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(count("*").alias("rows"))
    )
    return KeySkew.measure(counts, *keys, row_count=distinct_count).per_group(
        counts, add_cumulative_counts
    )


def percentile(percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``compute_distribution``.

    It selects the value at rank ``ceil(n * percent / 100)``.
    """
    reaches_rank = col("rows_up_to") * 100 >= col("group_rows") * percent
    return F.min(when(reaches_rank, col("value")))


def median() -> Column:
    """Return a median aggregate over the output of ``compute_distribution``.

    For an even row count, it averages the two middle values.
    """
    upper_median = F.min(when(col("rows_up_to") * 2 > col("group_rows"), col("value")))
    return (percentile(50) + upper_median) / 2
