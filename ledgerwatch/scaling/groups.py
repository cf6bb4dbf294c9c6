"""Add running and total group aggregates to each row, using one or many partitions per group.

A window processes each group in a single task. ``SinglePartitionGroups`` uses plain windows for
groups known to be small, and ``MultiPartitionGroups`` gives the same results for groups of any
size. Operators are written once against their shared interface; ``KeySkew.per_group`` routes each
group to the appropriate implementation.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from ledgerwatch.scaling.joins import broadcast_if_small, join_null_safe
from ledgerwatch.storage.scratch import materialize, materialize_with_count

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """A cumulative ``F.sum``, ``F.min`` or ``F.max``, optionally excluding the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    with_current_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.with_current_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


class SinglePartitionGroups:
    """Window aggregates for groups that each fit in one task. All steps share a single shuffle."""

    def __init__(self, keys: Sequence[str]):
        self._window = Window.partitionBy(*keys)

    def running(
        self, rows: DataFrame, order_by: SortOrder, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates ordered by ``order_by``, which must be unique within a group."""
        window = self._window.orderBy(*order_by)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in columns.items()}
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the whole group to each of its rows."""
        return rows.withColumns(
            {
                name: aggregate.over(self._window)
                for name, aggregate in aggregates.items()
            }
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Return the result of ``running`` unchanged; later steps don't need it materialized."""
        return rows


class MultiPartitionGroups:
    """Distributed aggregates for groups that may be too large for one task."""

    def __init__(self, keys: Sequence[str], num_partitions: int):
        self._keys = list(keys)
        self._slices = num_partitions

    def running(
        self, rows: DataFrame, order_by: SortOrder, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates by range partitioning and carrying over preceding subtotals."""
        # Materialize so that both reads below see the same sampled partition boundaries.
        partitioned = materialize(
            rows.withColumns({name: agg.value for name, agg in columns.items()})
            .repartitionByRange(self._slices, *self._keys, *order_by)
            .withColumn("_slice", spark_partition_id())
        )
        columns = {name: agg._replace(value=col(name)) for name, agg in columns.items()}
        subtotals = partitioned.groupBy(*self._keys, "_slice").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )
        carryover_rows = SinglePartitionGroups(self._keys).running(
            subtotals.withColumn("_opening", lit(True)),
            ["_slice"],
            **{
                name: agg._replace(with_current_row=False)
                for name, agg in columns.items()
            },
        )
        with_carryover = partitioned.unionByName(
            carryover_rows, allowMissingColumns=True
        )
        return (
            SinglePartitionGroups([*self._keys, "_slice"])
            .running(with_carryover, [asc_nulls_last("_opening"), *order_by], **columns)
            .filter(col("_opening").isNull())
            .drop("_slice", "_opening")
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Compute group totals with map-side aggregation and join them back to each row."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        totals, count = materialize_with_count(
            rows.groupBy(*self._keys).agg(*agg_exprs)
        )
        return join_null_safe(
            rows.drop(*aggregates), broadcast_if_small(totals, count), self._keys
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, since each later step reads its input twice."""
        return materialize(rows)


Groups = SinglePartitionGroups | MultiPartitionGroups
