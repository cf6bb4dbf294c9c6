"""Detect hot keys with too many rows for one task, and distribute them across partitions.

An exchange wallet or a token contract can account for a third of a table. Treating a key as hot
only affects partitioning, never the results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerwatch.scaling import joins
from ledgerwatch.scaling.groups import (
    Groups,
    MultiPartitionGroups,
    SinglePartitionGroups,
)
from ledgerwatch.storage.scratch import cached, get_checkpoint_folder

MAX_GROUP_ROWS_SETTING = "spark.ledgerwatch.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Maximum number of hot keys tracked individually. Beyond that, keys are hashed into this many
# buckets, and every key that shares a bucket with a hot key is treated as hot too.
MAX_BUSY_KEYS = 5_000

# Several splits per shuffle partition balance the load when splits hash to the same partition.
SPLITS_PER_PARTITION = 4

GroupTransform = Callable[[DataFrame, Groups], DataFrame]


@dataclass(frozen=True, eq=False)
class KeySkew:
    """The hot keys for a set of key columns, stored as hashes to support any key type.

    ``salts`` maps each hot hash bucket (``slot``) to its salt count: the number of tasks to
    distribute each of its keys across.
    """

    keys: tuple[str, ...]
    slot: Column
    salts: Mapping[int, int]
    pieces: int

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        *keys: str,
        row_count: int | None = None,
        counts: str | None = None,
    ) -> "KeySkew":
        """Detect hot keys by counting rows per key, or summing a pre-aggregated ``counts`` column.

        The scan is skipped if ``row_count`` is given and too small for any key to be hot.
        """
        # Only hot keys need a checkpoint folder, but fail fast rather than when a key becomes hot.
        get_checkpoint_folder(rows.sparkSession)
        conf = rows.sparkSession.conf
        max_rows = int(conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
        num_splits = SPLITS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        bucket_expr = xxhash64(*keys)
        if row_count is not None and row_count <= max_rows:
            return cls(keys, bucket_expr, {}, num_splits)
        size_expr = (F.sum(counts) if counts else F.count("*")).alias("size")
        hot_keys = (
            rows.groupBy(bucket_expr.alias("slot"))
            .agg(size_expr)
            .filter(col("size") > max_rows)
        )
        sizes = hot_keys.orderBy("size").take(MAX_BUSY_KEYS + 1)
        if len(sizes) > MAX_BUSY_KEYS:
            num_buckets = lit(max(MAX_BUSY_KEYS, 1))
            bucket_expr = pmod(bucket_expr, num_buckets)
            sizes = hot_keys.groupBy(pmod("slot", num_buckets)).max("size").collect()
        # Round up to powers of two to limit the number of distinct salt counts.
        salts = {
            bucket: min(num_splits, 2 ** (size // max_rows).bit_length())
            for bucket, size in sizes
        }
        return cls(keys, bucket_expr, salts, num_splits)

    @property
    def is_busy(self) -> Column:
        return self.slot.isin(*self.salts)

    def per_group(
        self,
        rows: DataFrame,
        compute: GroupTransform,
        compute_busy: GroupTransform | None = None,
    ) -> DataFrame:
        """Apply ``compute(rows, groups)`` to regular and hot keys separately and union the results.

        ``compute_busy`` overrides ``compute`` for hot keys, for cases where a few very large groups
        allow a cheaper algorithm.
        """
        if not self.salts:
            return compute(rows, SinglePartitionGroups(self.keys))
        regular_df = compute(
            rows.filter(~self.is_busy), SinglePartitionGroups(self.keys)
        )
        hot_groups = MultiPartitionGroups(self.keys, self.pieces)
        return regular_df.unionByName(
            (compute_busy or compute)(rows.filter(self.is_busy), hot_groups)
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join ``rows`` to a lookup table that has few rows per key.

        Rows with a hot key are salted by the hash of ``spread_by``, and the lookup rows for that
        key are replicated for every salt. Other keys are joined without salting.
        """
        join_keys = [*self.keys, *also_on]
        if not self.salts:
            return rows.join(lookup_df, join_keys, how)
        salted = self.salted(rows, spread_by)
        return salted.join(
            self.for_each_salt(lookup_df), [*join_keys, "_salt"], how
        ).drop("_salt")

    def salted(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return rows.withColumn("_salt", pmod(F.hash(*spread_by), self._salt_count()))

    def for_each_salt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_salt", explode(sequence(lit(0), self._salt_count() - 1)))

    def _salt_count(self) -> Column:
        count_expr = lit(1)
        for salt_count in set(self.salts.values()):
            buckets = [
                bucket for bucket, count in self.salts.items() if count == salt_count
            ]
            count_expr = when(self.slot.isin(buckets), salt_count).otherwise(count_expr)
        return count_expr


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    side_rows: int | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Join to a narrow lookup table with few rows per key: broadcast if small, otherwise salted.

    If ``counts`` names a lookup column with the row count per key, ``rows`` is not counted again.
    """
    if (
        lookup_df.count() if side_rows is None else side_rows
    ) <= joins.MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    skew = KeySkew.measure(lookup_df if counts else rows, key, counts=counts)
    return skew.join(rows, lookup_df, spread_by, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, spread_by: Sequence[str], side_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``join_lookup`` variant for loops, caching ``rows`` and shuffling it at most once."""
    if side_rows <= joins.MAX_BROADCAST_ROWS:
        with cached(rows):
            yield lambda lookup_df: rows.join(broadcast(lookup_df), key)
        return
    skew = KeySkew.measure(rows, key)
    join_keys = [key, "_salt"]
    partitioned = (
        skew.salted(rows, spread_by)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned):
        yield lambda lookup_df: partitioned.join(
            skew.for_each_salt(lookup_df), join_keys
        ).drop("_salt")
