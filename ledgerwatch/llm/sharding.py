"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot round-robin. Slot counts differ by at most one between shards, and adding or
removing a shard moves few rows between the others.

The lookup table depends only on the shards, never on the data. Assignment is a hash and a broadcast
join, so it needs no shuffle and no Python on the executors.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.columns import get_temp_column_names

# A prime that keeps up to 655 shards balanced within 1%. Changing it reassigns all rows.
DEFAULT_SLOTS = 65_537

# Limits the broadcast size: this many integer pairs take about 100 MB on an executor.
MAX_SLOTS = 2**21


def build_lookup_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id of each slot. ``shards`` is either the ids or a count (ids from 0)."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Need at least one shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(slots % factor == 0 for factor in range(2, isqrt(slots) + 1)):
        raise ValueError(
            "The number of slots must be prime, or a shard can't reach all of them"
        )

    def permute_slots(shard: int) -> Iterator[int]:
        offset = xxh3_64_intdigest(f"first {shard}".encode())
        stride = xxh3_64_intdigest(f"stride {shard}".encode()) % (slots - 1) + 1
        return (position % slots for position in count(offset % slots, stride))

    slot_to_shard: dict[int, int] = {}
    for shard, permutation in islice(
        cycle([(shard, permute_slots(shard)) for shard in shard_ids]), slots
    ):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    *,
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` column, overwriting any existing column of that name.

    The shard depends only on ``keys``, with null treated as a regular value, so duplicate rows go
    to the same shard. Null texts and texts of any length pass through unchanged. Empty input
    produces empty output.
    """
    slot_col, shard_col = get_temp_column_names(df, "slot", "owner")
    slot_to_shard = from_json(
        lit(json.dumps(build_lookup_table(shards, slots))), "array<int>"
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(posexplode(slot_to_shard))
    row_slot = pmod(xxhash64(lit(seed), *keys), lit(slots))
    joined = df.join(
        broadcast(lookup.toDF(slot_col, shard_col)), row_slot == col(slot_col)
    )
    return joined.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def group_by_shard(
    sharded_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Repartition by shard and sort each shard by key hash. Spark splits oversized shards."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", xxhash64(*keys)
    )


def write_shards(
    sharded_df: DataFrame, path: str, keys: Sequence[str] = ("doc_id",)
) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=<id>``."""
    group_by_shard(sharded_df, keys).write.partitionBy("shard").parquet(path)
