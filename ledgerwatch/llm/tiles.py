"""Compare members pairwise within groups of any size, in bounded tasks without materializing pairs.

Each group is split into blocks, and a tile covers one block or a pair of blocks. Core members need
not be compared with each other, so a huge group with few non-core members needs few tiles.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import materialize_with_count

OUTPUT_BATCH_ROWS = 10_000


def assign_tiles(
    members: DataFrame, target_block_size: int, target_block_weight: int
) -> DataFrame:
    """Return one row per member and assigned ``tile``, with the member's ``side`` in that tile.

    ``members`` must be materialized and have ``group``, ``node``, ``weight`` and ``in_core``. Any
    two members of a group that aren't both core members are paired in exactly one tile: both on
    side 0, or on sides 1 and 2. Blocks hold about ``target_block_size`` members, or fewer if their
    total weight would exceed ``target_block_weight``.
    """

    def count_blocks(condition: Column) -> Column:
        count = count_if(condition)
        weight = F.sum(when(condition, col("weight")))
        return least(
            ceil(greatest(count / target_block_size, weight / target_block_weight)),
            count,
        )

    in_core = col("in_core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    group_stats, group_count = materialize_with_count(
        members.groupBy("group").agg(
            count_blocks(~in_core).alias("outer_blocks"),
            count_blocks(in_core).alias("core_blocks"),
            count_if(~in_core).alias("outsiders"),
            F.count("*").alias("size"),
        )
    )
    node_hash = xxhash64("node")
    block = col("block")
    other_block = col("other_block")
    assigned_block = when(
        in_core, outer_blocks + pmod(node_hash, core_blocks)
    ).otherwise(pmod(node_hash, outer_blocks))
    max_other_block = (
        when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    return (
        join_lookup(
            members, group_stats, "group", ["node"], "inner", group_count, "size"
        )
        .withColumn("block", assigned_block)
        .withColumn("other_block", explode(sequence(lit(0), max_other_block)))
        .where((block != other_block) | (col("outsiders") > 1))
        .select(
            xxhash64(
                "group", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            when(block == other_block, 0)
            .when(block < other_block, 1)
            .otherwise(2)
            .alias("side"),
            *members.drop("group", "weight", "in_core").columns,
        )
    )


def map_tiles(
    assignments: DataFrame,
    func: Callable[[list[dict]], Iterable[tuple | dict]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each tile, ordered by side and node.

    Most tiles have only two rows, so they are streamed rather than each sent as an Arrow table.
    """
    row_type = to_arrow_type(DataType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter("tile")))
        results = chain.from_iterable(map(func, tiles))
        while output_rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    partitioned = assignments.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return partitioned.mapInArrow(process_partition, output_schema)
