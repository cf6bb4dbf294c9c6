"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

1. Convert weights to token targets, capped at what each source can supply in ``max_epochs`` epochs.
2. Split the budget into equal-sized blocks and allocate each to the source with the highest
   quotient ``target / (2 * blocks allocated so far + 1)``. Shards are filled in that order, so each
   gets integer quotas, and any prefix of the shards is itself a Sainte-Lague apportionment.
3. Fill the quotas by shuffling each source's documents with the seed into a token stream, which is
   repeated for each epoch and split into blocks. A source's k-th allocation takes its k-th block,
   so at most one document per source is partially sampled.

The module uses only DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerwatch.llm.columns import WORD_PATTERN, get_temp_column_names, word_count
from ledgerwatch.scaling.joins import broadcast_if_small, join_null_safe
from ledgerwatch.scaling.ranks import with_global_row_number
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Split each source's shuffled documents into 2**12 buckets so no task processes a whole source.
BUCKET_BITS = 12

# The default block size splits the smallest target into this many blocks. The total block count is
# capped by the larger of two limits: a global one, and a per-source one times the source count.
BLOCKS_IN_SMALLEST_TARGET = 4_096
MAX_BLOCKS, MAX_BLOCKS_PER_SOURCE = 2**22, 256


class Mix(NamedTuple):
    """The result of ``mix_sources``.

    ``quotas`` has the columns ``shard``, ``source``, ``first_block`` and ``blocks`` (a count).
    """

    documents: DataFrame
    quotas: DataFrame
    block_tokens: int


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    ranked = with_global_row_number(
        sources, [asc_nulls_last("source")], "place", first=0
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select("source", weights[col("place") % len(pattern)].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    shards: int = 16,
    block_tokens: int | None = None,
    seed: int = 0,
    source_col: str = "source",
    size_col: str = "size",
    shuffle_by: Sequence[str] = (),
) -> Mix:
    """Allocate ``budget`` tokens (default: the corpus total) by ``source`` and ``weight``.

    Every row is returned with ``source_size``, its source's ``target``, its ``offset`` in the
    source's token stream and ``taken``, the tokens sampled from it across all epochs. Existing
    columns with these names are overwritten. Null is treated as a regular source. A source without
    a positive weight gets no tokens, and multiple weights for a source are summed. A null or
    negative size counts as 0. Quotient ties go to the source that sorts first. Duplicate rows count
    separately and are adjacent in the stream. Empty input produces an empty mix.

    The stream is ordered by a hash of the seed and ``shuffle_by`` (default: ``doc_id`` and size).
    """
    if min(max_epochs, shards, 1 if block_tokens is None else block_tokens) < 1:
        raise ValueError("max_epochs, shards and block_tokens must be at least 1")
    size = greatest(col(size_col).cast("bigint"), lit(0))
    sort_key = _shuffle_key(seed, *(shuffle_by or ("doc_id", size)))
    bucket_id = shiftright(sort_key, 64 - BUCKET_BITS)
    buckets, bucket_count, total_tokens = materialize_with_metrics(
        docs.select(
            col(source_col).alias("source"),
            bucket_id.alias("place"),
            size.alias("tokens"),
        )
        .groupBy("source", "place")
        .agg(F.sum("tokens").alias("tokens")),
        count("*"),
        F.sum("tokens"),
    )
    budget = (total_tokens or 0) if budget is None else budget
    targets, source_count, total_target, min_target = materialize_with_metrics(
        _compute_token_targets(buckets, weights, budget, max_epochs),
        count("*"),
        coalesce(F.sum("target"), lit(0.0)),
        coalesce(F.min(when(col("target") > 0, col("target"))), lit(0.0)),
    )
    if block_tokens is None:
        block_limit = max(MAX_BLOCKS, MAX_BLOCKS_PER_SOURCE * source_count)
        block_tokens = int(
            max(1, min_target / BLOCKS_IN_SMALLEST_TARGET, total_target / block_limit)
        )
    quotas = materialize(
        _apportion(
            targets,
            source_count,
            round(total_target / block_tokens),
            block_tokens,
            shards,
        )
    )

    bucket_col, stats_col = get_temp_column_names(docs, "lot", "facts")
    bucket_offsets = _compute_bucket_offsets(
        buckets, targets, source_count, quotas, block_tokens
    ).toDF(bucket_col, stats_col)
    bucketed_docs = docs.withColumn(bucket_col, xxhash64(source_col, bucket_id))
    bucketed_docs = bucketed_docs.join(
        broadcast_if_small(bucket_offsets, bucket_count), bucket_col
    )
    stats = col(stats_col)
    offset = stats["start"] + _exclusive_cumsum(
        size, Window.partitionBy(bucket_col).orderBy(sort_key, size)
    )
    epoch_tokens = greatest(stats["source_size"], lit(1))
    partial_epoch_tokens = least(
        greatest(stats["won"] % epoch_tokens - offset, lit(0)), size
    )
    documents = bucketed_docs.withColumns(
        {
            "source_size": stats["source_size"],
            "target": stats["target"],
            "taken": _integer_divide(stats["won"], epoch_tokens) * size
            + partial_epoch_tokens,
            "offset": offset,
        }
    )
    return Mix(documents.drop(bucket_col, stats_col), quotas, block_tokens)


def build_read_plan(
    mix: Mix, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size"
) -> DataFrame:
    """Return the ``start`` to ``end`` token range to read per ``shard``, document and ``epoch``."""
    block_size = lit(mix.block_tokens)
    size, epoch = col("size"), col("epoch")
    stream_offset = epoch * col("source_size") + col("offset")
    length = least(size, col("taken") - epoch * size)
    doc_blocks = sequence(
        _integer_divide(stream_offset, block_size),
        _integer_divide(stream_offset + length - 1, block_size),
    )
    segments = (
        mix.documents.filter(col("taken") > 0)
        .select(id_col, source_col, size_col, "source_size", "offset", "taken")
        .toDF("doc", "source", "size", "source_size", "offset", "taken")
        .withColumn(
            "epoch", explode(sequence(lit(0), _integer_divide(col("taken") - 1, size)))
        )
        .withColumn("block", explode(doc_blocks))
    )
    allocated_blocks = sequence("first_block", col("first_block") + col("blocks") - 1)
    block_assignments = mix.quotas.select(
        "shard", "source", explode(allocated_blocks).alias("block")
    )
    return (
        join_null_safe(segments, block_assignments, ["source", "block"])
        .groupBy("shard", "source", "doc", "offset", "epoch")
        .agg(
            F.min(greatest(col("block") * block_size - stream_offset, lit(0))).alias(
                "start"
            ),
            F.max(least((col("block") + 1) * block_size - stream_offset, length)).alias(
                "end"
            ),
        )
        .select("shard", "source", col("doc").alias(id_col), "epoch", "start", "end")
    )


def replicate_documents(mix: Mix, size_col: str = "size") -> DataFrame:
    """Return one row per sampled copy of each document, rounding partial copies half up."""
    return _repeat_rows(mix.documents, _copy_count(size_col))


def mix_texts(
    docs: DataFrame,
    weights: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options: int | None,
) -> DataFrame:
    """Mix sources by word count and return whole documents, as ``replicate_documents`` does.

    ``options`` are passed to ``mix_sources``. Only sizes are shuffled: a source's last epoch is a
    prefix of its stream, so one cutoff per source gives each text's copy count without moving it.

    Rows with the same source, id and text are sampled as one document of their combined size, so
    they get the same copy count. Ids and sources may be null. Null and empty texts have no words
    and are dropped; long texts are counted in full. All columns pass through unchanged, and empty
    input produces empty output.
    """
    non_empty_docs = docs.filter(col(text_col).rlike(WORD_PATTERN))
    doc_key = xxhash64(id_col, text_col)
    row_sizes = non_empty_docs.select(source_col, doc_key, word_count(text_col)).toDF(
        "source", "key", "size"
    )
    doc_sizes = materialize(
        row_sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    mix = mix_sources(doc_sizes, weights, seed=seed, shuffle_by=["key"], **options)
    copies = _copy_count("size")
    prefix_cutoff = F.max(
        struct(copies.alias("copies"), _shuffle_key(seed, "key").alias("ticket"))
    )
    cutoffs, source_count = materialize_with_count(
        mix.documents.groupBy(xxhash64("source").alias("source")).agg(
            prefix_cutoff.alias("last"), F.min(copies).alias("beyond")
        )
    )

    source_hash_col, cutoff_col, min_copies_col, sort_key_col = get_temp_column_names(
        docs, *cutoffs.columns, "ticket"
    )
    keyed_docs = non_empty_docs.withColumns(
        {
            source_hash_col: xxhash64(source_col),
            sort_key_col: _shuffle_key(seed, doc_key),
        }
    )
    joined = join_lookup(
        keyed_docs,
        cutoffs.toDF(source_hash_col, cutoff_col, min_copies_col),
        source_hash_col,
        [sort_key_col],
        "inner",
        source_count,
    )
    in_prefix = col(sort_key_col) <= col(cutoff_col)["ticket"]
    num_copies = when(in_prefix, col(cutoff_col)["copies"]).otherwise(
        col(min_copies_col)
    )
    return _repeat_rows(joined, num_copies).drop(
        source_hash_col, cutoff_col, min_copies_col, sort_key_col
    )


def _shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return the seeded hash that orders documents within a source's token stream."""
    return xxhash64(lit(seed), *keys)


def _copy_count(size_col: str) -> Column:
    return F.round(try_divide("taken", size_col)).cast("int")


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    (copy_col,) = get_temp_column_names(df, "copy")
    return df.withColumn(copy_col, explode(array_repeat(lit(0), num_copies))).drop(
        copy_col
    )


def _compute_token_targets(
    buckets: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute token targets by water-filling, redistributing the excess of sources at capacity."""
    source_sizes = buckets.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left").withColumns(
            {
                "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
                "capacity": col("source_size") * max_epochs,
            }
        )
    )
    weight = col("weight")
    capacity = col("capacity")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_tokens_per_weight = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = next_tokens_per_weight


def _apportion(
    targets: DataFrame,
    source_count: int,
    block_count: int,
    block_tokens: int,
    shards: int,
) -> DataFrame:
    """Allocate ``block_count`` blocks by highest quotient and count them per shard and source."""
    # A source never gets more than its exact share of a mix with one extra block per source.
    upper_bound = (
        col("target") / block_tokens * (1 + (source_count + 1) / max(block_count, 1))
    )
    candidate_count = least(ceil(upper_bound), ceil(col("capacity") / block_tokens))
    candidate_blocks = targets.filter(col("target") > 0).select(
        "source",
        "target",
        explode(sequence(lit(0), candidate_count - 1)).alias("block"),
    )
    quotient = col("target") / (2 * col("block") + 1)
    ranked_blocks = with_global_row_number(
        candidate_blocks, [quotient.desc(), asc_nulls_last("source")], "turn", first=0
    )
    shard = _integer_divide(col("turn") * shards, lit(max(block_count, 1))).cast("int")
    return (
        ranked_blocks.filter(col("turn") < block_count)
        .groupBy(shard.alias("shard"), "source")
        .agg(F.min("block").alias("first_block"), count("*").alias("blocks"))
    )


def _compute_bucket_offsets(
    buckets: DataFrame,
    targets: DataFrame,
    source_count: int,
    quotas: DataFrame,
    block_tokens: int,
) -> DataFrame:
    """Return each bucket's key, stream offset, and its source's size, target and allocation."""
    block_counts = quotas.groupBy("source").agg(F.sum("blocks").alias("blocks"))
    sources = join_null_safe(targets, block_counts, ["source"], "left").withColumn(
        "won", least(coalesce("blocks", lit(0)) * block_tokens, "capacity")
    )
    start = _exclusive_cumsum(
        col("tokens"), Window.partitionBy("source").orderBy("place")
    )
    return join_null_safe(
        buckets.withColumn("start", start),
        broadcast_if_small(sources, source_count),
        ["source"],
    ).select(
        xxhash64("source", "place"), struct("start", "source_size", "target", "won")
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
