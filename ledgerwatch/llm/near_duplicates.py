"""Group near-duplicate documents by locality-sensitive hashing (LSH) of HyperMinHash sketches.

Documents with identical shingle sets collapse into one node, and nodes that match on a band of
registers share a bucket. Buckets are resolved in two passes, neither of which materializes pairs:

1. Compare each node with the first node of each of its buckets. This is linear in the size of a
   near-duplicate group and connects almost all of it.
2. In buckets that still span several components, compare the nodes outside the largest component
   with all other nodes. Oversized buckets, where unrelated texts share a common passage, are first
   split by rare shingles, and heavily overlapping buckets are merged. Neither step loses a link.

Both passes filter on the collision-corrected similarity estimate first, then fetch only the
remaining candidates' texts to verify their links on the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ledgerwatch.graph.clusters import connected_components
from ledgerwatch.llm import tiles
from ledgerwatch.llm.columns import (
    DOCUMENT_KEY,
    MAX_ID,
    make_batched_udf,
    document_key_columns,
    get_temp_column_names,
    to_utf8_bytes,
)
from ledgerwatch.llm.hyperminhash import REGISTER_BYTES, shingle_set, sketch
from ledgerwatch.llm.similarity import NO_BAND, Similarity
from ledgerwatch.scaling.joins import broadcast_if_small
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
    materialize_with_metrics,
)

_TILE_ASSIGNMENT_SCHEMA = (
    "tile bigint, side int, node bigint, component bigint, band int"
)


@dataclass(frozen=True)
class PartitionSizes:
    """Limits for partitioning comparisons across tasks. No setting causes a pair to be missed.

    A task holds two blocks at a time; ``block_nodes`` bounds its run time and ``block_shingles``
    its memory. When a bucket has more than ``crowd`` unconnected nodes, counting their shingles is
    cheaper than comparing all their sketches.
    """

    block_nodes: int = 128
    block_shingles: int = 500_000
    crowd: int = 4_096


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: PartitionSizes = PartitionSizes(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    Each connected component is identified by its smallest id, and that document is marked ``kept``.
    Null texts and texts without words are never linked; long texts are not truncated. Null ids sort
    last, and ties on id are broken by ``text_hash``. Duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """

    def compute_signature(text: bytes) -> tuple:
        shingles = shingle_set(text, similarity.shingle_words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxh3_128_digest(shingles), sketch(shingles)

    def build_groups() -> DataFrame:
        signature_udf = make_batched_udf(
            compute_signature, "n_shingles bigint, digest binary, sketch binary"
        )
        # Materialize node ids as they are generated so that a task retry can't change them.
        signatures = materialize(
            docs.select(
                *document_key_columns(id_col, text_col),
                signature_udf(to_utf8_bytes(text_col)).alias("set"),
            ).select(
                monotonically_increasing_id().alias("node"), *DOCUMENT_KEY, "set.*"
            )
        )
        duplicate_digests, digest_count = materialize_with_count(
            signatures.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("node").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        signatures = join_lookup(
            signatures, duplicate_digests, "digest", ["node"], "left", digest_count
        )
        signatures = signatures.withColumn("original", coalesce("original", "node"))
        nodes = signatures.filter(col("node") == col("original")).filter(
            col("n_shingles") > 0
        )
        merges = _LinkSearch(docs, id_col, text_col, nodes, similarity, sizes).merges()
        return _assign_component_ids(
            _relabel_components(
                signatures.withColumn("component", col("original")), *merges
            ),
            id_col,
        )

    return materialize_result(build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    join_keys = get_temp_column_names(docs, *DOCUMENT_KEY)
    doc_id, text_hash = document_key_columns(id_col, text_col)
    canonical_keys, key_count, max_rows_per_key = materialize_with_metrics(
        groups.filter("kept").groupBy(doc_id, "text_hash").count(),
        count("*"),
        F.max("count"),
    )
    lookup = broadcast_if_small(
        canonical_keys.drop("count").toDF(*join_keys), key_count
    )
    canonical_docs = docs.withColumns(dict(zip(join_keys, (doc_id, text_hash)))).join(
        lookup, join_keys, "left_semi"
    )
    return (
        canonical_docs.dropDuplicates(join_keys)
        if (max_rows_per_key or 0) > 1
        else canonical_docs
    ).drop(*join_keys)


class _LinkSearch:
    """Two-pass search over the LSH buckets of ``nodes``, the first row per distinct shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        nodes: DataFrame,
        similarity: Similarity,
        sizes: PartitionSizes,
    ):
        self._similarity, self._sizes = similarity, sizes
        self._members = materialize(self._shared_buckets(nodes))
        candidate_nodes, node_count = materialize_with_count(
            self._members.select("node").distinct()
        )
        self._sketches = materialize(
            nodes.select("node", *DOCUMENT_KEY, "n_shingles", "sketch").join(
                broadcast_if_small(candidate_nodes, node_count), "node", "left_semi"
            )
        )
        candidate_keys = broadcast_if_small(
            self._sketches.select("node", *DOCUMENT_KEY), node_count
        )
        texts = docs.select(
            *document_key_columns(id_col, text_col),
            to_utf8_bytes(text_col).alias("text"),
        )
        self._texts = materialize(
            texts.join(candidate_keys, [*DOCUMENT_KEY])
            .select("node", "text")
            .distinct()
        )

    def merges(self) -> list[tuple[DataFrame, int]]:
        """Return each pass's ``connected_components``. The second merges those of the first."""
        first_pass = connected_components(self._links(materialize(self._stars())))
        remaining_members = self._members.filter(col("node") != col("first")).drop(
            "first"
        )
        buckets = _find_unresolved_groups(
            _relabel_components(
                remaining_members.withColumn("component", col("node")), first_pass
            )
        )
        is_oversized = col("outside_core") > self._sizes.crowd
        buckets, oversized_count = materialize_with_metrics(
            buckets, count_if(is_oversized)
        )
        if oversized_count:
            split_buckets = materialize(
                _find_unresolved_groups(
                    self._by_rare_shingles(buckets.filter(is_oversized))
                )
            )
            buckets = buckets.filter(~is_oversized).unionByName(split_buckets)
        return [
            first_pass,
            connected_components(self._links(_merge_groups_by_core(buckets))),
        ]

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return members of multi-node buckets, with ``group`` key, ``band`` and ``first`` node."""
        band_bytes = self._similarity.band_registers * REGISTER_BYTES
        bucket_keys = [
            xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
            for band in range(self._similarity.bands)
        ]
        weight = col("n_shingles").alias("weight")
        banded = nodes.select(
            "node", weight, posexplode(array(*bucket_keys)).alias("band", "group")
        )
        shared_buckets, bucket_count = materialize_with_count(
            banded.groupBy("group")
            .agg(F.min("node").alias("first"), count("*").alias("size"))
            .filter(col("size") > 1)
        )
        return join_lookup(
            banded, shared_buckets, "group", ["node"], "inner", bucket_count, "size"
        ).drop("size")

    def _stars(self) -> DataFrame:
        """Build one star group per first node, with its buckets' other members as the core."""
        return self._members.select(
            col("first").alias("group"),
            "node",
            "weight",
            (col("node") != col("first")).alias("in_core"),
            col("node").alias("component"),
            lit(NO_BAND).alias("band"),
        ).distinct()

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Regroup nodes by their rarest shingles (prefix filtering; Chaudhuri et al., 2006).

        To be linked, a set must share some minimum number k of its shingles. Its k - 1 most
        frequent ones are not enough, so the rarest shared shingle is among the rest in both sets.
        """
        shingle_words, (numerator, denominator) = (
            self._similarity.shingle_words,
            self._similarity.fraction,
        )
        shingles_udf = make_batched_udf(
            lambda text: shingle_set(text, shingle_words).view("int64"), "array<bigint>"
        )
        node_shingles = materialize(
            members.select("node", "weight", "component")
            .distinct()
            .join(self._texts, "node")
            .withColumn("shingles", shingles_udf("text"))
            .select("node", "weight", "component", explode("shingles").alias("group"))
        )
        shared_shingles, shingle_count = materialize_with_count(
            node_shingles.groupBy("group").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "group")
        scaled_min_overlap = col("weight") * numerator
        return (
            join_lookup(
                node_shingles,
                shared_shingles,
                "group",
                ["node"],
                "inner",
                shingle_count,
                "count",
            )
            .withColumn("place", row_number().over(frequency_window).cast("bigint"))
            .filter(col("place") * denominator >= scaled_min_overlap)
            .select("group", "node", "weight", "component", lit(NO_BAND).alias("band"))
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return enough verified links to connect all near duplicates within each group."""
        assignments = tiles.assign_tiles(
            members, self._sizes.block_nodes, self._sizes.block_shingles
        )
        with_sketches = assignments.join(self._sketches.drop(*DOCUMENT_KEY), "node")
        candidates, candidate_count = materialize_with_count(
            tiles.map_tiles(
                with_sketches, self._similarity.plausible_seats, _TILE_ASSIGNMENT_SCHEMA
            )
        )
        with_texts = self._texts.join(
            broadcast_if_small(candidates, candidate_count), "node"
        )
        verify_links = self._similarity.confirmed_links
        return materialize(
            tiles.map_tiles(with_texts, verify_links, "source bigint, target bigint")
        )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return members of multi-component groups, marking each one's largest component as core."""
    size = F.sum("count")
    groups, group_count = materialize_with_count(
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            max_by("component", "count").alias("core"),
            (size - F.max("count")).alias("outside_core"),
            size.alias("size"),
        )
        .filter(col("outside_core") > 0)
    )
    unresolved = join_lookup(
        members, groups, "group", ["node"], "inner", group_count, "size"
    )
    return unresolved.withColumn("in_core", col("component") == col("core"))


def _merge_groups_by_core(members: DataFrame) -> DataFrame:
    """Merge groups that share a core when doing so reduces the number of pairs to compare.

    A cluster of similar texts fills a bucket in every band and would otherwise be tiled per band.
    """
    in_core = col("in_core")
    member_cols = ["node", "weight", "component", "in_core"]
    comparison_count = F.sum(when(~in_core, col("size")).cast("double")).alias(
        "partners"
    )
    by_core = members.groupBy("core", *member_cols).agg(comparison_count)
    merged_pair_count = count_if(~in_core).cast("double") * count("*")
    cores_to_merge, core_count = materialize_with_count(
        by_core.groupBy("core")
        .agg((merged_pair_count < F.sum("partners")).alias("pays"))
        .filter("pays")
    )
    unmerged = join_lookup(
        members, cores_to_merge, "core", ["node"], "left_anti", core_count
    )
    merged = join_lookup(
        by_core, cores_to_merge, "core", ["node"], "left_semi", core_count
    )
    return materialize(
        unmerged.select("group", "band", *member_cols).union(
            merged.select(xxhash64("core"), lit(NO_BAND), *member_cols)
        )
    )


def _relabel_components(df: DataFrame, *merges: tuple[DataFrame, int]) -> DataFrame:
    """Update each row's ``component`` by applying the merge mappings in order."""
    for mapping, mapping_count in merges:
        lookup = mapping.toDF("component", "leader")
        df = join_lookup(df, lookup, "component", ["node"], "left", mapping_count)
        df = df.withColumn("component", coalesce("leader", "component")).drop("leader")
    return df


def _assign_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Label each component with the id of its first document in key order."""

    def restore_null_id(doc_id: Column) -> Column:
        return nullif(doc_id, lit(MAX_ID))

    df = materialize(df.select("node", *DOCUMENT_KEY, "n_shingles", "component"))
    doc_key = struct(*DOCUMENT_KEY)
    groups, group_count = materialize_with_count(
        df.groupBy("component")
        .agg(F.min(doc_key).alias("first"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    canonical_key = coalesce("first", doc_key)
    return join_lookup(
        df, groups, "component", ["node"], "left", group_count, "size"
    ).select(
        restore_null_id(col("doc")).alias(id_col),
        "n_shingles",
        restore_null_id(canonical_key["doc"]).alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        col("version").alias("text_hash"),
    )
