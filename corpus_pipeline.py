"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input columns. Every stage processes texts without truncation, passes extra
columns through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgerwatch.llm.decontamination import decontaminate
from ledgerwatch.llm.importance import fit_to_quality_labels, gumbel_top_k
from ledgerwatch.llm.mixing import mix_texts, assign_cyclic_weights
from ledgerwatch.llm.near_duplicates import drop_near_duplicates
from ledgerwatch.llm.queries import SHARDS, SOURCE_WEIGHTS
from ledgerwatch.llm.sharding import assign_shards, group_by_shard
from ledgerwatch.llm.tables import read_corpus_table
from ledgerwatch.storage.scratch import IterationState


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null and empty texts get a neutral weight, and null ids are treated as unlabelled.
    Duplicate rows, and rows tied at the sampling cutoff, are kept or dropped together.
    """
    model, sample_fraction = fit_to_quality_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    weighted_docs = _select_with_row_struct(
        docs, "doc_id", model.log_weight().alias("log_weight")
    )
    return (
        gumbel_top_k(weighted_docs, share=sample_fraction)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and a hash of the text breaks ties. Identical rows are reduced to one. Null
    and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from documents, and drop documents that are mostly contaminated.

    Rows are checked independently, so ids may be null or duplicated. Uncontaminated rows, including
    null and empty texts, are unchanged; ``n_chars`` is recomputed for the others.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    decontaminated = decontaminate(_select_with_row_struct(docs, "text"), benchmark)
    length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    cleaned_row = (
        col("row").withField("text", col("clean_text")).withField("n_chars", length)
    )
    row = when(col("n_hit") > 0, cleaned_row).otherwise(col("row"))
    return decontaminated.filter("usable").select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents zero to three times each to match the target source weights.

    Null sources sort last, and allocation ties go to the earlier source. Duplicate rows all count
    and are sampled equally often; ids may be null. Null and empty texts have no words and are
    dropped.
    """
    return mix_texts(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), shards=SHARDS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and group by it, overwriting any column of that name.

    No rows are dropped, regardless of text. Rows with the same id, including null, share a shard.
    """
    return group_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("quality", keep_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        (docs,) = state.advance(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct, to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *columns)
