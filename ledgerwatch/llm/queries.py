"""Queries that run each operator with production settings on a full table of a corpus directory.

Where a query can be expressed in SQL, the ``.sql`` file of the same name has its DuckDB equivalent.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size, when

from ledgerwatch.llm.chunk_dedup import remove_repeated_passages
from ledgerwatch.llm.columns import word_count
from ledgerwatch.llm.decontamination import decontaminate
from ledgerwatch.llm.html_extraction import (
    generate_synthetic_pages,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ledgerwatch.llm.importance import fit_to_quality_labels, gumbel_top_k
from ledgerwatch.llm.line_dedup import remove_repeated_lines
from ledgerwatch.llm.mixing import mix_sources, assign_cyclic_weights
from ledgerwatch.llm.near_duplicates import find_near_duplicate_groups
from ledgerwatch.llm.sharding import assign_shards
from ledgerwatch.llm.spans import total_length
from ledgerwatch.llm.tables import read_corpus_table
from ledgerwatch.llm.url_filter import UrlRule, apply_url_rules
from ledgerwatch.llm.vector_search import quantize, top_inner_products
from ledgerwatch.storage.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 64

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Hostname patterns that indicate gambling, adult content, pill sales, tracking or spam.
UNWANTED_HOSTS = "*casino* *-bets.* adult-* *porn* *-pills.* ads.* ads-* spam-*".split()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words ``taken`` per document, with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), shards=SHARDS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-sample by quality labels, giving each document a ``log_weight`` and ``kept``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model, sample_fraction = fit_to_quality_labels(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    weighted_docs = materialize(
        docs.select("doc_id", model.log_weight().alias("log_weight"))
    )
    return gumbel_top_k(weighted_docs, share=sample_fraction)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ``verdict`` from the longest site ``rule``, or else a ``host_pattern``."""
    host_rules = [UrlRule("block", host, priority=-1) for host in UNWANTED_HOSTS]
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = col("rule").isin(*map(str, SITE_RULES))
    return apply_url_rules(pages, [*SITE_RULES, *host_rules]).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("host_pattern"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main ``text`` with a model fit on markup-labelled and synthetic pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_extractor(
        label_by_markup(pages).union(generate_synthetic_pages(spark))
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages in ``text``, keeping first occurrences and listing ``removed`` spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn(
        "removed_chars", total_length("removed")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned ``shard``."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines in ``text``, keeping first occurrences."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_lines(docs, min_run=1, gram_lines=1)
    return deduplicated.withColumn("removed_lines", total_length("removed"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.75, 5-word shingles)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def sql_definition(name: str) -> str | None:
    """Load a query's equivalent SQL, if any. It covers only the columns expressible in SQL."""
    path = Path(__file__).with_name(f"{name}.sql")
    return path.read_text() if path.exists() else None
