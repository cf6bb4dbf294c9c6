"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TEXTS_SCHEMA = "doc_id bigint, text string"

# Column names that operators use internally. Input columns with these names must be preserved.
CLASHING_COLUMNS = """
    doc version key row start end count digest group node block place first size_hint spans found
    _doc _version _found _result _record _lot _facts _slot _owner _copy _digest __doc
""".split() + ["odd.name"]


def words(count: int, seed: object, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), TEXTS_SCHEMA).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, *output_cols], lit("mine")))


def assert_clashing_columns_survive(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def run_corpus_sql(sql: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
