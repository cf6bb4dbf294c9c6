"""Read the tables of a corpus directory, each a Parquet file or directory named ``<table>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and ``quality`` (0 or 1); ``benchmark`` has ``item_id`` and ``text``; ``pages`` has
``page_id``, ``url`` and ``html``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
