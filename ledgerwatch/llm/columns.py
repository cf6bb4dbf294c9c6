"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Sentinel for null ids, so that those documents sort last.
MAX_ID = 2**63 - 1

# Names of the key columns returned by ``document_key_columns``.
DOCUMENT_KEY = ("doc", "version")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def to_valid_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 so Python can always decode the text. Null becomes an empty string."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def document_key_columns(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return the composite key that identifies and orders documents: integer id, then text hash.

    Neither column is ever null, so documents with null or duplicate ids remain distinguishable.
    """
    doc_id = coalesce(col(id_col).cast("bigint"), lit(MAX_ID))
    return doc_id.alias(DOCUMENT_KEY[0]), xxhash64(text_col).alias(DOCUMENT_KEY[1])


def get_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that don't collide with existing columns."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any with the same names."""
    (temp_col,) = get_temp_column_names(df, "record")
    field_cols = {field: col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct_col).withColumns(field_cols).drop(temp_col)


def make_batched_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar function in a UDF that runs on Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        arguments = (values.to_pylist() for values in columns)
        return pa.array(list(map(function, *arguments)), arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it when filtering on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()
