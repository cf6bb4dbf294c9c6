"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgerwatch.storage.files import WorkFolder

# Snappy, Spark's default codec, fails to compress IDs and addresses.
PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> WorkFolder:
    """Create an empty temporary folder under the shared checkpoint folder."""
    return WorkFolder(spark, get_checkpoint_folder(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized in a block or decorated function when it exits.

    This keeps long-running services from filling the disk. DataFrames that depend on that data
    must not be used afterwards.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and reload them, valid until the scope or application ends.

    This truncates the lineage. Unlike ``checkpoint()``, it also gives Spark accurate size
    statistics. A checkpoint inherits estimates, which multiply with every join in a loop.
    """
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame, followed by the metric values observed during the write."""
    return _write_and_reload(
        rows, _create_scoped_folder(_scope.get(), rows.sparkSession), metrics
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metrics(rows, count("*"))


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate data."""
    outer_scope = _scope.get()
    with scratch_scope():
        df = compute()
        return _write_and_reload(
            df, _create_scoped_folder(outer_scope, df.sparkSession), ()
        )[0]


class IterationState:
    """The materialized state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._folder: WorkFolder | None = None

    def advance(self, rows: DataFrame, *metrics: Column) -> tuple:
        """Materialize like ``materialize_with_metrics``, then delete the previous iteration's data."""
        previous_folder, self._folder = self._folder, _create_scoped_folder(
            _scope.get(), rows.sparkSession
        )
        result = _write_and_reload(rows, self._folder, metrics)
        if previous_folder:
            previous_folder.remove()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scoped_folder(scope: ExitStack | None, spark: SparkSession) -> WorkFolder:
    folder = create_scratch_folder(spark)
    return scope.enter_context(folder) if scope else folder


def _write_and_reload(
    rows: DataFrame, folder: WorkFolder, metrics: Sequence[Column]
) -> tuple:
    path = f"{folder}/rows"
    observation = Observation()
    named_metrics = [
        metric.alias(f"figure_{index}") for index, metric in enumerate(metrics)
    ]
    observed_df = rows.observe(observation, *named_metrics) if named_metrics else rows
    observed_df.write.parquet(path, compression=PARQUET_CODEC)
    metric_values = observation.get.values() if named_metrics else ()
    return rows.sparkSession.read.schema(rows.schema).parquet(path), *metric_values
