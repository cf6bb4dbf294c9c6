"""Look up and upsert table rows by key, rewriting only the files that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, struct, xxhash64

from ledgerwatch.scaling import joins
from ledgerwatch.scaling.joins import (
    broadcast_if_small,
    join_null_safe,
    semi_join_on_keys,
    split_by_bloom_filter,
)
from ledgerwatch.storage.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from ledgerwatch.storage.table import StagedChange, Table


def find_existing_rows(
    table: Table, batch: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Return the existing rows that match a key in ``batch``, each with its source ``_file``.

    An update may move a row to any date, so all partitions are searched unless the key includes
    the partition column. The search scans only key hashes; full rows are read from matching files.
    """
    keys_df = batch.select(*keys)
    partitions = table.partitions()
    if partitions and table.partition_column in keys:
        partitions &= table.partitions_of(keys_df)
    if not partitions:
        return table.read_files([])
    hashes_df = broadcast_if_small(
        keys_df.select(xxhash64(*keys).alias("_key_hash")), batch_rows
    )
    matches_df = table.read_key_hashes(keys, partitions).join(
        hashes_df, "_key_hash", "left_semi"
    )
    files = [file for (file,) in matches_df.select("_file").distinct().collect()]
    candidates_df = table.read_files(files)
    if batch_rows > joins.MAX_BROADCAST_HASHES:
        candidates_df, _ = split_by_bloom_filter(candidates_df, keys_df, batch_rows)
    return semi_join_on_keys(candidates_df, keys_df, batch_rows)


def stage_upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    batch_rows: int,
    existing_df: DataFrame | None = None,
) -> StagedChange | None:
    """Stage a copy-on-write upsert of new and changed rows, or return ``None`` if nothing changed.

    ``batch`` is read several times. Pass ``existing_df`` to reuse a ``find_existing_rows`` result.
    """
    if not table.has_files():
        return table.stage(batch)
    if existing_df is None:
        existing_df = find_existing_rows(table, batch, keys, batch_rows)
    row_struct = struct(*table.schema.names)
    old_df = existing_df.select(*keys, row_struct.alias("_old"), "_file")
    joined_df = join_null_safe(batch.select(table.schema.names), old_df, keys, "left")
    changes_df, change_count, update_count, stale_files = materialize_with_metrics(
        joined_df.filter(~row_struct.eqNullSafe(col("_old"))).drop("_old"),
        count("*"),
        count("_file"),
        collect_set("_file"),
    )
    if not change_count:
        return None
    updated_keys_df = changes_df.dropna(subset="_file").select(*keys)

    def drop_updated_rows(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, broadcast_if_small(updated_keys_df, update_count), keys, "left_anti"
        )

    # Compact small files with the changes. Copy unchanged rows of large files without a shuffle.
    large_files = table.large_files(stale_files)
    compaction_df = table.read_files(set(stale_files) - large_files)
    if not large_files:
        return table.stage(
            drop_updated_rows(compaction_df).unionByName(changes_df), files=stale_files
        )
    if update_count <= joins.MAX_BROADCAST_ROWS:
        unchanged_df = drop_updated_rows(table.read_files(large_files))
    else:
        candidates_df, unchanged_df = split_by_bloom_filter(
            table.read_files(large_files), updated_keys_df, update_count
        )
        compaction_df = compaction_df.unionByName(candidates_df)
    return table.stage(
        drop_updated_rows(compaction_df).unionByName(changes_df),
        files=stale_files,
        laid_out=unchanged_df,
    )


@scratch_scope()
def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], batch_rows: int | None = None
) -> None:
    """Insert the rows of ``batch``, replacing existing rows with the same keys.

    Unchanged rows don't trigger a write. If ``batch`` is cheap to recompute, pass its row count
    as ``batch_rows`` to skip materializing it.
    """
    version = table.version()
    if not table.has_files():
        table.append(batch, based_on=version)
        return
    if batch_rows is None:
        batch, batch_rows = materialize_with_count(batch)
    if batch_rows:
        table.commit(stage_upsert(table, batch, keys, batch_rows), based_on=version)


@scratch_scope()
def insert_new(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append only the rows whose keys aren't in the table yet, making the insert idempotent."""
    version = table.version()
    if table.has_files():
        batch, batch_rows = materialize_with_count(batch)
        existing_keys_df = find_existing_rows(table, batch, keys, batch_rows).select(
            *keys
        )
        batch, insert_count = materialize_with_count(
            join_null_safe(batch, existing_keys_df, keys, "left_anti")
        )
        if not insert_count:
            return
    table.append(batch, based_on=version)
