"""Versioned Parquet tables with atomic commits, so a failed job can't leave a partial write.

Overwriting a Parquet folder deletes the old data first. Instead, every write here goes to a new
folder and is committed by renaming a versioned manifest, which lists the table's current folders,
into place. Readers always see a consistent snapshot from before or after a write.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerwatch.functions.times import as_utc
from ledgerwatch.storage.files import Location
from ledgerwatch.storage.scratch import PARQUET_CODEC

# Above this limit, a partition's small parts are compacted to keep the manifest short.
MAX_PARTS_PER_PARTITION = 16

HASH_PARTITIONS = 16

# Below these file sizes, a shuffle to consolidate small files is worth its cost.
MIN_FILE_ROWS = 5_000
MIN_FILE_BYTES = 500_000


class Part(NamedTuple):
    """A folder of Parquet files, its partition, and its logically deleted (``retired``) files."""

    folder: str
    partition: str
    retired: Sequence[str] = ()


class StagedChange(NamedTuple):
    """A table's parts after a write that is on disk, but not yet committed."""

    table: "Table"
    parts: list[Part]
    added: list[Part]


class Table:
    """A stored table, partitioned by the date of ``day_column`` or the hash of ``hash_column``.

    The files also store a hash of ``indexed_keys``, so key lookups scan only 8 bytes per row.
    Tables with the same path but different ``section`` names share a version history and can be
    committed together atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str | None = None,
        *,
        hash_column: str | None = None,
        indexed_keys: Sequence[str] = (),
        section: str = "rows",
    ):
        self.spark = spark
        self.path = str(path)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.partition_column = day_column or hash_column
        self._partition_kind = "day" if day_column else "bucket"
        self._indexed_keys = list(indexed_keys)
        self._section = section
        self.after_write: Callable[[], None] = lambda: None

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, which allows exponential search."""
        version, step = 0, 1
        while step:
            if self._version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.version():
            self.commit(StagedChange(self, [], []), based_on=0)

    def stored_columns(self) -> list[str]:
        """Return the column names that the table was last written with."""
        return list(
            self._describe()["sections"].get(self._section, {}).get("columns", ())
        )

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        return self._describe()["notes"]

    def has_files(self) -> bool:
        return bool(self._parts())

    def is_empty(self) -> bool:
        return not self.has_files() or self.read().isEmpty()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Date partitions are named by ISO date."""
        return self._scan(self._parts_in(partitions))

    def read_recent(self, as_of: datetime, days: int) -> DataFrame:
        """Read the partitions that overlap a lookback window of ``days`` days ending at ``as_of``."""
        end_date = as_utc(as_of).date()
        return self.read_between(
            date.fromordinal(max(1, end_date.toordinal() - days)), end_date
        )

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the partitions in an inclusive date range."""
        start, end = str(start_date), str(end_date)
        return self._scan(
            [part for part in self._parts() if start <= part.partition <= end]
        )

    def read_key_hashes(
        self, keys: Sequence[str], partitions: Collection[str] | None
    ) -> DataFrame:
        """Read each row's ``_key_hash`` and source ``_file``."""
        df = self._scan(self._parts_in(partitions), "_key_hash")
        if list(keys) != self._indexed_keys:
            df = df.withColumn("_key_hash", xxhash64(*keys))
        return df.select("_key_hash", _file_name())

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read files identified by ``read_key_hashes``, adding each row's source ``_file``."""
        df = self._scan([Part(file, "") for file in files])
        return df.select("*", _file_name() if files else lit("").alias("_file"))

    def large_files(self, files: Collection[str]) -> set[str]:
        """Return the subset of ``files`` that are too large to benefit from compaction."""
        folders = {file.rpartition("/")[0] for file in files}
        return set(files) & {
            f"{folder}/{name}"
            for folder in folders
            for name, size in self._location(folder).walk()
            if size >= MIN_FILE_BYTES
        }

    def has_run(self, run: str) -> bool:
        return bool(self._version_of(run))

    def read_run(self, run: str) -> DataFrame:
        """Read the rows written by ``run``."""
        return self._scan(self._parts(self._version_of(run), "added"))

    def last_run(self) -> str | None:
        """Return the run ID of the latest commit."""
        return self._describe()["run"]

    def partitions(self) -> set[str]:
        return {part.partition for part in self._parts()}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {name for (name,) in rows.select(self._partition()).distinct().collect()}

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions modified since ``version``."""
        return {
            part.partition for part in set(self._parts(version)) ^ set(self._parts())
        }

    def append(
        self, rows: DataFrame, run: str | None = None, based_on: int | None = None
    ) -> None:
        """Append ``rows``, skipping the write if ``run`` has already been committed."""
        if run is None or not self.has_run(run):
            self.replace(rows, partitions=(), run=run, based_on=based_on)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        run: str | None = None,
        based_on: int | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        version = self.version() if based_on is None else based_on
        replaced_partitions = self.partitions() if partitions is None else partitions
        self.commit(self.stage(rows, replaced_partitions), based_on=version, run=run)

    def stage_bulk(self, rows: DataFrame, partitions: Collection[str]) -> StagedChange:
        """Stage ``rows``, skipping the shuffle if their partitioning already yields large files.

        Checking this requires an extra scan of the partition column.
        """
        if self.partition_column:
            task_id = spark_partition_id().alias("task")
            partition = self._partition().alias("name")
            rows_per_file_df = (
                rows.select(task_id, partition).groupBy("task", "name").count()
            )
            (avg_rows_per_file,) = rows_per_file_df.agg(avg("count")).first()
            if avg_rows_per_file and avg_rows_per_file >= MIN_FILE_ROWS:
                return self.stage(
                    create_empty_df(self.spark, self.schema), partitions, laid_out=rows
                )
        return self.stage(rows, partitions)

    def stage(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        files: Collection[str] = (),
        laid_out: DataFrame | None = None,
    ) -> StagedChange:
        """Write ``rows`` to replace the given partitions and files, without committing.

        Additional rows in ``laid_out`` are written with their existing partitioning, with no shuffle.
        """
        removed_by_folder = defaultdict(list)
        for folder, _, name in (file.rpartition("/") for file in sorted(files)):
            removed_by_folder[folder].append(name)
        retained_parts = []
        for folder, partition, already_removed in self._parts():
            part = Part(
                folder,
                partition,
                (*already_removed, *removed_by_folder.get(folder, ())),
            )
            if partition not in partitions and (
                folder not in removed_by_folder or self._paths(part)
            ):
                retained_parts.append(part)
        added_parts = self._write(rows, laid_out)
        return StagedChange(
            self, self._compacted(retained_parts + added_parts), added_parts
        )

    def commit(
        self,
        *changes: StagedChange | None,
        based_on: int,
        run: str | None = None,
        **notes: object,
    ) -> None:
        """Atomically commit staged changes to this table and other sections at the same path.

        ``based_on`` is the version that the changes were derived from. If another job has committed
        since, this raises ``FileExistsError`` instead of overwriting that commit.
        """
        if not any(changes):
            return
        sections = self._describe(based_on)["sections"]
        for table, parts, added_parts in filter(None, changes):
            columns = {
                field.name: field.dataType.simpleString() for field in table.schema
            }
            sections[table._section] = {
                "columns": columns,
                "parts": parts,
                "added": added_parts,
            }
        temp_manifest = self._location(f"versions/{uuid.uuid4().hex}.draft")
        temp_manifest.write_text(
            json.dumps({"run": run, "notes": notes, "sections": sections})
        )
        if (
            run
            and not (
                attempt_marker := self._attempts_of(run) / str(based_on + 1)
            ).exists()
        ):
            attempt_marker.write_text("")
        temp_manifest.publish_as(self._version_file(based_on + 1))
        self.after_write()

    def unused_folders(self) -> list[str]:
        """List the obsolete or uncommitted data folders and files that no section references.

        A slow reader or an active writer may still need them, so deletion is left to a
        retention policy that accounts for job duration.
        """
        sections = self._describe()["sections"].values()
        removed_by_folder = {
            folder: names
            for section in sections
            for folder, _, names in section["parts"]
        }
        unused_paths = [
            f"{folder}/{name}"
            for folder, names in removed_by_folder.items()
            for name in names
        ]
        for write_id in self._location("data").names():
            folders = self._partition_folders(f"data/{write_id}") or [
                f"data/{write_id}"
            ]
            unused_paths += [
                folder for folder in folders if folder not in removed_by_folder
            ]
        return [
            f"{self.path}/{name}"
            for name in unused_paths
            if self._location(name).exists()
        ]

    def _partition(self) -> Column:
        if not self.partition_column:
            return lit("")
        if self._partition_kind == "day":
            return col(self.partition_column).cast("date").cast("string")
        return pmod(xxhash64(self.partition_column), lit(HASH_PARTITIONS)).cast(
            "string"
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        rows = rows.to(self.schema)
        if self._indexed_keys:
            rows = rows.withColumn("_key_hash", xxhash64(*self._indexed_keys))
        if self.partition_column:
            rows = rows.withColumn(self._partition_kind, self._partition())
        return rows

    def _write(self, rows: DataFrame, laid_out: DataFrame | None = None) -> list[Part]:
        folder = f"data/{uuid.uuid4().hex}"
        partition_col = self._partition_kind
        rows = self._as_stored(rows)
        if self.partition_column:
            # Rebalancing writes a small partition as one file and splits a large one into several.
            rows = rows.hint("rebalance", partition_col)
        if laid_out is not None:
            rows = rows.unionByName(self._as_stored(laid_out))
        writer = rows.write.option("compression", PARQUET_CODEC)
        if not self.partition_column:
            writer.parquet(f"{self.path}/{folder}")
            return [Part(folder, "")]
        writer.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        return [
            Part(name, name.rpartition("=")[2])
            for name in self._partition_folders(folder)
        ]

    def _compacted(self, parts: list[Part]) -> list[Part]:
        """Compact fragmented partitions, skipping parts larger than all smaller ones combined."""
        parts_by_partition, parts_to_compact = defaultdict(list), []
        for part in parts:
            parts_by_partition[part.partition].append(part)
        for partition_parts in parts_by_partition.values():
            if len(partition_parts) > MAX_PARTS_PER_PARTITION:
                parts_by_size = sorted(
                    (self._location(part.folder).size(), part)
                    for part in partition_parts
                )
                while len(parts_by_size) > 2 and parts_by_size[-1][0] > sum(
                    size for size, _ in parts_by_size[:-1]
                ):
                    parts_by_size.pop()
                parts_to_compact += [part for _, part in parts_by_size]
        if not parts_to_compact:
            return parts
        df = (
            self._scan(parts_to_compact)
            if self.partition_column
            else self._scan(parts_to_compact).hint("rebalance")
        )
        return [part for part in parts if part not in parts_to_compact] + self._write(
            df
        )

    def _scan(self, parts: list[Part], *hash_columns: str) -> DataFrame:
        schema = StructType(list(self.schema))
        for name in hash_columns:
            schema.add(name, "long")
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = [path for part in parts for path in self._paths(part)]
        return self.spark.read.schema(schema).parquet(*paths)

    def _paths(self, part: Part) -> list[str]:
        folder = f"{self.path}/{part.folder}"
        if not part.retired:
            return [folder]
        names = set(self._location(part.folder).names()) - set(part.retired)
        return [
            f"{folder}/{name}" for name in sorted(names) if name.endswith(".parquet")
        ]

    def _partition_folders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in self._location(folder).names() if "=" in name
        ]

    def _parts_in(self, partitions: Collection[str] | None) -> list[Part]:
        parts = self._parts()
        return [
            part for part in parts if partitions is None or part.partition in partitions
        ]

    def _parts(
        self, version: int | None = None, manifest_key: str = "parts"
    ) -> list[Part]:
        entries = (
            self._describe(version)["sections"]
            .get(self._section, {})
            .get(manifest_key, ())
        )
        return [
            Part(folder, partition, tuple(removed))
            for folder, partition, removed in entries
        ]

    def _describe(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if not version:
            return {"run": None, "notes": {}, "sections": {}}
        return json.loads(self._version_file(version).read_text())

    def _version_of(self, run: str) -> int:
        """Return the version that ``run`` committed, or 0 if none of its attempts succeeded."""
        for version in map(int, self._attempts_of(run).names()):
            if (
                self._version_file(version).exists()
                and self._describe(version)["run"] == run
            ):
                return version
        return 0

    def _attempts_of(self, run: str) -> Location:
        return self._location(f"runs/{quote(run, safe='')}")

    def _version_file(self, version: int) -> Location:
        return self._location(f"versions/{version:010d}.json")

    def _location(self, name: str) -> Location:
        return self._root / name

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)


class ExternalTable:
    """A read-only substitute for ``Table`` that reads externally managed data in place."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def read(self) -> DataFrame:
        return self._rows

    def read_recent(self, as_of: datetime, days: int) -> DataFrame:
        """Return all rows, relying on the caller's time filter being pushed down to the source."""
        return self._rows


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def _file_name() -> Column:
    relative_path = substring_index("_metadata.file_path", "/data/", -1)
    return concat(lit("data/"), relative_path).alias("_file")
