"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Overwriting a Parquet folder in place deletes files that the same job may be reading, and a failure mid-write
loses the data. Instead, every write goes to a new folder and is then committed with a small manifest that lists
the folders making up the table::

    <table>/data/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_versions/0000000001.json

Files are never deleted. Concurrent writers are not supported.
"""

import copy
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.sizing import cluster_for_writing
from lakestar.sources.files import Folder, Journal, without_wildcards

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROW_ID_COLUMNS = ["_file", "_row"]
_WRITE_FOLDER_PREFIX = "write="

_log = logging.getLogger(__name__)


class TableProvider(Protocol):
    """Any object that looks up a DataFrame by table name, such as a dict, ``Inputs`` or ``Warehouse``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def partition_name(value: object) -> str:
    """Format a date, integer or boolean as Spark does in partition folder names."""
    if value is None:
        return NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    row_type = (
        schema.toNullable() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def with_row_location(table_df: DataFrame) -> DataFrame:
    """Add ``_folder`` and ``ROW_ID_COLUMNS`` to an unpartitioned table. Row IDs are unique even for duplicates."""
    path = F.col("_metadata.file_path")
    return table_df.withColumns(
        {
            "_folder": F.split_part(path, F.lit("/"), F.lit(-2)),
            "_file": F.unhex(F.md5(path)),
            "_row": F.col("_metadata.row_index"),
        }
    )


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot. ``folders`` maps each data folder to the partitions it contains."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)

    def partition_writes(self) -> dict[str, list[str]]:
        writes = defaultdict(list)
        for folder, partitions in sorted(self.folders.items()):
            for partition in partitions:
                writes[partition].append(folder.split("/")[0])
        return dict(writes)


class Table:
    """A versioned table at ``path``, optionally partitioned by a single date, integer or boolean column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self._data = Folder(spark, f"{path}/data")
        self._pointers = Journal(spark, f"{path}/_versions")
        self._add_pointer = self._pointers.add
        self._next_note: dict[str, Any] = {}
        # Versions are immutable, so the manifest and file listing can be cached.
        self._state = lru_cache(maxsize=1)(self._read_pointer)
        self._all_rows = lru_cache(maxsize=1)(self._scan_version)

    def version(self) -> int:
        """Return the current version, which equals the number of committed writes."""
        return self._pointers.latest()

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version() > 0

    def columns(self) -> list[str]:
        """Return the columns as ``name:type`` strings."""
        return [column.simpleString() for column in self._load().schema]

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self.partition_writes())

    def partition_writes(self) -> dict[str, list[str]]:
        """Map each partition to its write IDs. If the IDs are unchanged, so is the partition's data."""
        return self._load().partition_writes()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the last ``keep_versions`` versions. Safe to delete while no job runs."""
        latest = self.version()
        retained_snapshots = (
            self._load(version)
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        referenced_folders = {
            folder.split("/")[0]
            for snapshot in retained_snapshots
            for folder in snapshot.folders
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.list()
            if name not in referenced_folders
        ]

    def noting(self, metadata: Mapping[str, Any]) -> Self:
        """Return a table handle that commits ``metadata`` atomically with each write, e.g. to track job progress."""
        table = copy.copy(self)
        table._next_note = {**self._next_note, **metadata}
        return table

    def deferring(self, stage_commit: Callable[[int, dict], None]) -> Self:
        """Return a table handle that passes each version and manifest to ``stage_commit``, for ``enact`` to commit."""
        table = copy.copy(self)
        table._add_pointer = stage_commit
        return table

    def enact(self, version: int, manifest: dict) -> None:
        """Commit a deferred write. Does nothing if it is already committed."""
        if self.version() < version:
            self._pointers.add(version, manifest)
        elif self._pointers.read(version) != manifest:
            raise FileExistsError(
                f"another job has written version {version} of {self.path}"
            )

    def note(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if it has none."""
        return self._load().note

    def read(
        self, partitions: Iterable[object] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        snapshot = self._existing(version)
        if partitions is None:
            return self._all_rows(snapshot.number)
        return self._scan(
            snapshot.schema,
            self._narrowed(snapshot.folders, set(map(partition_name, partitions))),
        )

    def writes(self) -> list[str]:
        """Return the immutable write folders that make up the table."""
        return list(self._load().folders)

    def read_writes(self, writes: Iterable[str]) -> DataFrame:
        """Read the given write folders without listing or opening any other files."""
        return self._scan(self._existing().schema, writes)

    def writes_of(self, df: DataFrame) -> list[str]:
        """Return the write folders containing the rows of ``df``, which must come from ``with_row_location``."""
        folders = {folder for (folder,) in df.select("_folder").distinct().collect()}
        writes = self.writes()
        external = (
            {write for write in writes if not write.startswith(_WRITE_FOLDER_PREFIX)}
            if folders - set(writes)
            else set()
        )
        return [write for write in writes if write in folders or write in external]

    def overwrite(self, df: DataFrame, clustered: bool = False) -> Self:
        """Replace the data and schema. Set ``clustered`` to skip the shuffle if ``df`` is clustered by partition."""
        self._commit(self.version() + 1, df.schema, self._write(df, clustered))
        return self

    def append(self, df: DataFrame) -> Self:
        """Append rows with schema evolution: new columns are added and read as null for existing rows."""
        snapshot = self._load()
        return self._extend(snapshot, snapshot.folders, df)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], clustered: bool = False
    ) -> Self:
        """Atomically drop the given partitions and append ``df``. Other partitions are not rewritten.

        Set ``clustered`` to skip the shuffle if each task holds rows for only a few partitions.
        """
        snapshot = self._load()
        retained_partitions = snapshot.partition_writes().keys() - set(
            map(partition_name, partitions)
        )
        return self._extend(
            snapshot,
            self._narrowed(snapshot.folders, retained_partitions),
            df,
            clustered,
        )

    def replace_writes(self, df: DataFrame, writes: Iterable[str]) -> Self:
        """Atomically drop the given write folders and append ``df``. Other folders are not rewritten."""
        snapshot = self._load()
        dropped_folders = set(writes)
        retained_folders = {
            folder: names
            for folder, names in snapshot.folders.items()
            if folder not in dropped_folders
        }
        return self._extend(snapshot, retained_folders, df)

    def compact(self) -> Self:
        """Compact the small files from many appends into one write, preserving the data and commit metadata."""
        self.noting(self.note()).overwrite(self.read())
        return self

    def adopt(self, path: str, schema: str) -> Self:
        """Register the existing Parquet data at ``path`` as a new, unpartitioned table without copying it."""
        if self.partition_by:
            raise ValueError(
                f"the table at {self.path} is partitioned and cannot adopt other files"
            )
        self._commit(
            1, StructType.fromDDL(schema), {Folder(self.spark, path).location(): []}
        )
        return self

    def _scan_version(self, version: int) -> DataFrame:
        snapshot = self._state(version)
        return self._scan(snapshot.schema, snapshot.folders)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [
            (
                f"{self._data.path}/{folder}"
                if folder.startswith(_WRITE_FOLDER_PREFIX)
                else folder
            )
            for folder in folders
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if not self.partition_by:
            return reader.parquet(*map(without_wildcards, paths))
        df = reader.option("basePath", self._data.path).parquet(
            *map(without_wildcards, paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _extend(
        self,
        snapshot: _TableVersion,
        folders: dict[str, list[str]],
        df: DataFrame,
        clustered: bool = False,
    ) -> Self:
        schema = StructType(list(snapshot.schema))
        for column in df.schema:
            if column.name not in schema.names:
                schema.add(column)
            elif (
                existing_column := schema[column.name].simpleString()
            ) != column.simpleString():
                raise ValueError(
                    f"{self.path} stores {existing_column}, not {column.simpleString()}"
                )
        self._commit(snapshot.number + 1, schema, folders | self._write(df, clustered))
        return self

    def _write(self, df: DataFrame, clustered: bool = False) -> dict[str, list[str]]:
        folder = f"{_WRITE_FOLDER_PREFIX}w{uuid.uuid4().hex}"
        target = f"{self._data.path}/{folder}"
        if not self.partition_by:
            df.write.parquet(target)
            return {folder: []}
        if not clustered:
            df = cluster_for_writing(df, self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(target)
        prefix = f"{self.partition_by}="
        partitions = [
            name.removeprefix(prefix)
            for name in self._data.list(folder)
            if name.startswith(prefix)
        ]
        return {folder: partitions} if partitions else {}

    def _narrowed(
        self, folders: dict[str, list[str]], partitions: set[str]
    ) -> dict[str, list[str]]:
        """Prune ``folders`` to ``partitions``, replacing partly matching folders with their matching subfolders."""
        if not self.partition_by:
            raise ValueError(f"the table at {self.path} is not partitioned")
        pruned = {}
        for folder, names in folders.items():
            if partitions.issuperset(names):
                pruned[folder] = names
            else:
                pruned |= {
                    f"{folder}/{self.partition_by}={name}": [name]
                    for name in names
                    if name in partitions
                }
        return pruned

    def _load(self, version: int | None = None) -> _TableVersion:
        return self._state(self.version() if version is None else version)

    def _existing(self, version: int | None = None) -> _TableVersion:
        snapshot = self._load(version)
        if not snapshot.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return snapshot

    def _read_pointer(self, version: int) -> _TableVersion:
        if not version:
            return _TableVersion()
        manifest = self._pointers.read(version)
        if manifest["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}, not by {self.partition_by}"
            )
        return _TableVersion(
            version,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest["note"],
        )

    def _commit(
        self, version: int, schema: StructType, folders: dict[str, list[str]]
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
        }
        self._add_pointer(version, manifest | {"note": self._next_note})
        _log.info("stored version %d of %s", version, self.path)
