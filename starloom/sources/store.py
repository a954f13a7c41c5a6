"""Versioned Parquet tables with atomic multi-table commits.

A job writes to new folders, then commits a small manifest (the version file) listing the current
folders of each table. Readers use the latest manifest, so they never see partial writes, and a
failed job leaves only unreferenced folders. Nothing is overwritten or deleted.

    <location>/_versions/000000000007.json
    <location>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.errors import StarloomError
from starloom.operators.frames import create_local_dataframe, union_all
from starloom.scratch import create_scratch_folder
from starloom.sources.files import FileSystem, escape_glob

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(StarloomError, LookupError):
    """The requested table does not exist in the store."""


class ConcurrentWriteError(StarloomError):
    """Another job published first. This job's changes use a stale snapshot and are discarded."""


class TableStore:
    """Versioned tables under `location`. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)
        self._last_seen = 0

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        version = self._last_seen
        # Streaming publishes a version per micro-batch, so list the manifests only once.
        if not version and (
            name := self.files.last_name(f"{self.location}/_versions", "*.json")
        ):
            version = int(name.removesuffix(".json"))
        while self.files.exists(self.version_file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def version_file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:012d}.json"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of `version` (the latest by default), isolated from later writes."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def draft(self) -> Draft:
        return Draft(self, self.latest_version())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and return the published table."""
        draft = self.draft()
        draft.replace(name, df)
        return draft.publish().read(name)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the last `keep_versions` versions, for retention jobs.

        Call this only while no job is writing: the folders of an unpublished draft are listed too.
        """
        latest = self.latest_version()
        referenced = {
            folder
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
            for folders in self.snapshot(version).folders.values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in self.files.names(self.location):
            for write_dir in self.subfolders(table, "write=*"):
                candidates += (
                    self.subfolders(write_dir)
                    if write_dir in referenced_parents
                    else [write_dir]
                )
        return [
            f"{self.location}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def subfolders(self, folder: str, pattern: str = "*=*") -> list[str]:
        names = self.files.names(f"{self.location}/{folder}", pattern)
        return [f"{folder}/{name}" for name in names]


class Snapshot:
    """One version of a store: the folders of each table, plus job metadata in `notes`."""

    def __init__(self, store: TableStore, version: int):
        manifest = (
            json.loads(store.files.read_text(store.version_file(version)))
            if version
            else {}
        )
        self.store = store
        self.version = version
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.schemas: dict[str, dict] = manifest.get("schemas", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def partitions(self, name: str, column: str, values: Iterable) -> list[str]:
        """Return a table's folders for the given values of a partition column."""
        partition_specs = {
            (column, _NULL_PARTITION if value is None else str(value))
            for value in values
        }
        return [
            folder
            for folder in self.folders[name]
            if _parse_partition(folder) in partition_specs
        ]

    def partitions_between(
        self, name: str, column: str, start: int, end: int
    ) -> list[str]:
        """Return a table's folders for an inclusive range of an integer partition column."""
        parsed_folders = (
            (folder, *_parse_partition(folder)) for folder in self.folders[name]
        )
        return [
            folder
            for folder, partition_col, value in parsed_folders
            if partition_col == column
            and value != _NULL_PARTITION
            and start <= int(value) <= end
        ]

    def frozen(self) -> Snapshot:
        """Return a copy whose tables are unaffected by later changes, even if this is a draft."""
        snapshot = copy.copy(self)
        snapshot.folders = {
            name: list(folders) for name, folders in dict(self.folders).items()
        }
        snapshot.schemas = dict(self.schemas)
        return snapshot

    def scattered(self, name: str, more_than: int = 1) -> list[str]:
        """Return the folders of fragmented partitions, whose folder count exceeds `more_than`."""
        folders = self.folders[name]
        folder_counts = Counter(map(_parse_partition, folders))
        return [
            folder
            for folder in folders
            if folder_counts[_parse_partition(folder)] > more_than
        ]

    def read(self, name: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given `folders`."""
        if name not in self:
            raise MissingTableError(
                f"There is no table {name!r} in {self.store.location}."
            )
        schema = StructType.fromJson(self.schemas[name])
        paths_by_partition_col = defaultdict(list)
        for folder in self.folders[name] if folders is None else folders:
            column, _ = _parse_partition(folder)
            paths_by_partition_col[column].append(
                escape_glob(f"{self.store.location}/{folder}")
            )
        scans = []
        for column, paths in paths_by_partition_col.items():
            reader = self.store.spark.read.schema(schema)
            if column in schema.names:
                reader = reader.option("basePath", f"{self.store.location}/{name}")
            scans.append(reader.parquet(*paths).select(*schema.names))
        return (
            union_all(scans)
            if scans
            else create_local_dataframe(self.store.spark, [], schema)
        )


class Draft(Snapshot):
    """The uncommitted next version. It reads its own writes, which other readers cannot see."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self.schemas[name] = schema.toNullable().jsonValue()
        self.folders[name] = []

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        folders = self._write(name, df, partition_by)
        self.create(name, df.schema)
        self.folders[name] = folders

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        """Append to a table, creating it or adding columns as needed; return the new folders."""
        if name not in self:
            self.create(name, df.schema)
        current_schema = StructType.fromJson(self.schemas[name])
        excluded_cols = {*current_schema.names, partition_by}
        new_fields = [
            field for field in df.schema.toNullable() if field.name not in excluded_cols
        ]
        self.schemas[name] = StructType([*current_schema, *new_fields]).jsonValue()
        folders = self._write(name, df, partition_by)
        self.folders[name] += folders
        return folders

    def distribute(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace several tables in a single pass over `df`.

        `target_table` names each row's destination; `columns_by_table` lists each table's columns.
        """
        folders = self._write(
            next(iter(columns_by_table)), df.withColumn("table", target_table), "table"
        )
        for name, columns in columns_by_table.items():
            self.create(name, df.select(*columns).schema)
            self.folders[name] = [
                folder for folder in folders if _parse_partition(folder)[1] == name
            ]

    def forget(self, name: str, folders: Collection[str]) -> None:
        """Logically delete folders from a table. Files remain for readers of earlier versions."""
        self.folders[name] = sorted(set(self.folders[name]) - set(folders))

    def publish(self) -> Snapshot:
        """Commit all changes atomically and return the new snapshot."""
        manifest = {
            "folders": self.folders,
            "schemas": self.schemas,
            "notes": self.notes,
        }
        version = self.version + 1
        try:
            self.store.files.create_text(
                self.store.version_file(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version} of {self.store.location} was published by another job."
            ) from error
        return Snapshot(self.store, version)

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = f"{name}/write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.store.location}/{folder}", partitionBy=partition_by)
        return self.store.subfolders(folder) if partition_by else [folder]


def get_output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Return the store at `output`, or a temporary store in scratch space if no path is given."""
    return TableStore(spark, output or create_scratch_folder(spark, "output"))


def _parse_partition(folder: str) -> tuple[str, str]:
    """Parse the partition column and value from a folder named `<column>=<value>`."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return column, value
