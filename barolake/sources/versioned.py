"""Partitioned tables with atomic commits.

An in-place overwrite deletes partitions before their replacements are ready, so a failure in
between loses data. Instead, each write goes to a new version directory and is committed by
publishing a small manifest that lists the active directories for every partition::

    <table>/version=<id>/day=2025-12-01/part-*.parquet
    <table>/_manifests/0000000007.json

Each table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barolake.errors import DataError
from barolake.functions.columns import quoted
from barolake.session import empty
from barolake.sources.storage import Storage

Partition = tuple[str, ...]

# With daily partitions this covers centuries of history; exceeding it indicates corrupt dates.
MAX_PARTITIONS = 200_000

# Compact a partition once appends have fragmented it across this many directories.
MAX_PIECES = 8

VERSION_PREFIX = "version="

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommitLog:
    """A log of numbered, atomically written JSON entries. The latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder
        self._number, self._latest = 0, None

    def latest(self) -> Any:
        """Return the latest entry or ``None``. List files only if the cache is empty or stale."""
        if self._number == 0 or self._storage.exists(self._path(self._number + 1)):
            names = self._storage.names(self._folder)
            commit_ids = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            if commit_ids:
                text = self._storage.read_text(self._path(max(commit_ids)))
                self._number, self._latest = max(commit_ids), json.loads(text)
        return self._latest

    def append(self, entry: Any) -> None:
        """Append an entry after the last one read. Fail if another writer has committed since."""
        self._storage.publish_text(self._path(self._number + 1), json.dumps(entry))
        self._number, self._latest = self._number + 1, entry

    def _path(self, commit_id: int) -> str:
        return f"{self._folder}/{commit_id:010d}.json"


class StagedVersion(NamedTuple):
    """Data that has been written but not yet committed to its table."""

    schema: StructType
    folders: list[str]


class VersionedTable:
    """A Parquet table partitioned by ``partition_by`` and sorted by ``sort_by`` within files.

    Each commit can include a progress marker, ``mark``, such as a streaming batch ID.
    After a restart, a job checks :attr:`mark` to determine whether its last write was committed.
    """

    format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.compression = compression
        self._storage = Storage(spark)
        self._journal = CommitLog(spark, f"{self.path}/_manifests")

    @staticmethod
    def at(spark: SparkSession, path: str) -> "VersionedTable | None":
        """Open the table at ``path`` from its manifest, or return ``None`` if there is none."""
        manifest = VersionedTable(spark, path)._journal.latest()
        if manifest is None:
            return None
        table_cls = (
            VersionedJsonTable if manifest.get("format") == "json" else VersionedTable
        )
        return table_cls(spark, path, manifest.get("partition_by", ()))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._journal.latest() is not None

    @property
    def mark(self) -> int | None:
        """The progress marker of the latest commit."""
        return self._manifest()["mark"]

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return set(map(_parse_partition, self._manifest()["folders"]))

    def versions(self) -> list[tuple[Partition, str]]:
        """Return a ``(partition, version)`` pair for each active data directory."""
        return [
            (_parse_partition(name), _parse_version(name))
            for name in self._manifest()["folders"]
        ]

    def size_bytes(self) -> int:
        """Return the total size of the files in the current snapshot."""
        folders = self._manifest()["folders"]
        return sum(
            self._storage.size_bytes(f"{self.path}/{folder}") for folder in folders
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(
            *(col(name).cast("string") for name in self.partition_by)
        )
        rows = partition_values.distinct().limit(MAX_PARTITIONS + 1).collect()
        if len(rows) > MAX_PARTITIONS:
            raise DataError(
                f"Rows for {self.path} span more than {MAX_PARTITIONS} partitions"
            )
        return {tuple(value or _NULL_PARTITION for value in row) for row in rows}

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``.

        If ``schema`` is provided, a table with no commits reads as empty instead of raising.
        """
        manifest = self._manifest()
        if schema is None and manifest["schema"] is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = schema or StructType.fromJson(manifest["schema"])
        selected = None if partitions is None else set(partitions)
        folders = [
            f
            for f in manifest["folders"]
            if selected is None or _parse_partition(f) in selected
        ]
        # Read fully selected versions from their root directory to avoid a Spark file listing job.
        full_versions = dict(
            Counter(map(_parse_version, folders)).items()
            & manifest.get("sizes", {}).items()
        )
        roots = sorted(full_versions) + [
            folder for folder in folders if _parse_version(folder) not in full_versions
        ]
        return self._read_below(roots, schema)

    def read_version(self, version: StagedVersion) -> DataFrame:
        """Read a version staged by :meth:`write_version`, whether or not it is committed."""
        return self._read_below(
            sorted(set(map(_parse_version, version.folders))), version.schema
        )

    def append(
        self, df: DataFrame, mark: int | None = None, gathered: bool = False
    ) -> None:
        """Append ``df`` without reading or rewriting existing rows, except for auto-compaction."""
        self.replace(df, partitions=(), mark=mark, gathered=gathered)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None,
        mark: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Drop ``partitions`` (all if ``None``) and add ``df`` in a single commit.

        Set ``gathered`` to skip the shuffle if ``df`` is already range-partitioned on the partition
        columns.
        """
        self.publish(self.write_version(df, gathered), partitions, mark)
        self.compact(MAX_PIECES)

    def write_version(self, df: DataFrame, gathered: bool = False) -> StagedVersion:
        """Stage ``df`` without making it visible to readers (first phase of :meth:`replace`)."""
        # Rebalancing coalesces a small partition into one file and splits a large one into many.
        output_df = df if gathered else df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        version = f"{VERSION_PREFIX}v{uuid.uuid4().hex}"
        self._save(output_df, f"{self.path}/{version}")
        return StagedVersion(df.schema.toNullable(), self._folders_of(version))

    def publish(
        self,
        version: StagedVersion,
        partitions: Iterable[Partition] | None,
        mark: int | None = None,
    ) -> None:
        """Commit a staged version by writing a new manifest (second phase of :meth:`replace`)."""
        manifest = self._manifest()
        dropped = self.partitions() if partitions is None else set(partitions)
        retained = [
            folder
            for folder in manifest["folders"]
            if _parse_partition(folder) not in dropped
        ]
        folder_counts = manifest.get("sizes", {}) | Counter(
            map(_parse_version, version.folders)
        )
        active_versions = set(map(_parse_version, retained + version.folders))
        self._journal.append(
            {
                "format": self.format,
                "partition_by": self.partition_by,
                "mark": mark,
                "schema": version.schema.jsonValue(),
                "folders": retained + version.folders,
                "sizes": {
                    name: count
                    for name, count in folder_counts.items()
                    if name in active_versions
                },
            }
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        mark: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their rows plus ``updates``."""
        if not self.exists:
            self.append(merge_fn(updates), mark, gathered)
            return
        affected = self.partitions_of(updates)
        self.replace(
            merge_fn(self.read(affected).unionByName(updates)), affected, mark, gathered
        )

    def compact(self, min_fragments: int = 2) -> None:
        """Rewrite partitions that are spread across at least ``min_fragments`` directories."""
        fragment_counts = Counter(map(_parse_partition, self._manifest()["folders"]))
        fragmented = [
            partition
            for partition, count in fragment_counts.items()
            if count >= min_fragments
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented, self.mark)

    def superseded_folders(self) -> list[str]:
        """List data directories not in the current manifest, for a retention policy to clean up."""
        names = self._storage.names(self.path)
        versions = [name for name in names if name.startswith(VERSION_PREFIX)]
        all_folders = {
            folder for version in versions for folder in self._folders_of(version)
        }
        return sorted(
            f"{self.path}/{name}"
            for name in all_folders - set(self._manifest()["folders"])
        )

    def _manifest(self) -> dict:
        return self._journal.latest() or {"mark": None, "schema": None, "folders": []}

    def _read_below(self, roots: list[str], schema: StructType) -> DataFrame:
        if not roots:
            return empty(self.spark, schema.toDDL()).to(schema)
        return self._load([f"{self.path}/{root}" for root in roots], schema).select(
            *map(quoted, schema.names)
        )

    def _folders_of(self, version: str) -> list[str]:
        folders = [version]
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._storage.names(f"{self.path}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(
            folder, compression=self.compression
        )

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class VersionedJsonTable(VersionedTable):
    """A :class:`VersionedTable` stored as JSON Lines files."""

    format = "json"

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self.partition_by).json(
            folder, compression=self.compression
        )

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.option("basePath", self.path).json(
            folders, schema, mode="FAILFAST"
        )


def _parse_partition(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]
