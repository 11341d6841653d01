"""A Parquet table with atomic commits and upserts, for clusters without a table format.

Overwriting a Parquet directory in place loses data if the job fails midway. Instead, every write
goes to a new directory, and a small versioned commit file then lists the directories that make up
the table. Each commit also records every writer's position, which makes loads idempotent.
Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir.filesystem import FileSystem
from tallyweir.session import empty_dataframe

# Maps each partition to its data directories, relative to the table root.
PartitionFolders = dict[str, list[str]]

_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")
_FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Load:
    """Idempotency key for a write, applied only if ``position`` exceeds the writer's last one."""

    writer: str
    position: int


class Table:
    """A versioned Parquet table at ``path``. Updates rewrite only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._partition = None if partition_by is None else partition_by.cast("string")
        self._files = FileSystem(spark, self.path)
        self._version = 0
        self._folders: PartitionFolders = {}
        self._positions: dict[str, int] = {}
        self._written: set[str] = set()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the committed rows, optionally limited to the given partitions."""
        self._refresh()
        return self._read(self._folders, partitions)

    def partitions(self) -> list[str]:
        self._refresh()
        return sorted(self._folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def version(self) -> int:
        """Return the current table version, which equals the number of commits."""
        self._refresh()
        return self._version

    def position(self, writer: str) -> int | None:
        """Return the position of the writer's last committed load."""
        self._refresh()
        return self._positions.get(writer)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        if self._is_new(load):
            added = self._write(df)
            updated = {
                name: self._folders.get(name, []) + new for name, new in added.items()
            }
            self._commit(self._folders | updated, load)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        load: Load | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        if self._is_new(load):
            dropped = set(self._folders if partitions is None else partitions)
            retained = {
                name: old for name, old in self._folders.items() if name not in dropped
            }
            added = self._write(df)
            if conflicts := retained.keys() & added.keys():
                raise ValueError(
                    f"Rows fall into partitions that are kept: {sorted(conflicts)}"
                )
            self._commit(retained | added, load)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key.

        For partitions with both existing and new rows, ``combine`` receives their union and must
        reduce it to one row per key. A key must always map to the same partition.
        """
        if self._is_new(load):
            added = self._write(updates_df)
            if matched := added.keys() & self._folders.keys():
                union_df = self._read(self._folders, matched).union(
                    self._read(added, matched)
                )
                added |= self._write(combine(union_df))
            self._commit(self._folders | added, load)

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Compact an unpartitioned table's recent appends once enough directories accumulate.

        Compaction is tiered: output moves up a level, so each row is rewritten only a few times.
        """
        self._refresh()
        for level in range(len(self._folders)):
            tier, next_tier = "+" * level, "+" * (level + 1)
            if len(self._folders.get(tier, [])) >= _FOLDERS_PER_MERGE:
                merged = self._write(
                    combine(self._read(self._folders, [tier])).hint("rebalance")
                )
                updated = {
                    tier: [],
                    next_tier: self._folders.get(next_tier, []) + merged[""],
                }
                self._commit(self._folders | updated, None)

    def drop_superseded(self) -> None:
        """Delete directories written by this instance that the table no longer references.

        This may invalidate DataFrames read before the last commit. Directories written by earlier
        runs are not deleted.
        """
        in_use = self._folders_in_use()
        for folder in self._written - in_use:
            self._files.remove_folder(f"{self.path}/{folder}")
        self._written &= in_use

    def unused_folders(self) -> list[str]:
        """List orphaned directories (superseded or never committed) for manual cleanup.

        The result is only valid while no write is in progress.
        """
        in_use = self._folders_in_use()
        written = [
            name
            for name in self._files.names(self.path)
            if _WRITE_ID_PATTERN.fullmatch(name)
        ]
        if self._partition is not None:
            written = [
                subdir
                for folder in written
                for subdir in self._parts_of(folder).values()
            ]
        return sorted(f"{self.path}/{folder}" for folder in set(written) - in_use)

    def _folders_in_use(self) -> set[str]:
        self._refresh()
        return {folder for folders in self._folders.values() for folder in folders}

    def _parts_of(self, folder: str) -> dict[str, str]:
        return {
            unquote(name.removeprefix("part=")): f"{folder}/{name}"
            for name in self._files.names(f"{self.path}/{folder}")
            if name.startswith("part=")
        }

    def _read(
        self, folders: PartitionFolders, partitions: Iterable[str] | None
    ) -> DataFrame:
        names = folders if partitions is None else partitions
        paths = [
            f"{self.path}/{folder}"
            for name in names
            for folder in folders.get(name, [])
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> PartitionFolders:
        folder = uuid.uuid4().hex
        target_path = f"{self.path}/{folder}"
        df = df.to(self.schema)
        if self._partition is None:
            df.write.parquet(target_path)
            written = {"": [folder]}
        else:
            df = df.withColumn("part", self._partition).hint("rebalance", "part")
            df.write.partitionBy("part").parquet(target_path)
            written = {
                name: [subdir] for name, subdir in self._parts_of(folder).items()
            }
        self._written.update(*written.values())
        return written

    def _is_new(self, load: Load | None) -> bool:
        self._refresh()
        if load is None or load.writer not in self._positions:
            return True
        return load.position > self._positions[load.writer]

    def _commit(self, folders: PartitionFolders, load: Load | None) -> None:
        positions = self._positions | ({load.writer: load.position} if load else {})
        commit = json.dumps({"folders": folders, "positions": positions})
        self._files.publish_text(self._commit_path(self._version + 1), commit)
        self._version, self._folders, self._positions = (
            self._version + 1,
            folders,
            positions,
        )

    def _refresh(self) -> None:
        """Load the latest commit, using exponential search to avoid listing the commit log."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._version:
            commit = json.loads(self._files.read_text(self._commit_path(version)))
            self._version, self._folders, self._positions = (
                version,
                commit["folders"],
                commit["positions"],
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"
