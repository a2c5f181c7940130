"""Versioned Parquet tables with exactly-once incremental loads.

A load writes new folders and then commits a small manifest listing the active folders. Readers use
the latest manifest, so they never see a partial load, and an interrupted load leaves the table unchanged.
Nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from stocklane.errors import MissingTableError
from stocklane.operators.joins import join_null_safe
from stocklane.session import temporary_settings
from stocklane.sources.storage import Location, RecordLog

LoadId = int | str
"""Integer IDs must arrive in increasing order, like streaming batch IDs. String IDs may arrive in any order."""

MergeFunction = Callable[[DataFrame], DataFrame]

_OPEN_CUTS = 16
"""Maximum concurrent file writers per task in ``append_cuts``. Beyond this, a task falls back to sorting by ``cut``."""


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for compacting a partition's folders instead of merging them on every read.

    The whole partition is rewritten once its delta folders reach both ``min_bytes`` and ``min_share`` of the base
    folder's size, so a few late-arriving rows never rewrite a large historical month. Until then, deltas are only
    compacted with each other, when there are more than ``max_folders``.
    """

    min_share: float = 0.25
    min_bytes: int = 32 * 1024 * 1024
    max_folders: int = 24


@dataclass(frozen=True)
class _VersionManifest:
    """A version's schema, active folders (oldest first), folders added by its load, and committed load IDs."""

    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    brought: list[str] = field(default_factory=list)
    last_number: int | None = None
    names: list[str] = field(default_factory=list)


class VersionedTable:
    """A single-writer, merge-on-read table. An instance reads the version that it opened or last committed.

    ``merge`` combines rows with the same key, preserving the columns; without it the table is append-only.
    ``partition``, if given, is a non-null integer expression derived from the key. ``keys`` names columns
    shared by all rows that merge together, letting reads skip the merge for unchanged keys. Set ``replaces``
    if a load supersedes all earlier rows for its keys, so that reads also exclude those base rows from the merge.
    """

    def __init__(
        self,
        folder: Location,
        merge: MergeFunction = lambda df: df,
        partition: Column | None = None,
        keys: Sequence[str] = (),
        compaction: CompactionPolicy = CompactionPolicy(),
        *,
        replaces: bool = False,
    ):
        self._data = folder / "data"
        self._log = RecordLog(folder / "versions")
        self._record = _VersionManifest(**(self._log.latest() or {}))
        self._partition = partition
        self._merge = merge
        self._keys = keys
        self._compaction = compaction
        self._replaces = replaces

    @property
    def version(self) -> int:
        """The number of committed loads."""
        return self._log.count

    @property
    def last_number(self) -> int | None:
        """The most recently committed integer load ID."""
        return self._record.last_number

    def has(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""
        if isinstance(load_id, str):
            return load_id in self._record.names
        return self.last_number is not None and load_id <= self.last_number

    def read(self) -> DataFrame:
        """Read the current snapshot, merging only partitions with deltas and, within those, only changed keys."""
        partitions = _group_by_partition(self._record.folders).values()
        unchanged_df = self._scan(
            folders[0] for folders in partitions if len(folders) == 1
        )
        if not (
            partitions_with_deltas := [
                folders for folders in partitions if len(folders) > 1
            ]
        ):
            return unchanged_df
        base_df = self._scan(folders[0] for folders in partitions_with_deltas)
        delta_df = self._scan(
            folder for folders in partitions_with_deltas for folder in folders[1:]
        )
        if self._keys:
            delta_keys_df = delta_df.select(*self._keys)
            unchanged_df = unchanged_df.unionByName(
                join_null_safe(base_df, delta_keys_df, self._keys, "anti")
            )
            if self._replaces:
                return unchanged_df.unionByName(self._merge(delta_df))
            base_df = join_null_safe(base_df, delta_keys_df, self._keys, "semi")
        return unchanged_df.unionByName(self._merge(base_df.unionByName(delta_df)))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not yet in this partitioned, append-only table.

        ``df`` must be materialized or otherwise deterministic. Only the partitions it maps to are scanned.
        """
        if not self.version:
            return df
        affected_partitions = {
            str(value) for (value,) in df.select(self._partition).distinct().collect()
        }
        existing_df = self._scan(
            folder
            for folder in self._record.folders
            if _get_partition(folder) in affected_partitions
        )
        # Semi-join the table to the incoming rows first, so that it is scanned but need not be shuffled.
        return join_null_safe(
            df, join_null_safe(existing_df, df, df.columns, "semi"), df.columns, "anti"
        )

    def read_changed(self, keys: Sequence[str], after_version: int) -> DataFrame:
        """Read the current rows whose ``keys`` were loaded after ``after_version``, skipping unaffected partitions."""
        if not after_version:
            return self.read()
        added_folders = self._brought_after(after_version)
        affected_partitions = _group_by_partition(added_folders)
        existing_df = self._scan(
            folder
            for folder in self._record.folders
            if _get_partition(folder) in affected_partitions
        )
        return self._merge(
            join_null_safe(
                existing_df, self._scan(added_folders).select(*keys), keys, "semi"
            )
        )

    def read_last_load(self) -> DataFrame:
        """Read the rows written by the last load, before any merge."""
        return self._scan(self._record.brought)

    def upsert(self, load_id: LoadId, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Does nothing if the load is already committed."""
        if not self.has(load_id):
            self._take(load_id, df.schema, self._write(df))

    def append_cuts(self, df: DataFrame, split_key: Column) -> Iterator[int]:
        """Write to an unpartitioned, append-only table in one pass, as one load per integer ``split_key`` value.

        Yields the load IDs in ascending key order. Each load is committed only when the iterator reaches it.
        """
        write_id = self._new_write()
        with temporary_settings(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_CUTS)},
        ):
            df.withColumn("cut", split_key).write.parquet(
                str(self._data / write_id), partitionBy="cut"
            )
        for name in sorted(
            (self._data / write_id).names(),
            key=lambda name: int(name.removeprefix("cut=")),
        ):
            load_id = (self.last_number or 0) + 1
            self._take(load_id, df.schema, [f"{write_id}/{name}"])
            yield load_id

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted loads, which a retention job may delete between runs.

        Folders added by the last load are always excluded, as a downstream table may still need them.
        """
        referenced_folders = {*self._record.folders, *self._record.brought}
        all_folders = {
            f"{write_id}/{name}"
            for write_id in self._data.names()
            for name in (self._data / write_id).names()
        }
        return [
            str(self._data / folder)
            for folder in sorted(all_folders - referenced_folders)
        ]

    def _brought_after(self, after_version: int) -> list[str]:
        manifests = (
            self._log.get(version)
            for version in range(after_version + 1, self.version + 1)
        )
        return [folder for manifest in manifests for folder in manifest["brought"]]

    def _take(
        self, load_id: LoadId, schema: StructType, added_folders: list[str]
    ) -> None:
        folders = self._record.folders + added_folders
        partitions = _group_by_partition(folders)
        if to_compact := {
            folder
            for name in _group_by_partition(added_folders)
            for folder in self._due_to_merge(partitions[name])
        }:
            folders = [folder for folder in folders if folder not in to_compact]
            folders += self._write(self._merge(self._scan(to_compact)))
        self._commit(load_id, schema, folders, added_folders)

    def _new_write(self) -> str:
        return f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame) -> list[str]:
        write_id = self._new_write()
        if self._partition is None:
            df.write.parquet(str(self._data / write_id / "all"))
        else:
            # Rebalance to write one file per small partition and spread skewed partitions across tasks.
            partitioned_df = df.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
            partitioned_df.write.parquet(str(self._data / write_id), partitionBy="part")
        return [f"{write_id}/{name}" for name in (self._data / write_id).names()]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if self._record.schema is None:
            raise MissingTableError(f"nothing has been loaded into {self._data}")
        reader = self._data.spark.read.schema(StructType.fromJson(self._record.schema))
        return reader.parquet(*(str(self._data / folder) for folder in folders))

    def _due_to_merge(self, folders: list[str]) -> list[str]:
        """Return the folders of a partition that are due for compaction."""
        if len(folders) == 1:
            return []
        base_size, *delta_sizes = ((self._data / folder).size() for folder in folders)
        if sum(delta_sizes) >= max(
            self._compaction.min_bytes, base_size * self._compaction.min_share
        ):
            return folders
        return folders[1:] if len(delta_sizes) > self._compaction.max_folders else []

    def _commit(
        self,
        load_id: LoadId,
        schema: StructType,
        folders: list[str],
        added_folders: list[str],
    ) -> None:
        load_fields = (
            {"names": [*self._record.names, load_id]}
            if isinstance(load_id, str)
            else {"last_number": load_id}
        )
        manifest = replace(
            self._record,
            schema=schema.jsonValue(),
            folders=folders,
            brought=added_folders,
            **load_fields,
        )
        self._log.add(asdict(manifest))
        self._record = manifest


def _get_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    partitions: dict[str, list[str]] = {}
    for folder in folders:
        partitions.setdefault(_get_partition(folder), []).append(folder)
    return partitions
