"""Partitioning schemes for persisted tables, and incrementally maintained materialized views."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import coalesce_zero
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]

NUM_KEY_BUCKETS = 16
"""A bucket is the unit that loads read and compaction rewrites. It may contain any number of files."""


def partition_by_key_hash(keys: Sequence[str]) -> Column:
    """Partition by hash bucket, for keys with no month component."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_BUCKETS))


def partition_by_month() -> Column:
    """Partition by ``yearmonth``. Null and unparseable months go to partition 0."""
    return coalesce_zero(F.col("yearmonth").try_cast("int"))


def partition_by_year() -> Column:
    """Partition by the year of ``yearmonth``."""
    return F.floor(partition_by_month() / 100)


def latest_revisions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with the highest ``revision`` for each key."""
    revision_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("revision")))
    return rows.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")


class IncrementalView:
    """A materialized view of a source table that recomputes only the keys whose source rows changed."""

    def __init__(
        self,
        folder: Location,
        source: VersionedTable,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        self._source = source
        self._keys = keys
        self.table = VersionedTable(
            folder, partial(latest_revisions, keys=keys), partition, keys, replaces=True
        )

    def refresh(self, transform: Transform) -> None:
        """Apply new source changes. ``transform`` may return several rows per key, but must not drop an existing one."""
        last_version = self.table.last_number or 0
        source_version = self._source.version
        if last_version < source_version:
            updates_df = transform(
                self._source.read_changed(self._keys, after_version=last_version)
            )
            self.table.upsert(
                source_version, updates_df.withColumn("revision", F.lit(source_version))
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("revision")
