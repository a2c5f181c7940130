"""Streaming alerts for destinations with a high share of late shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, safe_divide
from stocklane.incremental.derived import partition_by_key_hash
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import drop_null_rows
from stocklane.policy import LATE_SHARE_LIMIT
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import Warehouse, parse_raw_rows
from stocklane.streaming.base import TableStream

_DESTINATION_MONTH_KEYS = ["to_store_id", "yearmonth"]


class LateShipmentAlerts(TableStream):
    """Raise or clear an alert when a destination's monthly share of late shipments crosses a threshold.

    Duplicate events count once, and as late if any duplicate is flagged late. ``log`` records one row each
    time an alert is raised or cleared, with the metrics that triggered the change.
    """

    facts = ("fact_logistics_events",)

    def __init__(
        self,
        folder: Location,
        dimensions: Warehouse,
        late_share_limit: float = LATE_SHARE_LIMIT,
        min_shipments: int = 5,
    ):
        super().__init__(folder)
        self._dates = dimensions.dates
        self._late_share_limit = late_share_limit
        self._min_shipments = min_shipments
        self.sightings = VersionedTable(
            folder / "sightings", partition=partition_by_key_hash(["event_id"])
        )
        self.counts = VersionedTable(folder / "counts", _merge_counts)
        self.log = VersionedTable(folder / "log")

    def prepare(self, events_df: DataFrame) -> DataFrame:
        """Emit a row with ``late_shipments`` = 0 for each event, plus a row with 1 if the event is flagged late."""
        events_df = parse_raw_rows(events_df, "fact_logistics_events")
        dated_df = attach_dates(
            events_df,
            self._dates,
            "date_id_event",
            yearmonth="yearmonth",
            month="month",
        )
        return drop_null_rows(
            dated_df, "event_id", "to_store_id", "month", "is_late"
        ).selectExpr(
            *_DESTINATION_MONTH_KEYS,
            "event_id",
            "explode(sequence(0, is_late)) AS late_shipments"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.sightings.has(batch_id):
            self.sightings.upsert(
                batch_id,
                self.sightings.unseen(materialize_to_parquet(batch_df.distinct())),
            )
        increments_df = self.sightings.read_last_load().withColumn(
            "shipments", 1 - F.col("late_shipments")
        )
        self.counts.upsert(batch_id, _merge_counts(increments_df))
        if not self.log.has(batch_id):
            self.log.upsert(
                batch_id,
                self._crossings_in_last_batch().withColumn("batch_id", F.lit(batch_id)),
            )

    def read(self) -> DataFrame:
        """Return the currently open alerts."""
        counts_df = _with_late_share(self.counts.read())
        return counts_df.filter(
            self._is_open(F.col("shipments"), F.col("late_shipments"))
        )

    def _crossings_in_last_batch(self) -> DataFrame:
        column_renames = {"shipments": "added", "late_shipments": "added_late"}
        increments_df = self.counts.read_last_load().withColumnsRenamed(column_renames)
        shipments = F.col("shipments")
        late_shipments = F.col("late_shipments")
        is_open = self._is_open(shipments, late_shipments)
        was_open = self._is_open(
            shipments - F.col("added"), late_shipments - F.col("added_late")
        )
        return (
            _with_late_share(self.counts.read())
            .join(increments_df, _DESTINATION_MONTH_KEYS)
            .filter(is_open != was_open)
            .withColumn("action", F.when(is_open, "raised").otherwise("cleared"))
            .drop("added", "added_late")
        )

    def _is_open(self, shipments: Column, late_shipments: Column) -> Column:
        return (shipments >= self._min_shipments) & holds(
            safe_divide(late_shipments, shipments) > self._late_share_limit
        )


def _merge_counts(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("shipments", "late_shipments")]
    return rows.groupBy(*_DESTINATION_MONTH_KEYS).agg(*sums)


def _with_late_share(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "late_share", safe_divide("late_shipments", "shipments")
    )
