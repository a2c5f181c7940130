"""Incremental updates to the lane mart from the shipment event stream."""

from pyspark.sql import DataFrame

from stocklane.incremental.derived import partition_by_year
from stocklane.operators.marts.lanes import (
    conform_shipments,
    build_lane_mart,
    aggregate_lane_totals,
    merge_lane_totals,
)
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import Warehouse
from stocklane.streaming.base import TableStream


class LaneMartStream(TableStream):
    """Maintain the monthly lane mart. Each event updates the month it occurred in, however late it arrives.

    Sums and counts are stored per lane and month, so averages cover the events of all micro-batches.
    """

    facts = ("fact_logistics_events",)

    def __init__(self, folder: Location, dimensions: Warehouse):
        super().__init__(folder)
        self._calendar = dimensions.calendar
        self._stores = dimensions.table("dim_store")
        self.lanes = VersionedTable(
            folder / "lanes", merge_lane_totals, partition_by_year()
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return conform_shipments(events_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lanes.upsert(
            batch_id, aggregate_lane_totals(batch_df, self._calendar, self._stores)
        )

    def read(self) -> DataFrame:
        return build_lane_mart(self.lanes.read())
