"""Incremental updates to the latest stock per position, handling late and restated snapshots."""

from pyspark.sql import DataFrame

from stocklane.functions.bands import coverage_band
from stocklane.incremental.derived import partition_by_key_hash
from stocklane.operators.stock.positions import (
    POSITION_KEY,
    with_snapshot_date,
    latest_snapshots,
)
from stocklane.sources.catalog import LOADED_AT
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import Warehouse, parse_raw_rows
from stocklane.streaming.base import TableStream


class StockPositionStream(TableStream):
    """Maintain the latest snapshot and coverage band for each position."""

    facts = ("fact_inventory_snapshot",)

    def __init__(self, folder: Location, dimensions: Warehouse):
        super().__init__(folder)
        self._dates = dimensions.dates
        self.positions = VersionedTable(
            folder / "positions",
            latest_snapshots,
            partition_by_key_hash(POSITION_KEY),
            POSITION_KEY,
        )

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        return parse_raw_rows(snapshots_df, "fact_inventory_snapshot")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.upsert(
            batch_id, latest_snapshots(with_snapshot_date(batch_df, self._dates))
        )

    def read(self) -> DataFrame:
        latest_df = self.positions.read().drop(LOADED_AT)
        return latest_df.withColumn("band", coverage_band("stock_end", "units_sold"))
