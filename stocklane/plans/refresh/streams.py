"""Entry points for the streaming jobs.

Each job reads the Parquet files that land in ``landing_dir/<fact>``, loads its dimensions from ``input_dir``
and writes its tables and checkpoint to ``store_dir``. It stops once all available data is processed and returns
the stored result. With a trigger ``interval`` such as ``"5 minutes"``, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from stocklane.sources.storage import Location, PathLike
from stocklane.sources.warehouse import Warehouse
from stocklane.streaming.alerts import LateShipmentAlerts
from stocklane.streaming.invoices import InvoiceMatchStream
from stocklane.streaming.lanes import LaneMartStream
from stocklane.streaming.sales import MonthlySalesStream
from stocklane.streaming.stock import StockPositionStream


def follow_shipments(
    spark: SparkSession,
    input_dir: PathLike,
    landing_dir: PathLike,
    store_dir: PathLike,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the monthly lane mart from the stream of shipment events."""
    stream = LaneMartStream(Location(spark, store_dir), Warehouse(spark, input_dir))
    return stream.run(landing_dir, files_per_batch, interval)


def follow_sales(
    spark: SparkSession,
    input_dir: PathLike,
    landing_dir: PathLike,
    store_dir: PathLike,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming sales lines, quarantine those with orphan keys, and update the monthly totals."""
    stream = MonthlySalesStream(Location(spark, store_dir), Warehouse(spark, input_dir))
    return stream.run(landing_dir, files_per_batch, interval)


def follow_late_shipments(
    spark: SparkSession,
    input_dir: PathLike,
    landing_dir: PathLike,
    store_dir: PathLike,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise and clear alerts when a destination's monthly late shipment rate crosses the 10% threshold."""
    stream = LateShipmentAlerts(Location(spark, store_dir), Warehouse(spark, input_dir))
    return stream.run(landing_dir, files_per_batch, interval)


def follow_stock(
    spark: SparkSession,
    input_dir: PathLike,
    landing_dir: PathLike,
    store_dir: PathLike,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each position's latest stock and coverage band, handling late-arriving and restated snapshots."""
    stream = StockPositionStream(
        Location(spark, store_dir), Warehouse(spark, input_dir)
    )
    return stream.run(landing_dir, files_per_batch, interval)


def follow_invoices(
    spark: SparkSession,
    landing_dir: PathLike,
    store_dir: PathLike,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match incoming invoices and orders, flagging invoice lines that have no order or are not fully delivered."""
    return InvoiceMatchStream(Location(spark, store_dir)).run(
        landing_dir, files_per_batch, interval
    )
