"""Mart access layer: derive marts from the raw tables on demand, or read materialized marts from storage."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stocklane.errors import MissingTableError
from stocklane.functions.months import Period
from stocklane.operators.conform import get_present_columns
from stocklane.operators.joins import drop_null_rows
from stocklane.operators.marts.bridge import (
    BRIDGE_DATE_KEYS,
    BRIDGE_FACTS,
    BRIDGE_GRAIN,
    build_bridge_mart,
    monthly_totals,
)
from stocklane.operators.marts.inventory import (
    INVENTORY_GRAIN,
    PRODUCT_ATTRIBUTES,
    PRODUCT_CLASSES,
    STORE_ATTRIBUTES,
    build_inventory_mart,
)
from stocklane.operators.marts.lanes import (
    LANE_GRAIN,
    conform_shipments,
    build_lane_mart,
    aggregate_lane_totals,
)
from stocklane.operators.marts.scorecard import (
    SUPPLIER_ATTRIBUTES,
    with_supplier_attributes,
    aggregate_document_totals,
    invoice_years,
    order_years,
    build_scorecard_mart,
)
from stocklane.sources.catalog import (
    BRIDGE_MART,
    INVENTORY_MART,
    LANE_MART,
    MART_COLUMN_READERS,
    SCORECARD_MART,
)
from stocklane.sources.storage import Location, PathLike, RecordLog
from stocklane.sources.tables import find_table, read_mart
from stocklane.sources.warehouse import Warehouse

RUNS_DIR = "runs"
RELEASES_DIR = "releases"

_POSITION_ATTRIBUTES = (*PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES)
_SUPPLIER_MEASURES = [
    name
    for name in MART_COLUMN_READERS[SCORECARD_MART]
    if name not in SUPPLIER_ATTRIBUTES
]

MART_COLUMNS = {
    INVENTORY_MART: (
        *INVENTORY_GRAIN,
        "yearmonth",
        *MART_COLUMN_READERS[INVENTORY_MART],
        *_POSITION_ATTRIBUTES,
    ),
    BRIDGE_MART: (
        *BRIDGE_GRAIN,
        *MART_COLUMN_READERS[BRIDGE_MART],
        *_POSITION_ATTRIBUTES,
    ),
    SCORECARD_MART: ("supplier_id", *_SUPPLIER_MEASURES, *SUPPLIER_ATTRIBUTES),
    LANE_MART: (*LANE_GRAIN, *MART_COLUMN_READERS[LANE_MART]),
}
"""The ordered columns that each mart guarantees to downstream consumers."""


class DerivedMarts:
    """Marts exposed as lazy query plans over the raw tables.

    If ``period`` is set, results are complete only for that period, and facts from other years are not read.
    """

    def __init__(self, warehouse: Warehouse, period: Period | None = None):
        self.warehouse = warehouse
        self._period = period

    def narrowed(self, period: Period) -> Self:
        """Return a copy scoped to ``period``."""
        return type(self)(self.warehouse, period)

    def inventory(self) -> DataFrame:
        snapshots = self.warehouse.table("fact_inventory_snapshot", around=self._period)
        products = self.warehouse.table("dim_product")
        stores = self.warehouse.table("dim_store")
        return build_inventory_mart(
            snapshots, self.warehouse.calendar, products, stores
        )

    def monthly_totals(self, facts: Sequence[str] = BRIDGE_FACTS) -> DataFrame:
        """Aggregate the given fact tables to the bridge grain. Defaults to all bridge facts."""
        fact_tables = {
            name: self.warehouse.table(
                name, around=self._period, date_key=BRIDGE_DATE_KEYS[name]
            )
            for name in facts
        }
        return monthly_totals(fact_tables, self.warehouse.calendar)

    def bridge(
        self, facts: Sequence[str] = BRIDGE_FACTS, *, with_classes: bool = False
    ) -> DataFrame:
        """Build the bridge mart with at least the measures of ``facts`` and, optionally, the ABC and XYZ classes."""
        products = self.warehouse.table("dim_product")
        stores = self.warehouse.table("dim_store")
        class_columns = (
            get_present_columns(products, PRODUCT_CLASSES) if with_classes else ()
        )
        return build_bridge_mart(
            self.monthly_totals(facts), products, stores, class_columns
        )

    def scorecard(self, count_mode: str = "orders") -> DataFrame:
        document_totals = aggregate_document_totals(
            self._orders(), self._invoices(), self.warehouse.calendar
        )
        return build_scorecard_mart(
            document_totals, self.warehouse.table("dim_supplier"), count_mode
        )

    def delivery_scorecard(self) -> DataFrame:
        """Return a partial scorecard. Only rows with orders and non-invoice columns are guaranteed."""
        return with_supplier_attributes(
            self.order_years(), self.warehouse.table("dim_supplier")
        )

    def order_years(self) -> DataFrame:
        """Return the scorecard's order measures, one row per supplier and year with orders."""
        return order_years(self._orders(), self.warehouse.calendar)

    def invoice_years(self) -> DataFrame:
        """Return the scorecard's invoice measures, one row per supplier and year with invoices."""
        return invoice_years(self._invoices(), self.warehouse.calendar)

    def lanes(self, *, invert_otif: bool = False) -> DataFrame:
        raw_events = self.warehouse.raw("fact_logistics_events", around=self._period)
        shipments = conform_shipments(raw_events, invert_otif=invert_otif)
        return build_lane_mart(
            aggregate_lane_totals(
                shipments, self.warehouse.calendar, self.warehouse.table("dim_store")
            )
        )

    def _orders(self) -> DataFrame:
        return self.warehouse.table(
            "fact_purchase_orders", around=self._period, absent_as_null=True
        )

    def _invoices(self) -> DataFrame:
        return self.warehouse.table(
            "fact_supplier_invoices", around=self._period, absent_as_null=True
        )


class WrittenMarts:
    """Materialized marts read from a directory, with an interface that mirrors :class:`DerivedMarts`.

    If the directory is managed by the full refresh, the marts are read from the latest release.
    """

    def __init__(
        self, spark: SparkSession, marts_dir: PathLike, period: Period | None = None
    ):
        self._period = period
        self._opened: dict[str, DataFrame] = {}
        self.folder = Location(spark, marts_dir)
        if (self.folder / RUNS_DIR).exists():
            release = RecordLog(self.folder / RELEASES_DIR).latest()
            if release is None:
                raise MissingTableError(
                    f"no marts in {self.folder} have passed the audit yet"
                )
            self.folder = self.folder / RUNS_DIR / release["run_id"]

    def narrowed(self, period: Period) -> Self:
        return type(self)(self.folder.spark, self.folder, period)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all four marts keyed by name, or raise an error that identifies a missing mart."""
        return {mart: self._read(mart) for mart in MART_COLUMNS}

    def inventory(self) -> DataFrame:
        return self._read(INVENTORY_MART)

    def bridge(
        self, facts: Sequence[str] = BRIDGE_FACTS, *, with_classes: bool = False
    ) -> DataFrame:
        return self._read(BRIDGE_MART)

    def scorecard(self) -> DataFrame:
        return self._read(SCORECARD_MART)

    def delivery_scorecard(self) -> DataFrame:
        return drop_null_rows(self.scorecard(), "po_lines_count")

    def order_years(self) -> DataFrame:
        return self.delivery_scorecard().drop(*SUPPLIER_ATTRIBUTES).distinct()

    def lanes(self) -> DataFrame:
        return self._read(LANE_MART)

    def _read(self, mart: str) -> DataFrame:
        if mart not in self._opened:
            spark = self.folder.spark
            self._opened[mart] = read_mart(
                spark, find_table(spark, self.folder, mart), mart, self._period
            )
        return self._opened[mart]


Marts = DerivedMarts | WrittenMarts


def open_marts(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    period: Period | None = None,
) -> Marts:
    """Open the materialized marts in ``marts_dir`` if set, otherwise derive them from the raw tables."""
    if marts_dir is None:
        return DerivedMarts(Warehouse(spark, input_dir), period)
    return WrittenMarts(spark, marts_dir, period)
