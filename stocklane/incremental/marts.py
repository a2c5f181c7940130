"""Incremental maintenance of the bridge mart and supplier scorecard from mergeable aggregates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stocklane.functions.measures import coalesce_zero
from stocklane.incremental.derived import IncrementalView, partition_by_month
from stocklane.operators.marts.bridge import (
    BRIDGE_GRAIN,
    build_bridge_mart,
    merge_monthly_totals,
    monthly_totals,
)
from stocklane.operators.marts.scorecard import (
    SCORECARD_GRAIN,
    aggregate_document_totals,
    merge_document_totals,
    build_scorecard_mart,
)
from stocklane.sources.storage import Location
from stocklane.sources.versioned import LoadId, VersionedTable
from stocklane.sources.warehouse import Warehouse


class IncrementalBridge:
    """The bridge mart, partitioned by month. Each load updates only the affected rows.

    The underlying aggregates include months without sales, so returns, stock and receipts that
    arrived earlier appear as soon as their month has a sale.
    """

    def __init__(self, folder: Location, dimensions: Warehouse):
        self._calendar = dimensions.calendar
        self._products = dimensions.table("dim_product")
        self._stores = dimensions.table("dim_store")
        self.totals = VersionedTable(
            folder / "totals", merge_monthly_totals, partition_by_month()
        )
        self.mart = IncrementalView(
            folder / "mart", self.totals, BRIDGE_GRAIN, partition_by_month()
        )

    def apply(self, load_id: LoadId, facts: Mapping[str, DataFrame]) -> None:
        """Merge a load's typed rows from all four fact tables and refresh the mart."""
        self.totals.upsert(load_id, monthly_totals(facts, self._calendar))
        self.mart.refresh(
            lambda totals_df: build_bridge_mart(totals_df, self._products, self._stores)
        )


class IncrementalScorecard:
    """The supplier scorecard. Each load updates only the affected supplier-year rows.

    Aggregates are stored per order and invoice, so a document whose lines span loads is still counted once.
    """

    def __init__(self, folder: Location, dimensions: Warehouse):
        self._calendar = dimensions.calendar
        self._suppliers = dimensions.table("dim_supplier")
        self.totals = VersionedTable(
            folder / "documents", merge_document_totals, coalesce_zero("year")
        )
        self.mart = IncrementalView(
            folder / "mart", self.totals, SCORECARD_GRAIN, coalesce_zero("year")
        )

    def apply(self, load_id: LoadId, facts: Mapping[str, DataFrame]) -> None:
        """Merge a load's typed orders and invoices and refresh the mart."""
        orders_df = facts["fact_purchase_orders"]
        invoices_df = facts["fact_supplier_invoices"]
        self.totals.upsert(
            load_id, aggregate_document_totals(orders_df, invoices_df, self._calendar)
        )
        self.mart.refresh(
            lambda totals_df: build_scorecard_mart(totals_df, self._suppliers)
        )
