"""Audit stages for a warehouse and its marts."""

from pyspark.sql import DataFrame

from stocklane.operators.audit import marts as checks
from stocklane.operators.audit import rebuilds
from stocklane.operators.calendar import require_month_columns
from stocklane.operators.joins import union_tables
from stocklane.operators.marts.bridge import BRIDGE_DATE_KEYS, BRIDGE_FACTS
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.plans.marts.access import Marts
from stocklane.sources.warehouse import Warehouse


class MartAudit:
    """Reconciles marts against their raw source tables. Each public method returns a findings DataFrame.

    A reconciliation raises an error listing any required raw key columns that are missing, and skips metrics whose
    column is absent. ``count_mode`` specifies what the scorecard's ``po_lines_count`` is expected to count.
    """

    def __init__(self, warehouse: Warehouse, marts: Marts, count_mode: str = "lines"):
        self._warehouse = warehouse
        self._marts = marts
        self._count_mode = count_mode

    def inventory(self, snapshot_row_count: int | None = None) -> DataFrame:
        mart = self._marts.inventory()
        snapshots = self._warehouse.raw("fact_inventory_snapshot")
        return checks.check_inventory(mart, snapshots, snapshot_row_count)

    def bridge(self) -> DataFrame:
        return checks.reconcile_bridge(self._marts.bridge(), self._rebuilt_bridge())

    def scorecard(self) -> DataFrame:
        return checks.reconcile(
            self._marts.scorecard(), self._rebuilt_scorecard(), checks.SCORECARD_SPEC
        )

    def lanes(self) -> DataFrame:
        return checks.reconcile(
            self._marts.lanes(), self._rebuilt_lanes(), checks.LANES_SPEC
        )

    def completeness(self) -> DataFrame:
        """Check for rows and values present in a mart but missing from its rebuild, or vice versa."""
        return union_tables(
            checks.check_completeness(
                self._marts.bridge(), self._rebuilt_bridge(), checks.BRIDGE_SPEC
            ),
            checks.check_completeness(
                self._marts.scorecard(),
                self._rebuilt_scorecard(),
                checks.SCORECARD_SPEC,
            ),
            checks.check_completeness(
                self._marts.lanes(), self._rebuilt_lanes(), checks.LANES_SPEC
            ),
        )

    def summary_grains(self) -> DataFrame:
        """Check the scorecard and lane marts for duplicate keys, which their reconciliations do not cover."""
        return union_tables(
            checks.check_grain(
                self._marts.scorecard(),
                checks.SCORECARD_SPEC.grain,
                checks.SCORECARD_SPEC.subject,
            ),
            checks.check_grain(
                self._marts.lanes(), checks.LANES_SPEC.grain, checks.LANES_SPEC.subject
            ),
        )

    def _rebuilt_bridge(self) -> DataFrame:
        required_keys = {
            fact: (date_key, *POSITION_KEY)
            for fact, date_key in BRIDGE_DATE_KEYS.items()
        }
        self._warehouse.require(required_keys, {"dim_date": ("date_id",)})
        require_month_columns(self._warehouse.raw("dim_date"))
        return rebuilds.rebuild_bridge(
            self._warehouse.tables(BRIDGE_FACTS), self._warehouse.calendar
        )

    def _rebuilt_scorecard(self) -> DataFrame:
        self._warehouse.require(
            {
                "dim_date": ("date_id", "calendar_year"),
                "fact_purchase_orders": ("supplier_id", "date_id_po"),
                "fact_supplier_invoices": ("supplier_id", "date_id_invoice"),
            }
        )
        orders = self._warehouse.table("fact_purchase_orders")
        invoices = self._warehouse.table("fact_supplier_invoices")
        return rebuilds.rebuild_scorecard(
            orders, invoices, self._warehouse.calendar, self._count_mode
        )

    def _rebuilt_lanes(self) -> DataFrame:
        self._warehouse.require(
            {"dim_date": ("date_id",), "dim_store": ("store_id", "is_store", "is_dc")}
        )
        require_month_columns(self._warehouse.raw("dim_date"))
        raw_events = self._warehouse.raw("fact_logistics_events")
        stores = self._warehouse.table("dim_store")
        return rebuilds.rebuild_lanes(raw_events, self._warehouse.calendar, stores)
