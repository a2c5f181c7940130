"""The supplier scorecard: delivery and payment performance per supplier and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.functions.cells import MONEY_TOTAL_TYPE
from stocklane.functions.measures import holds, safe_divide
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import lookup, union_tables

SCORECARD_GRAIN = ("supplier_id", "year")
SUPPLIER_ATTRIBUTES = (
    "supplier_name",
    "supplier_category",
    "region",
    "country",
    "reliability_score",
    "contract_type",
)

COUNT_MODES = ("orders", "lines")
"""What ``po_lines_count`` counts: distinct orders, or rows with a line id."""

_DOCUMENT_GRAIN = (*SCORECARD_GRAIN, "po_id", "invoice_id")


def with_invoice_dates(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``year``, the invoice, due and paid dates, and the payment delay. Unpaid lines are not flagged late."""
    dated = attach_dates(
        invoices, calendar, "date_id_invoice", invoice_date="day", year="year"
    )
    dated = attach_dates(dated, calendar, "date_id_due", due_date="day")
    dated = attach_dates(dated, calendar, "date_id_paid", paid_date="day")
    delay = F.datediff("paid_date", "due_date")
    return dated.withColumns({"delay_days": delay, "is_payment_late": holds(delay > 0)})


def order_years(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate delivery measures per supplier and year. Needs only one shuffle if the order count is unused."""
    measures = _order_agg_exprs(F.count_distinct("po_id"))
    return _aggregate_by_supplier_year(_prepare_order_lines(orders, calendar), measures)


def invoice_years(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate payment measures per supplier and year."""
    measures = _invoice_agg_exprs(F.count_distinct("invoice_id"))
    return _aggregate_by_supplier_year(
        _prepare_invoice_lines(invoices, calendar), measures
    )


def aggregate_document_totals(
    orders: DataFrame, invoices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute mergeable totals per supplier, year and document (an order or an invoice).

    Keeping the document in the grain makes distinct counts mergeable, and avoids skew by distributing
    a high-volume supplier's lines across all tasks.
    """
    return merge_document_totals(
        union_tables(
            _prepare_order_lines(orders, calendar),
            _prepare_invoice_lines(invoices, calendar),
        )
    )


def merge_document_totals(documents: DataFrame) -> DataFrame:
    """Merge totals by supplier, year and document."""
    agg_exprs = {
        name: F.sum(name) for name in documents.columns if name not in _DOCUMENT_GRAIN
    }
    agg_exprs["amount"] = agg_exprs["amount"].cast(MONEY_TOTAL_TYPE)
    return documents.groupBy(*_DOCUMENT_GRAIN).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def aggregate_supplier_years(
    documents: DataFrame, count_mode: str = "orders"
) -> DataFrame:
    """Aggregate delivery and payment measures per supplier and year.

    Years with only orders or only invoices are kept, with nulls for the missing measures. Late *lines*
    are divided by distinct *documents*, so both late shares can exceed 1.
    """
    if count_mode not in COUNT_MODES:
        raise InvalidOptionError(
            f"unknown count mode {count_mode!r}; choose from {', '.join(COUNT_MODES)}"
        )
    has_orders = F.count("lines") > 0
    has_invoices = F.count("amount") > 0
    order_count = (
        F.sum("lines")
        if count_mode == "lines"
        else F.when(has_orders, F.count("po_id"))
    )
    invoice_count = F.when(has_invoices, F.count("invoice_id"))
    return _aggregate_by_supplier_year(
        documents, _order_agg_exprs(order_count) | _invoice_agg_exprs(invoice_count)
    )


def with_supplier_attributes(
    supplier_years: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Join supplier attributes. Duplicate supplier keys produce one output row per match."""
    return lookup(
        supplier_years,
        suppliers.select("supplier_id", *SUPPLIER_ATTRIBUTES),
        "supplier_id",
    )


def build_scorecard_mart(
    documents: DataFrame, suppliers: DataFrame, count_mode: str = "orders"
) -> DataFrame:
    """Build the mart from the totals of all documents."""
    return with_supplier_attributes(
        aggregate_supplier_years(documents, count_mode), suppliers
    )


def _aggregate_by_supplier_year(
    df: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*SCORECARD_GRAIN).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def _prepare_order_lines(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    return attach_dates(orders, calendar, "date_id_po", year="year").selectExpr(
        *SCORECARD_GRAIN,
        "po_id",
        "bigint(po_line_id IS NOT NULL) AS lines",
        "coalesce(order_qty, 0) AS ordered",
        "coalesce(received_qty, 0) AS received",
        "lead_time_days_planned AS planned_days_sum",
        "bigint(lead_time_days_planned IS NOT NULL) AS planned_days_count",
        "lead_time_days_actual AS actual_days_sum",
        "bigint(lead_time_days_actual IS NOT NULL) AS actual_days_count",
        "bigint(coalesce(is_late, 0)) AS late_deliveries",
    )


def _prepare_invoice_lines(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_invoice_dates(invoices, calendar).selectExpr(
        *SCORECARD_GRAIN,
        "invoice_id",
        "coalesce(invoiced_amount, 0) AS amount",
        "bigint(delay_days) AS delay_days_sum",
        "bigint(delay_days IS NOT NULL) AS delay_days_count",
        "bigint(is_payment_late) AS late_payments",
    )


def _order_agg_exprs(order_count: Column) -> dict[str, Column]:
    ordered = F.sum("ordered")
    received = F.sum("received")
    late_count = F.sum("late_deliveries")
    return {
        "po_lines_count": order_count,
        "po_units_ordered_year": ordered,
        "po_units_received_year": received,
        "po_lt_planned_avg": safe_divide(
            F.sum("planned_days_sum"), F.sum("planned_days_count")
        ),
        "po_lt_actual_avg": safe_divide(
            F.sum("actual_days_sum"), F.sum("actual_days_count")
        ),
        "po_late_count": late_count,
        "po_fillrate_year": safe_divide(received, ordered),
        "po_pct_late": safe_divide(late_count, order_count),
    }


def _invoice_agg_exprs(invoice_count: Column) -> dict[str, Column]:
    late_count = F.sum("late_payments")
    return {
        "invoices_count": invoice_count,
        "invoiced_amount_year": F.sum("amount").cast("double"),
        "payment_delay_days_avg": safe_divide(
            F.sum("delay_days_sum"), F.sum("delay_days_count")
        ),
        "invoices_late_count": late_count,
        "invoices_pct_late": safe_divide(late_count, invoice_count),
    }
