"""Warehouse table catalog: columns, column parsers and key relationships."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from stocklane.functions.cells import (
    ColumnParser,
    flag,
    integer,
    money,
    number,
    tally,
    text,
)

LOADED_AT = "loaded_at"
"""Ingestion timestamp of a fact row. Only required for incremental loads, streams and current order lines."""

# The first column of each dimension is its primary key.
DIMENSIONS: dict[str, dict[str, ColumnParser]] = {
    "dim_date": {
        "date_id": text,
        "calendar_date": text,
        "calendar_year": number,
        "monthnumber": number,
        "yearmonth": text,
    },
    "dim_product": {
        "product_id": text,
        "product_name": text,
        "brand": text,
        "category": text,
        "subcategory": text,
        "price_band": text,
        "lifecycle_flag": text,
        "abc_class": text,
        "xyz_class": text,
    },
    "dim_store": {
        "store_id": text,
        "store_type": text,
        "country": text,
        "region": text,
        "is_store": number,
        "is_dc": number,
    },
    "dim_supplier": {
        "supplier_id": text,
        "supplier_name": text,
        "supplier_category": text,
        "region": text,
        "country": text,
        "reliability_score": number,
        "contract_type": text,
    },
    "dim_channel": {"channel_id": text, "channel_name": text},
    "dim_currency": {"currency_id": text, "currency_code": text},
}

FACTS: dict[str, dict[str, ColumnParser]] = {
    "fact_sales": {
        "date_id": text,
        "product_id": text,
        "store_id": text,
        "channel_id": text,
        "currency_id": text,
        "units_sold": number,
        "net_sales": money,
        "gross_profit": money,
    },
    "fact_returns": {
        "date_id": text,
        "date_id_return": text,
        "product_id": text,
        "store_id": text,
        "channel_id": text,
        "currency_id": text,
        "return_qty": number,
    },
    "fact_inventory_snapshot": {
        "date_id": text,
        "product_id": text,
        "store_id": text,
        "stock_begin": number,
        "units_sold": number,
        "units_replenished": number,
        "units_returned_resellable": number,
        "units_shrinkage": number,
        "stock_end": number,
    },
    "fact_purchase_orders": {
        "po_id": text,
        "po_line_id": text,
        "supplier_id": text,
        "product_id": text,
        "store_id": text,
        "currency_id": text,
        "date_id_po": text,
        "date_id_expectedarrival": text,
        "date_id_actualarrival": text,
        "order_qty": number,
        "received_qty": number,
        "lead_time_days_planned": number,
        "lead_time_days_actual": number,
        "is_late": flag,
        "is_late_po": flag,
    },
    "fact_supplier_invoices": {
        "invoice_id": text,
        "supplier_id": text,
        "currency_id": text,
        "po_id": text,
        "po_line_id": text,
        "date_id_invoice": text,
        "date_id_due": text,
        "date_id_paid": text,
        "invoiced_amount": money,
        "payment_delay_days": number,
        "is_invoice_late": flag,
    },
    "fact_logistics_events": {
        "event_id": text,
        "date_id_event": text,
        "from_store_id": text,
        "to_store_id": text,
        "product_id": text,
        "supplier_id": text,
        "channel_id": text,
        "units_moved": number,
        "units_planned": number,
        "units_damaged": number,
        "transit_days_actual": number,
        "transit_days_planned": number,
        "is_late": flag,
        "remarks": text,
    },
}

RAW_TABLES = DIMENSIONS | FACTS

# Columns that an export may omit because no mart depends on them.
OPTIONAL_COLUMNS = frozenset(
    {
        "product_name",
        "abc_class",
        "xyz_class",
        "channel_name",
        "currency_code",
        "is_late_po",
        "is_invoice_late",
        "remarks",
    }
)

# Alternative column headers accepted in exports. Header matching is always case-insensitive.
HEADER_ALIASES = {"calendar_date": ("date",), "calendar_year": ("year",)}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    **{table: (next(iter(columns)),) for table, columns in DIMENSIONS.items()},
    "fact_inventory_snapshot": ("date_id", "product_id", "store_id"),
    "fact_purchase_orders": ("po_id", "po_line_id"),
    "fact_logistics_events": ("event_id",),
}

# A fact column references the dimension whose primary key appears in its name, e.g. date_id_due, from_store_id.
FOREIGN_KEYS: dict[str, dict[str, str]] = {
    fact: {
        column: dimension
        for column in columns
        for dimension in DIMENSIONS
        if PRIMARY_KEYS[dimension][0] in column
    }
    for fact, columns in FACTS.items()
}

INVENTORY_MART = "mart_inventory_monthly"
BRIDGE_MART = "mart_bridge_sales_inventory_po"
SCORECARD_MART = "mart_supplier_scorecard"
LANE_MART = "mart_dc_flows"

# Parsers for each mart's non-string columns, used when reading a mart back from delimited files.
MART_COLUMN_READERS: dict[str, dict[str, ColumnParser]] = {
    INVENTORY_MART: {
        "year": integer,
        "stock_begin": number,
        "units_sold": number,
        "units_replenished": number,
        "units_returned_resellable": number,
        "units_shrinkage": number,
        "stock_end": number,
    },
    BRIDGE_MART: {
        "units_sold_month": number,
        "net_sales_month": number,
        "gross_profit_month": number,
        "return_qty_month": number,
        "units_replenished_month": number,
        "units_shrinkage_month": number,
        "stock_end_month": number,
        "po_qty_ordered_month": number,
        "po_qty_received_month": number,
        "po_lt_actual_avg": number,
    },
    SCORECARD_MART: {
        "year": integer,
        "po_lines_count": tally,
        "po_units_ordered_year": number,
        "po_units_received_year": number,
        "po_lt_planned_avg": number,
        "po_lt_actual_avg": number,
        "po_late_count": tally,
        "po_fillrate_year": number,
        "po_pct_late": number,
        "invoices_count": tally,
        "invoiced_amount_year": number,
        "payment_delay_days_avg": number,
        "invoices_late_count": tally,
        "invoices_pct_late": number,
        "reliability_score": number,
    },
    LANE_MART: {
        "events_count": tally,
        "units_moved_total": number,
        "late_share": number,
        "units_planned_total": number,
        "damage_loss_total": number,
        "transit_days_avg": number,
    },
}


def get_required_columns(table: str) -> list[str]:
    """Return the columns that an export of a raw table must include."""
    return [column for column in RAW_TABLES[table] if column not in OPTIONAL_COLUMNS]


def get_landing_schema(fact: str) -> StructType:
    """Return a fact table's landing schema: its columns as strings, followed by the ingestion timestamp."""
    fields = [StructField(column, StringType()) for column in FACTS[fact]]
    return StructType([*fields, StructField(LOADED_AT, TimestampType())])
