"""The inventory mart: snapshot rows enriched with period, product and store attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import lookup

INVENTORY_GRAIN = ("date_id", "product_id", "store_id")
STOCK_MEASURES = (
    "stock_begin",
    "units_sold",
    "units_replenished",
    "units_returned_resellable",
    "units_shrinkage",
    "stock_end",
)
PRODUCT_ATTRIBUTES = (
    "brand",
    "category",
    "subcategory",
    "price_band",
    "lifecycle_flag",
)
PRODUCT_CLASSES = ("abc_class", "xyz_class")
STORE_ATTRIBUTES = ("store_type", "country", "region")


def with_position_attributes(
    df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    extra_product_columns: Sequence[str] = (),
) -> DataFrame:
    """Join product and store attributes. Duplicate dimension keys produce one output row per match."""
    products = products.select(
        "product_id", *PRODUCT_ATTRIBUTES, *extra_product_columns
    )
    stores = stores.select("store_id", *STORE_ATTRIBUTES)
    enriched = lookup(lookup(df, products, "product_id"), stores, "store_id")
    return enriched.selectExpr(
        *df.columns, *PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES, *extra_product_columns
    )


def build_inventory_mart(
    snapshots: DataFrame, calendar: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the mart at snapshot grain. Rows are not aggregated or filtered, so months without sales are kept."""
    dated = attach_dates(
        snapshots, calendar, "date_id", yearmonth="yearmonth", year="year"
    )
    stock = dated.select(*INVENTORY_GRAIN, "yearmonth", "year", *STOCK_MEASURES)
    return with_position_attributes(stock, products, stores)
