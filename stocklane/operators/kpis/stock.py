"""Inventory health KPIs.

These measures read the inventory mart because the bridge mart excludes months without sales,
which are needed to detect dead stock. Each mart row counts as one position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.bands import CoverageThresholds, coverage_band
from stocklane.functions.measures import safe_divide, fraction_where, total, sum_if
from stocklane.functions.months import Period, is_valid_month, month_index
from stocklane.operators.history import previous_month_value
from stocklane.operators.joins import lookup

# Maps each stock risk type to its coverage bands.
RISK_BANDS = {"zero": ["Zero"], "low": ["Low"], "overstock": ["Overstock", "No_Demand"]}

SLICERS = ("yearmonth", "category", "region", "store_type")


def is_active() -> Column:
    """Return a predicate for positions with stock, sales or replenishment in the month."""
    return F.expr(
        "stock_end > 0 OR stock_begin > 0 OR units_sold > 0 OR units_replenished > 0"
    )


def is_at_risk(risk: str) -> Column:
    """Return a predicate for positions whose band is in ``RISK_BANDS[risk]``."""
    return F.col("band").isin(RISK_BANDS[risk])


def banded_positions(
    inventory: DataFrame, year: int, limits: CoverageThresholds = CoverageThresholds()
) -> DataFrame:
    """Return the year's active positions with their coverage ``band``. All risk shares are based on these rows."""
    active = inventory.filter((F.col("year") == year) & is_active())
    return active.withColumn("band", coverage_band("stock_end", "units_sold", limits))


def compute_stock_trend(inventory: DataFrame) -> DataFrame:
    """Compute total closing stock per month and its change from the previous calendar month."""
    monthly_stock = (
        inventory.filter(is_valid_month("yearmonth"))
        .groupBy("yearmonth")
        .agg(
            F.count("*").alias("positions"), total("stock_end").alias("stock_end_total")
        )
    )
    previous_stock = previous_month_value("stock_end_total", month_index("yearmonth"))
    return monthly_stock.withColumn(
        "stock_change", F.col("stock_end_total") - previous_stock
    )


def active_share(inventory: DataFrame, year: int) -> DataFrame:
    """Compute the monthly count and share of active positions."""
    return (
        inventory.filter(F.col("year") == year)
        .groupBy("yearmonth")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(is_active()).alias("active_positions"),
            fraction_where(is_active()).alias("active_share"),
        )
    )


def compute_band_concentration(positions: DataFrame) -> DataFrame:
    """Aggregate position counts and stock by coverage band, with each band's share of both totals."""
    bands = positions.groupBy("band").agg(
        F.count("*").alias("positions"), total("stock_end").alias("stock_units")
    )
    global_window = Window.partitionBy()
    return bands.withColumns(
        {
            "position_share": safe_divide(
                "positions", F.sum("positions").over(global_window)
            ),
            "stock_share": safe_divide(
                "stock_units", F.sum("stock_units").over(global_window)
            ),
        }
    )


def compute_monthly_risk(positions: DataFrame, risk: str) -> DataFrame:
    """Compute the monthly count and share of banded positions with the given risk type."""
    return positions.groupBy("yearmonth").agg(
        F.count("*").alias("active_positions"),
        F.count_if(is_at_risk(risk)).alias(f"{risk}_positions"),
        fraction_where(is_at_risk(risk)).alias(f"{risk}_share"),
    )


def compute_category_risk(positions: DataFrame) -> DataFrame:
    """Compute the zero-stock, low-stock and overstock shares of banded positions per category."""
    shares = [
        fraction_where(is_at_risk(risk)).alias(f"{risk}_share") for risk in RISK_BANDS
    ]
    return positions.groupBy("category").agg(
        F.count("*").alias("active_positions"), *shares
    )


def build_slicer_cube(positions: DataFrame) -> DataFrame:
    """Compute risk shares for every subset of ``SLICERS``. ``rolled_up`` is a bitmask of the omitted slicers.

    ``DataFrame.cube`` with a distinct count would shuffle sixteen copies of every position. Pre-aggregating
    and repartitioning by product lets each product's few rows be expanded and merged within one task.
    """
    additive_measures = ("active_positions", "stock_units", *RISK_BANDS)
    pre_aggregated = positions.groupBy("product_id", *SLICERS).agg(
        F.count("*").alias("active_positions"),
        total("stock_end").alias("stock_units"),
        *(F.count_if(is_at_risk(risk)).alias(risk) for risk in RISK_BANDS),
    )
    masked_slicers = {
        slicer: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(slicer))
        for bit, slicer in enumerate(reversed(SLICERS))
    }
    per_product = (
        pre_aggregated.repartition("product_id")
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SLICERS) - 1)))
        )
        .withColumns(masked_slicers)
        .groupBy("product_id", "rolled_up", *SLICERS)
        .agg(*(F.sum(name).alias(name) for name in additive_measures))
    )
    return per_product.groupBy("rolled_up", *SLICERS).agg(
        F.sum("active_positions").alias("active_positions"),
        F.count("product_id").alias("products"),
        F.sum("stock_units").alias("stock_units"),
        *(
            safe_divide(F.sum(risk), F.sum("active_positions")).alias(f"{risk}_share")
            for risk in RISK_BANDS
        ),
    )


def capital_trapped(positions: DataFrame, bridge: DataFrame, year: int) -> DataFrame:
    """Value December's overstock and no-demand stock per category at the year's cost of goods sold.

    No table provides costs, so a product's unit cost is (net sales - gross profit) / units sold. Stock
    without a unit cost is reported as ``uncosted_units`` rather than silently valued at 0.
    """
    return compute_stock_exposure(
        positions.filter(_is_trapped(year)), bridge, year
    ).drop("active_positions", "zero_positions")


def compute_stock_exposure(
    positions: DataFrame, bridge: DataFrame, year: int
) -> DataFrame:
    """Compute :func:`capital_trapped` measures plus active and zero-stock position counts per category in one pass."""
    units_sold = total("units_sold_month")
    cost = total("net_sales_month") - total("gross_profit_month")
    unit_costs = (
        bridge.filter(Period.year(year).has_month("yearmonth"))
        .groupBy("product_id")
        .agg(F.when(units_sold > 0, safe_divide(cost, units_sold)).alias("unit_cost"))
    )
    predicates = {
        "active_positions": F.lit(True),
        "zero_positions": is_at_risk("zero"),
        "positions": _is_trapped(year),
    }
    per_product = positions.groupBy("category", "product_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in predicates.items()),
        F.sum(F.when(_is_trapped(year), F.col("stock_end"))).alias("units"),
    )
    return (
        lookup(per_product, unit_costs, "product_id")
        .groupBy("category")
        .agg(
            *(F.sum(name).alias(name) for name in predicates),
            F.sum("units").alias("trapped_units"),
            total(F.col("units") * F.col("unit_cost")).alias("trapped_value"),
            sum_if(F.isnull("unit_cost"), "units").alias("uncosted_units"),
        )
    )


def _is_trapped(year: int) -> Column:
    return Period.year_end(year).has_month("yearmonth") & is_at_risk("overstock")
