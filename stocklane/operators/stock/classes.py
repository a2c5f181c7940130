"""ABC classification by revenue share and XYZ classification by demand variability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import positive_part, safe_divide, total
from stocklane.functions.months import Period
from stocklane.operators.calendar import filter_to_period
from stocklane.operators.joins import drop_null_rows, lookup_attributes
from stocklane.operators.ordered import with_running_totals

ABC_PERCENT_LIMITS = (80, 95)
XYZ_VARIATION_LIMITS = (0.5, 1.0)


def classify_products(
    sales: DataFrame, dates: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Assign ABC and XYZ classes to products sold in the year and flag differences from the planner's labels."""
    annual_sales = (
        drop_null_rows(
            filter_to_period(sales, dates, "date_id", Period.year(year)), "product_id"
        )
        .groupBy("product_id", "month")
        .agg(total("units_sold").alias("units"), total("net_sales").alias("net_sales"))
        .groupBy("product_id")
        .agg(
            F.sum("net_sales").alias("net_sales"),
            _twelve_month_cv("units").alias("demand_cv"),
        )
    )
    # Keep revenue as decimal until after classification so products exactly on a threshold get the correct class.
    ranked = with_running_totals(
        annual_sales,
        {"revenue": positive_part("net_sales")},
        [F.desc("net_sales"), "product_id"],
    )

    def within_revenue_share(percent: int) -> Column:
        return F.expr(
            f"net_sales > 0 AND (revenue - net_sales) * 100 < revenue_overall * {percent}"
        )

    a_limit, b_limit = ABC_PERCENT_LIMITS
    x_limit, y_limit = XYZ_VARIATION_LIMITS
    demand_cv = F.round("demand_cv", 9)
    abc = (
        F.when(within_revenue_share(a_limit), "A")
        .when(within_revenue_share(b_limit), "B")
        .otherwise("C")
    )
    xyz = (
        F.when(demand_cv <= x_limit, "X").when(demand_cv <= y_limit, "Y").otherwise("Z")
    )
    labels_match = F.equal_null(abc, "abc_class") & F.equal_null(xyz, "xyz_class")
    return lookup_attributes(
        ranked, products, "product_id", "abc_class", "xyz_class"
    ).select(
        "product_id",
        F.col("net_sales").cast("double"),
        abc.alias("abc_class"),
        "demand_cv",
        xyz.alias("xyz_class"),
        (~labels_match).alias("label_changed"),
    )


def _twelve_month_cv(units_col: str) -> Column:
    """Return an aggregate expression for the 12-month coefficient of variation, treating missing months as 0."""
    observed_share = F.count(units_col) / 12
    variance = (
        observed_share * F.var_pop(units_col)
        + observed_share * (1 - observed_share) * F.avg(units_col) ** 2
    )
    mean = F.sum(units_col) / 12
    return F.when(mean > 0, safe_divide(F.sqrt(variance), mean))
