"""Supplier metrics that supplement the scorecard: chronic underfill, rolling performance, OTIF and stockouts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, safe_divide, total, sum_if
from stocklane.functions.months import Period, format_month_index
from stocklane.operators.calendar import filter_to_period
from stocklane.operators.history import consecutive_run_id, explode_month_ranges
from stocklane.operators.joins import drop_null_rows, lookup
from stocklane.operators.procurement.order_lines import with_line_dates
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.policy import FILL_RATE_TARGET


def find_chronic_underfill(
    supplier_years: DataFrame,
    review_year: int,
    target: float = FILL_RATE_TARGET,
    min_years: int = 2,
) -> DataFrame:
    """Find each supplier's maximal runs of at least ``min_years`` consecutive years below the target fill rate."""
    units_ordered = F.sum("po_units_ordered_year")
    units_received = F.sum("po_units_received_year")
    return (
        drop_null_rows(supplier_years, "supplier_id", "year")
        .filter(F.col("po_fillrate_year") < target)
        .withColumn("run", consecutive_run_id(["supplier_id"], "year"))
        .groupBy("supplier_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("years"),
            safe_divide(units_received, units_ordered).alias("fill_rate"),
            (units_ordered - units_received).alias("underfill_units"),
            F.bool_or(F.col("year") == review_year).alias("covers_review_year"),
        )
        .filter(F.col("years") >= min_years)
        .drop("run")
    )


def compute_rolling_performance(
    orders: DataFrame, dates: DataFrame, period: Period, months: int = 12
) -> DataFrame:
    """Compute monthly order and product counts, fill rate and late share per supplier over the trailing ``months``.

    Distinct counts are not additive across months. Each monthly occurrence of an order or product is
    therefore counted only until it recurs or leaves the window. Every window then includes each ID exactly
    once, so a sum gives the distinct count without holding a set of IDs in memory.
    """
    input_period = Period(period.first - months + 1, period.last)
    dated = drop_null_rows(
        filter_to_period(orders, dates, "date_id_po", input_period), "supplier_id"
    )
    # Unpivot each row into an order record and a product record; only the order record has the measures.
    occurrences = (
        dated.selectExpr(
            "supplier_id",
            "month AS first_month",
            """stack(2,
                true, po_id, order_qty, received_qty, is_late,
                false, product_id, NULL, NULL, NULL
            ) AS (is_order, id, ordered, received, late)""",
        )
        .groupBy("supplier_id", "is_order", "id", "first_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("ordered", "received", "late")),
            F.count("late").alias("flags"),
        )
    )

    expiry_month = F.col("first_month") + months
    next_occurrence_month = F.lead("first_month").over(
        Window.partitionBy("supplier_id", "is_order", "id").orderBy("first_month")
    )
    month_ranges = (
        occurrences.withColumn(
            "counts_before", F.least(expiry_month, next_occurrence_month)
        )
        .groupBy("supplier_id", "first_month", "counts_before")
        .agg(
            F.count_if(F.expr("id IS NOT NULL AND is_order")).alias("orders"),
            F.count_if(F.expr("id IS NOT NULL AND NOT is_order")).alias("products"),
            *(
                F.sum(name).alias(name)
                for name in ("ordered", "received", "late", "flags")
            ),
        )
        .withColumn("last_month", expiry_month - 1)
    )

    is_latest_occurrence = F.col("month") < F.col("counts_before")
    return (
        explode_month_ranges(month_ranges, "supplier_id", period)
        .groupBy("supplier_id", "month")
        .agg(
            format_month_index("month").alias("yearmonth"),
            sum_if(is_latest_occurrence, "orders").alias("order_count"),
            sum_if(is_latest_occurrence, "products").alias("product_count"),
            total("ordered").alias("units_ordered"),
            total("received").alias("units_received"),
            safe_divide(total("received"), total("ordered")).alias("fill_rate"),
            safe_divide(F.sum("late"), F.sum("flags")).alias("late_share"),
        )
        .drop("month")
    )


def compute_otif(lines: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Compute the on-time, in-full (OTIF) share of orders per supplier and order year at the end of ``as_of``.

    OTIF is stricter than fill rate, where one line's excess can offset another's shortage. Lateness is derived from
    dates, falling back to ``is_late``. Overdue lines count as both late and short. An order that has not failed is
    ``open`` while a line is outstanding, and ``unknown`` if a date or quantity is invalid. Each share's
    denominator includes only orders with a known outcome.
    """
    dated = with_line_dates(drop_null_rows(lines, "supplier_id"), dates).filter(
        ~holds(F.col("ordered") > as_of)
    )
    has_arrived = F.isnotnull("date_id_actualarrival") & ~holds(
        F.coalesce("arrived", "expected") > as_of
    )
    is_overdue = ~has_arrived & holds(F.col("expected") < as_of)

    def all_lines_satisfy(condition: Column) -> Column:
        outcome = F.when(is_overdue, False).when(has_arrived, condition)
        return F.when(F.bool_or(~outcome), False).when(
            F.count(outcome) == F.count("*"), True
        )

    orders = dated.groupBy("supplier_id", "po_id").agg(
        F.min("year").alias("year"),
        F.bool_and(has_arrived).alias("delivered"),
        F.bool_or(is_overdue).alias("overdue"),
        all_lines_satisfy(
            F.coalesce(F.col("arrived") <= F.col("expected"), F.col("is_late") == 0)
        ).alias("on_time"),
        all_lines_satisfy(F.col("received_qty") >= F.col("order_qty")).alias("in_full"),
    )
    return (
        orders.withColumn("otif", F.col("on_time") & F.col("in_full"))
        .groupBy("supplier_id", "year")
        .agg(
            F.count_if(F.isnull("otif") & ~F.col("delivered")).alias("open_orders"),
            F.count_if(F.isnull("otif") & F.col("delivered")).alias("unknown_orders"),
            F.count("otif").alias("judged_orders"),
            F.count_if("overdue").alias("overdue_orders"),
            *(
                F.avg(F.col(name).cast("int")).alias(f"{name}_share")
                for name in ("on_time", "in_full", "otif")
            ),
        )
    )


def compute_post_delivery_stockouts(
    lines: DataFrame, stock: DataFrame, dates: DataFrame, year: int
) -> DataFrame:
    """Compute each supplier's stockout rates after short and full deliveries in ``year``.

    A stockout is counted if the delivery's position has no stock at the end of the arrival month or the next.
    """
    arrived_lines = filter_to_period(
        lines, dates, "date_id_actualarrival", Period.year(year)
    )
    deliveries = drop_null_rows(
        arrived_lines, "supplier_id", *POSITION_KEY, "order_qty", "received_qty"
    )
    stockout_flags = (
        stock.filter("stock_end <= 0")
        .selectExpr(
            *POSITION_KEY,
            "explode(array(month - 1, month)) AS month",
            "true AS stockout",
        )
        .distinct()
    )

    is_short = F.col("received_qty") < F.col("order_qty")
    has_stockout = F.col("stockout")
    return (
        lookup(deliveries, stockout_flags, *POSITION_KEY, "month")
        .groupBy("supplier_id")
        .agg(
            F.count_if(is_short).alias("short_lines"),
            F.count_if(~is_short).alias("full_lines"),
            F.count_if(is_short & has_stockout).alias("short_stockouts"),
            F.count_if(~is_short & has_stockout).alias("full_stockouts"),
        )
        .withColumns(
            {
                "short_stockout_share": safe_divide("short_stockouts", "short_lines"),
                "full_stockout_share": safe_divide("full_stockouts", "full_lines"),
            }
        )
    )
