"""Accounts payable: invoice deduplication, aging, cash flow and overbilling detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide, round_to_cents, total, sum_if
from stocklane.functions.months import month_index_from_date, format_month_index
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import lookup, union_tables
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY
from stocklane.sources.scratch import materialize_to_parquet

INVOICE_LINE_KEY = ("invoice_id", *ORDER_LINE_KEY, "supplier_id", "currency_id")
"""Deduplication key: invoice rows that match on these columns are resends of the same line."""


def deduplicate_invoice_lines(invoices: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per line, with its earliest ``invoiced``, ``due`` and ``paid`` dates and maximum ``amount``.

    ``is_paid`` is true whenever a payment date ID is present, even if it does not resolve to a date.
    """
    dated = attach_dates(invoices, dates, "date_id_invoice", invoiced="day")
    dated = attach_dates(dated, dates, "date_id_due", due="day")
    dated = attach_dates(dated, dates, "date_id_paid", paid="day")
    return dated.groupBy(*INVOICE_LINE_KEY).agg(
        *(F.min(name).alias(name) for name in ("invoiced", "due", "paid")),
        F.max("invoiced_amount").alias("amount"),
        (F.count("date_id_paid") > 0).alias("is_paid"),
    )


def with_billed_amount(lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Add ``billed``, the total invoiced for each order line in the order's currency, net of credit notes."""
    billed_totals = invoice_lines.groupBy(*ORDER_LINE_KEY, "currency_id").agg(
        F.sum("amount").alias("billed")
    )
    return lookup(lines, billed_totals, *ORDER_LINE_KEY, "currency_id")


def compute_payables_aging(lines: DataFrame, as_of: date) -> DataFrame:
    """Sum invoice lines outstanding at the end of ``as_of`` per supplier and currency, bucketed by days past due."""
    days_past_due = F.datediff(F.lit(as_of), "due")
    buckets = {
        "not_due": days_past_due <= 0,
        "due_1_30": days_past_due.between(1, 30),
        "due_31_90": days_past_due.between(31, 90),
        "due_over_90": days_past_due > 90,
        "due_unknown": days_past_due.isNull(),
    }
    return (
        lines.filter(
            (F.col("invoiced") <= as_of) & (F.isnull("paid") | (F.col("paid") > as_of))
        )
        .groupBy("supplier_id", "currency_id")
        .agg(
            F.count("*").alias("open_lines"),
            total("amount").cast("double").alias("amount_open"),
            *(
                sum_if(condition, "amount").cast("double").alias(name)
                for name, condition in buckets.items()
            ),
        )
    )


def compute_cash_flow(
    sales: DataFrame, lines: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute sales, supplier billings, payments and running cash and payables balances per currency and month.

    Amounts without a valid date are reported under a null month and excluded from both balances. A payment only
    reduces payables once its invoice is booked, so the balance matches :func:`compute_payables_aging` at month end.
    """
    revenue = attach_dates(sales, dates, "date_id", month="month").select(
        "currency_id", "month", "net_sales"
    )
    entries = lines.withColumns(
        {name: month_index_from_date(name) for name in ("invoiced", "paid")}
    ).selectExpr(
        "currency_id",
        """stack(3,
            true, invoiced, amount, NULL, amount,
            is_paid, paid, NULL, amount, NULL,
            invoiced + paid IS NOT NULL, greatest(invoiced, paid), NULL, NULL, -amount
        ) AS (happened, month, invoiced, paid, debt)""",
    )
    monthly_totals = (
        union_tables(revenue, entries.filter("happened"))
        .groupBy("currency_id", "month")
        .agg(
            *(
                total(name).alias(name)
                for name in ("net_sales", "invoiced", "paid", "debt")
            )
        )
    )
    window = Window.partitionBy("currency_id").orderBy(F.asc_nulls_last("month"))
    has_month = F.isnotnull("month")
    net_cash = F.col("net_sales") - F.col("paid")
    measures = {
        "takings": F.col("net_sales"),
        "billed": F.col("invoiced"),
        "paid": F.col("paid"),
        "net_cash": net_cash,
        "cumulative_net_cash": F.when(has_month, F.sum(net_cash).over(window)),
        "owed_to_suppliers": F.when(has_month, F.sum("debt").over(window)),
    }
    return monthly_totals.select(
        "currency_id",
        format_month_index("month").alias("yearmonth"),
        *(amount.cast("double").alias(name) for name, amount in measures.items()),
    )


def find_overbilled_lines(
    lines: DataFrame, invoice_lines: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Find current order lines billed with nothing delivered, or at more than ``tolerance`` above ``usual_price``.

    ``usual_price`` is the mode of the billed price per received unit, rounded to cents, for each supplier, product
    and currency. Ties resolve to the lowest price. Duplicate billing, billing for undelivered units and price
    increases are not distinguished. A delivery with a null received quantity is treated as complete.
    """
    price_key = ("supplier_id", "product_id", "currency_id")
    units = F.col("units")
    amount = F.col("billed_amount")
    priced = materialize_to_parquet(
        with_billed_amount(lines, invoice_lines)
        .filter("billed > 0")
        .withColumn(
            "units",
            F.expr(
                "coalesce(received_qty, IF(date_id_actualarrival IS NULL, 0, order_qty))"
            ),
        )
        .select(
            *ORDER_LINE_KEY,
            *price_key,
            "received_qty",
            F.col("billed").cast("double").alias("billed_amount"),
            "units",
        )
        .withColumn("price", round_to_cents(safe_divide(amount, units)))
    )
    modal_prices = (
        priced.filter("received_qty > 0")
        .groupBy(*price_key, "price")
        .count()
        .groupBy(*price_key)
        .agg(
            F.min_by("price", F.struct(-F.col("count"), "price"))
            .cast("double")
            .alias("usual_price")
        )
    )
    return (
        lookup(priced, modal_prices, *price_key)
        .filter(
            (units <= 0) | (F.col("price") > F.col("usual_price") * (1 + tolerance))
        )
        .withColumn(
            "excess_amount",
            amount - F.when(units > 0, units * F.col("usual_price")).otherwise(0),
        )
        .drop("units", "price")
    )
