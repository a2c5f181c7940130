"""Contract penalties for late and short deliveries."""

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import (
    holds,
    coalesce_zero,
    positive_part,
    safe_divide,
    round_to_cents,
    total,
    sum_if,
)
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import drop_null_rows, lookup, deduplicate_dimension
from stocklane.operators.procurement.payables import (
    deduplicate_invoice_lines,
    with_billed_amount,
)


@dataclass(frozen=True)
class PenaltyTerms:
    """Penalty terms for a contract type. Rates are fractions of the value of the affected goods."""

    grace_days: int
    """Number of days a delivery may be late without penalty."""
    daily_rate: float
    """Rate charged on the delivered goods per day after the grace period."""
    late_cap: float
    """Maximum total late penalty rate per line."""
    short_tolerance: float
    """Fraction of the ordered units that may be missing without penalty."""
    short_rate: float
    """Rate charged on the shortfall beyond ``short_tolerance``."""


# The warehouse has no contract data, so these are internal defaults. Longer-term contracts have stricter terms.
STANDARD_PENALTY_TERMS = {
    "Framework": PenaltyTerms(1, 0.005, 0.10, 0.02, 0.15),
    "Annual": PenaltyTerms(2, 0.005, 0.08, 0.05, 0.10),
    "Spot": PenaltyTerms(3, 0.0025, 0.05, 0.05, 0.05),
}

WRITE_OFF_DAYS = 90
"""Open lines overdue by more than this many days are treated as never delivered."""


def compute_supplier_penalties(
    lines: DataFrame,
    invoices: DataFrame,
    dates: DataFrame,
    suppliers: DataFrame,
    as_of: date,
    terms: Mapping[str, PenaltyTerms] = STANDARD_PENALTY_TERMS,
    default_terms: PenaltyTerms = STANDARD_PENALTY_TERMS["Spot"],
) -> DataFrame:
    """Compute penalties accrued by the end of ``as_of`` per supplier, currency and delivery due year.

    Due dates, arrivals and invoices after ``as_of`` are ignored. Lines still open on that date accrue
    late penalties on their ordered units, unless they are written off.

    ``lines`` are current order lines with their ``currency_id``. Each line is priced from its own invoices,
    falling back to the supplier's average billed price for the product on other lines. Chargeable lines
    with neither price are counted in ``unpriced_lines`` and add no penalty.
    """
    contracts = deduplicate_dimension(suppliers, "supplier_id", "contract_type")
    assessed = _with_penalty_charges(
        _get_due_lines_as_of(lines, dates, as_of), contracts, terms, default_terms
    )
    invoice_lines = deduplicate_invoice_lines(invoices, dates).filter(
        F.col("invoiced") <= as_of
    )
    priced = with_billed_amount(assessed, invoice_lines).withColumn(
        "price",
        F.when(
            F.expr("has_arrived AND billed > 0 AND delivered > 0"),
            safe_divide("billed", "delivered"),
        ),
    )

    price = F.col("price")
    late_charge = F.col("late_charge")
    short_charge = F.col("short_charge")
    account_key = ("supplier_id", "contract_type", "currency_id")
    product_totals = priced.groupBy(*account_key, "product_id", "year").agg(
        F.count("*").alias("lines"),
        F.count_if(late_charge > 0).alias("late_lines"),
        F.count_if(short_charge > 0).alias("short_lines"),
        total("short_units").alias("short_units"),
        sum_if(price.isNotNull(), "billed").alias("priced_amount"),
        sum_if(price.isNotNull(), "delivered").alias("priced_units"),
        total(late_charge * price).alias("late_money"),
        total(short_charge * price).alias("short_money"),
        sum_if(price.isNull(), late_charge).alias("late_unpriced"),
        sum_if(price.isNull(), short_charge).alias("short_unpriced"),
        F.count_if(price.isNull() & (late_charge + short_charge > 0)).alias(
            "unpriced_lines"
        ),
    )

    product_window = Window.partitionBy(*account_key, "product_id")
    avg_price = safe_divide(
        F.sum("priced_amount").over(product_window),
        F.sum("priced_units").over(product_window),
    )
    avg_price = F.when(F.isnotnull("product_id"), avg_price)
    late_penalty, short_penalty = (
        round_to_cents(
            F.sum(
                F.col(f"{kind}_money")
                + F.col(f"{kind}_unpriced") * coalesce_zero("usual_price")
            )
        )
        for kind in ("late", "short")
    )
    return (
        product_totals.withColumn("usual_price", avg_price)
        .groupBy(*account_key, "year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lines", "late_lines", "short_lines", "short_units")
            ),
            sum_if(F.isnull("usual_price"), "unpriced_lines").alias("unpriced_lines"),
            F.sum("priced_amount").cast("double").alias("billed_amount"),
            late_penalty.cast("double").alias("late_penalty"),
            short_penalty.cast("double").alias("short_penalty"),
            (late_penalty + short_penalty).cast("double").alias("total_penalty"),
        )
    )


def _get_due_lines_as_of(lines: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Return lines due by ``as_of``, with ``year``, ``has_arrived``, ``delivered`` and ``days_late`` as of that date.

    Arrival timing falls back to lead times when dates are invalid. Lines with no usable timing are excluded.
    """
    dated = attach_dates(
        drop_null_rows(lines, "supplier_id"),
        dates,
        "date_id_expectedarrival",
        due="day",
        year="year",
    )
    dated = attach_dates(dated, dates, "date_id_actualarrival", arrived="day")
    dated = attach_dates(dated, dates, "date_id_po", ordered="day")
    days_past_due = F.datediff(F.lit(as_of), "due")
    delay = F.coalesce(
        F.datediff("arrived", "due"),
        F.col("lead_time_days_actual") - F.col("lead_time_days_planned"),
    )
    arrived_by_cutoff = F.coalesce(
        F.col("arrived") <= as_of,
        coalesce_zero(delay) <= days_past_due,
        F.col("lead_time_days_actual") <= F.datediff(F.lit(as_of), "ordered"),
    )
    has_arrived = F.col("has_arrived")
    outstanding_units = F.when(days_past_due > WRITE_OFF_DAYS, 0.0).otherwise(
        F.col("order_qty")
    )
    return (
        dated.withColumn(
            "has_arrived",
            F.isnotnull("date_id_actualarrival") & holds(arrived_by_cutoff),
        )
        .filter(
            F.when(has_arrived, ~holds(days_past_due < 0)).otherwise(days_past_due > 0)
        )
        .withColumn(
            "delivered",
            F.when(has_arrived, F.col("received_qty")).otherwise(outstanding_units),
        )
        .withColumn("days_late", F.when(has_arrived, delay).otherwise(days_past_due))
    )


def _with_penalty_charges(
    lines: DataFrame,
    contracts: DataFrame,
    terms: Mapping[str, PenaltyTerms],
    default_terms: PenaltyTerms,
) -> DataFrame:
    """Add the chargeable ``short_units``, and the short and late charges as multiples of the unit price."""
    terms_expr = _terms_to_struct(default_terms)
    for contract_type, contract_terms in terms.items():
        matches_type = F.col("contract_type").rlike(
            rf"(?i)\A\s*{re.escape(contract_type)}\s*\z"
        )
        terms_expr = F.when(matches_type, _terms_to_struct(contract_terms)).otherwise(
            terms_expr
        )

    late_rate = F.least(
        positive_part(F.expr("(days_late - terms.grace_days) * terms.daily_rate")),
        "terms.late_cap",
    )
    shortfall = F.expr(
        "order_qty * (1 - terms.short_tolerance) - IF(delivered < 0, 0, delivered)"
    )
    short_units = positive_part(F.round(shortfall, 6))
    return (
        lookup(lines, contracts, "supplier_id")
        .withColumn("terms", terms_expr)
        .withColumns(
            {
                "short_units": short_units,
                "short_charge": short_units * F.col("terms.short_rate"),
                "late_charge": positive_part("delivered") * late_rate,
            }
        )
    )


def _terms_to_struct(terms: PenaltyTerms) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(terms).items())
    )
