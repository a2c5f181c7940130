"""Sketches for approximate distinct counts, quantiles and membership tests without rescanning fact tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import coalesce_zero
from stocklane.functions.months import format_month_index
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import drop_null_rows, lookup_attributes
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY, has_line_key
from stocklane.operators.stock.positions import POSITION_KEY, with_position_month

SKETCH_LOG_SIZE = 14
"""A HyperLogLog sketch of 2**14 registers takes about 8 KB and has a standard error under 1%."""

RANK_ACCURACY = 2000
"""Accuracy for ``percentile_approx``; the relative rank error is at most ``1 / RANK_ACCURACY``."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Blocked Bloom filter: each key sets a few bits in one 64-bit word. The filter can therefore be a table of words
# instead of one array that must fit in a task, and building it shuffles each key as just a one-word mask. These
# settings use just over two bytes per key and give a false positive rate of about 0.25%.
_BITS_PER_KEY = 6
_KEYS_PER_BLOCK = 3.5


def selling_position_sketches(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Build an HLL ``sketch`` of positions with units sold, plus exact ``sale_rows``, per category and month.

    Sales are pre-aggregated by position so that best sellers do not skew the product join.
    """
    positions = (
        with_position_month(sales.filter("units_sold > 0"), dates)
        .groupBy(*POSITION_KEY, "month")
        .agg(F.count("*").alias("sale_rows"))
    )
    return (
        lookup_attributes(positions, products, "product_id", "category")
        .groupBy("category", "month")
        .agg(
            format_month_index("month").alias("yearmonth"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_agg(F.xxhash64(*POSITION_KEY), SKETCH_LOG_SIZE).alias(
                "sketch"
            ),
        )
        .drop("month")
    )


def estimate_selling_positions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct positions per category and ``period``: each month, each year and ``all``."""
    periods = F.array("yearmonth", F.substring("yearmonth", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("positions"),
        )
    )


def estimate_lead_time_quantiles(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate lead time quantiles per supplier and order year. A null supplier marks the all-supplier rollup."""
    dated = attach_dates(orders, dates, "date_id_po", year="year")
    quantiles = F.percentile_approx(
        "lead_time_days_actual", list(QUANTILES.values()), RANK_ACCURACY
    )
    return (
        drop_null_rows(dated, "supplier_id", "year", "lead_time_days_actual")
        .groupingSets([["supplier_id", "year"], ["year"]], "supplier_id", "year")
        .agg(
            F.count("*").alias("n_lines"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def order_key_filter(orders: DataFrame, expected_keys: int) -> DataFrame:
    """Build a Bloom filter of all order line keys, with one row per ``block``.

    The number of blocks is stored in that column's metadata.
    """
    n_blocks = max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))
    words = (
        orders.filter(has_line_key())
        .groupBy(_block(n_blocks).alias("block"))
        .agg(F.bit_or(_bits()).alias("word"))
    )
    return words.withMetadata("block", {"blocks": n_blocks})


def find_unmatched_invoice_lines(
    invoices: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Find billed order lines that are definitely absent from the Bloom filter, with their invoice row counts.

    Block indexes and bit masks are computed inline. Even when the filter is too large to broadcast, the
    key is the only invoice data shuffled, and no order rows are shuffled.
    """
    block_index = _block(bloom_filter.schema["block"].metadata["blocks"])
    return (
        invoices.filter(has_line_key())
        .join(bloom_filter, block_index == F.col("block"), "left")
        .filter(F.bitwise_not(coalesce_zero("word")).bitwiseAND(_bits()) != 0)
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*ORDER_LINE_KEY), F.lit(n_blocks))


def _bits() -> Column:
    hash_expr = f"xxhash64('bits', {', '.join(ORDER_LINE_KEY)})"
    bit_offsets = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
