"""Supplier concentration per product and reallocation of order volume away from high-risk suppliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.functions.measures import (
    coalesce_zero,
    safe_divide,
    total,
    truncate_units,
)
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import (
    drop_null_rows,
    lookup,
    lookup_attributes,
    union_tables,
)
from stocklane.operators.ordered import allocate_in_order
from stocklane.sources.scratch import materialize_to_parquet

# Join keys for finding an alternative supplier, in priority order: suppliers of the same product,
# then suppliers of products in the same subcategory.
_MARKET_KEYS = {
    "same_product": ("product_id",),
    "same_subcategory": ("category", "subcategory"),
}


@dataclass(frozen=True)
class SourcingPolicy:
    """Limits on reallocating order volume between suppliers."""

    risky_from: float = 20
    """Suppliers with a risk score at or above this threshold can lose volume."""
    sound_below: float = 15
    """Suppliers with a risk score below this threshold can gain volume. Unscored suppliers are unaffected."""
    max_shift: float = 0.5
    """Maximum fraction of a supplier's volume of a product to reallocate, so that it remains a source."""
    max_growth: float = 0.25
    """Maximum growth per supplier, as a fraction of its total volume."""

    def __post_init__(self):
        if self.sound_below > self.risky_from or not 0 <= self.max_shift <= 1:
            raise InvalidOptionError(
                "sound suppliers must score below risky ones, and max_shift must be a share"
            )


def sourced_volumes(lines: DataFrame, dates: DataFrame, year: int) -> DataFrame:
    """Return the ``units`` ordered in ``year`` for every product-supplier pair with a current line in any year."""
    valid_lines = drop_null_rows(lines, "product_id", "supplier_id").filter(
        "order_qty > 0"
    )
    return (
        attach_dates(valid_lines, dates, "date_id_po", year="year")
        .groupBy("product_id", "supplier_id")
        .agg(total(F.when(F.col("year") == year, F.col("order_qty"))).alias("units"))
    )


def compute_product_dependency(volumes: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each product's top supplier, that supplier's share and risk, and the Herfindahl-Hirschman index."""
    total_units = F.sum("units")
    products = (
        volumes.filter("units > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("suppliers"),
            total_units.alias("units_ordered"),
            F.min_by("supplier_id", F.struct(-F.col("units"), "supplier_id")).alias(
                "top_supplier_id"
            ),
            safe_divide(F.max("units"), total_units).alias("top_share"),
            safe_divide(F.sum(F.col("units") ** 2), total_units**2).alias(
                "concentration"
            ),
        )
    )
    risk_scores = scores.selectExpr(
        "supplier_id AS top_supplier_id", "risk_score AS top_risk_score"
    )
    return lookup(products, risk_scores, "top_supplier_id")


def enrich_sourced_volumes(
    volumes: DataFrame, scores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the supplier's risk score and the product's category and subcategory to sourced volumes."""
    scored = lookup(volumes, scores.select("supplier_id", "risk_score"), "supplier_id")
    return materialize_to_parquet(
        lookup_attributes(scored, products, "product_id", "category", "subcategory")
    )


def plan_volume_moves(
    sources: DataFrame, policy: SourcingPolicy = SourcingPolicy()
) -> DataFrame:
    """Plan whole-unit reallocations of product volume from high-risk to low-risk suppliers.

    The highest-risk volume is allocated first, to the lowest-risk supplier with spare capacity. Growth is
    capped by the policy and by the largest supplier's current volume, so the portfolio's top share never
    rises. Unallocated volume stays with its supplier. Returns ``product_id``, ``from_supplier_id``,
    ``to_supplier_id``, ``units`` and ``basis``, the market in which the new supplier was matched.
    """
    offers = sources.filter(F.col("risk_score") >= policy.risky_from).withColumn(
        "units", truncate_units(F.col("units") * policy.max_shift)
    )
    low_risk = sources.filter(F.col("risk_score") < policy.sound_below)
    capacity = materialize_to_parquet(_compute_spare_capacity(sources, policy))

    moves = []
    for basis, keys in _MARKET_KEYS.items():
        eligible = drop_null_rows(offers, *keys).filter("units > 0")
        moved = materialize_to_parquet(
            _match_offers_to_bids(
                eligible,
                _split_capacity_by_market(low_risk, capacity, eligible, keys),
                keys,
            )
        )
        moves.append(moved.withColumn("basis", F.lit(basis)))
        offers = _deduct_moved_units(
            offers,
            "units",
            moved,
            product_id="product_id",
            supplier_id="from_supplier_id",
        )
        capacity = _deduct_moved_units(
            capacity, "room", moved, supplier_id="to_supplier_id"
        )
    return union_tables(*moves)


def apply_volume_moves(sources: DataFrame, moves: DataFrame) -> DataFrame:
    """Return units per product and supplier before and after the moves. Product totals are preserved."""
    ledger = union_tables(
        sources.filter("units > 0").selectExpr(
            "product_id", "supplier_id", "units AS before"
        ),
        moves.selectExpr(
            "product_id", "from_supplier_id AS supplier_id", "-units AS change"
        ),
        moves.selectExpr(
            "product_id", "to_supplier_id AS supplier_id", "units AS change"
        ),
    )
    volumes = ledger.groupBy("product_id", "supplier_id").agg(
        total("before").alias("units_before"),
        total("change").alias("units_shifted"),
        (total("before") + total("change")).alias("units_after"),
    )
    return lookup_attributes(volumes, sources, "supplier_id", "risk_score")


def _compute_spare_capacity(sources: DataFrame, policy: SourcingPolicy) -> DataFrame:
    volumes = sources.groupBy("supplier_id").agg(F.sum("units").alias("size"))
    volume = F.col("size")
    max_volume = volumes.agg(F.max("size")).scalar()
    return volumes.select(
        "supplier_id",
        F.least(volume * policy.max_growth, max_volume - volume).alias("room"),
    )


def _split_capacity_by_market(
    low_risk: DataFrame, capacity: DataFrame, offers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``units`` that each low-risk supplier can accept in each of its markets.

    Spare capacity is split in proportion to the offered volume, so markets can be allocated independently.
    """
    market_totals = offers.groupBy(*keys).agg(F.sum("units").alias("on_offer"))
    bidders = low_risk.select(*keys, "supplier_id", "risk_score").distinct()
    bidders = drop_null_rows(lookup(bidders, market_totals, *keys), "on_offer")
    eligible_totals = bidders.groupBy("supplier_id").agg(
        F.sum("on_offer").alias("in_reach")
    )
    units = truncate_units(safe_divide(F.col("room") * F.col("on_offer"), "in_reach"))
    return lookup(
        bidders, eligible_totals.join(capacity, "supplier_id"), "supplier_id"
    ).withColumn("units", units)


def _match_offers_to_bids(
    offers: DataFrame, bids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate offers to bids within each market, matching the highest-risk offer to the lowest-risk bid first."""
    supply = offers.selectExpr(
        *keys,
        "units",
        "true AS gives",
        "struct(supplier_id, product_id) AS party",
        "-round(risk_score, 9) AS turn",
    )
    demand = bids.filter("units > 0").selectExpr(
        *keys,
        "units",
        "false AS gives",
        "struct(supplier_id, string(NULL) AS product_id) AS party",
        "round(risk_score, 9) AS turn",
    )
    return allocate_in_order(
        union_tables(supply, demand), keys, ["turn", "party"]
    ).selectExpr(
        "giver.product_id",
        "giver.supplier_id AS from_supplier_id",
        "taker.supplier_id AS to_supplier_id",
        "units",
    )


def _deduct_moved_units(
    df: DataFrame, column: str, moves: DataFrame, **keys: str
) -> DataFrame:
    """Subtract moved units from ``column``. ``keys`` maps the join keys in ``df`` to those in ``moves``."""
    moved = moves.groupBy(
        *(F.col(source).alias(key) for key, source in keys.items())
    ).agg(F.sum("units").alias("moved"))
    return (
        lookup(df, moved, *keys)
        .withColumn(column, F.col(column) - coalesce_zero("moved"))
        .drop("moved")
    )
