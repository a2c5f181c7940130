"""Tests for reallocating order volume between suppliers."""

import math
from collections import Counter, defaultdict

import pytest

from stocklane.operators.procurement.sourcing import SourcingPolicy, plan_volume_moves
from stocklane.plans.procurement.queries import sourcing_moves, sourcing_reallocation
from tests.compare import assert_rows, run_sql
from tests.tables import create_df


def test_moves_prefer_existing_product_suppliers_and_respect_limits(spark):
    sources = create_df(
        spark,
        "product_id string, supplier_id string, units double, risk_score double, category string, subcategory string",
        [
            ("green tea", "risky", 101.0, 50.0, "Drinks", "Tea"),
            ("green tea", "former source", 0.0, 5.0, "Drinks", "Tea"),
            ("spade", "former source", 40.0, 5.0, "Garden", "Tools"),
            ("black tea", "neighbour", 120.0, 10.0, "Drinks", "Tea"),
            ("black tea", "already the largest", 500.0, 1.0, "Drinks", "Tea"),
            ("black tea", "middling", 400.0, 17.0, "Drinks", "Tea"),
            ("black tea", "unscored", 400.0, None, "Drinks", "Tea"),
            ("tea towel", "other category", 400.0, 2.0, "Home", "Tea"),
            ("orphan", "risky", 80.0, 50.0, None, None),
        ],
    )
    assert_rows(
        plan_volume_moves(sources),
        [
            ("green tea", "risky", "former source", 10, "same_product"),
            ("green tea", "risky", "neighbour", 30, "same_subcategory"),
        ],
    )


@pytest.mark.parametrize(
    ("dataset", "policy"),
    [("sf0.01", SourcingPolicy()), ("rough", SourcingPolicy(22, 22, 0.8, 0.5))],
)
def test_reallocation_preserves_product_volume_and_lowers_risk(
    spark, datasets, sample_root, dataset, policy
):
    tables = datasets.get(dataset, sample_root / dataset)
    plan = sourcing_reallocation(spark, tables, policy=policy).collect()
    order_volumes = {
        (row.product_id, row.supplier_id, row.units_before)
        for row in plan
        if row.units_before
    }
    assert order_volumes == set(run_sql(tables, "SELECT * FROM {{sourced_volumes}}"))

    net_shift_by_product = Counter()
    units_before = Counter()
    units_after = Counter()
    for row in plan:
        net_shift_by_product[row.product_id] += row.units_shifted
        units_before[row.supplier_id] += row.units_before
        units_after[row.supplier_id] += row.units_after
        assert row.units_after >= row.units_before * (1 - policy.max_shift)
        assert row.units_shifted >= 0 or row.risk_score >= policy.risky_from
        assert row.units_shifted <= 0 or row.risk_score < policy.sound_below
    assert not any(net_shift_by_product.values())
    assert all(
        units_after[supplier] <= units * (1 + policy.max_growth)
        for supplier, units in units_before.items()
    )
    assert max(units_after.values()) <= max(units_before.values())
    assert (
        sum(row.units_shifted * row.risk_score for row in plan if row.units_shifted) < 0
    )


def test_moves_match_python_reference_implementation(spark, datasets):
    policy = SourcingPolicy(22, 22, 0.8, 0.5)
    sources = run_sql(
        datasets["rough"],
        """SELECT product_id, supplier_id, coalesce(sum(order_qty) FILTER (order_year = 2025), 0),
                  round(risk_score, 9), category || '/' || subcategory
           FROM {{dated_order_lines}}
           LEFT JOIN {{kpi_supplier_risk_score}} USING (supplier_id) LEFT JOIN {{product_labels}} USING (product_id)
           WHERE order_qty > 0 AND product_id || supplier_id IS NOT NULL
           GROUP BY ALL""",
    )
    volumes = Counter()
    risk = {}
    subcategories = {}
    offers = {}
    for product, supplier, units, score, subcategory in sources:
        volumes[supplier] += units
        risk[supplier], subcategories[product] = (
            math.nan if score is None else score
        ), subcategory
        if risk[supplier] >= policy.risky_from:
            offers[supplier, product] = int(units * policy.max_shift)
    capacity = {
        name: min(qty * policy.max_growth, max(volumes.values()) - qty)
        for name, qty in volumes.items()
    }

    moves = Counter()
    for basis, get_market in (
        ("same_product", lambda product: product),
        ("same_subcategory", subcategories.get),
    ):
        queues, markets = defaultdict(list), defaultdict(set)
        for offer in sorted(offers, key=lambda offer: (-risk[offer[0]], offer)):
            queues[get_market(offer[1])] += [offer] * offers[offer]
        offered = Counter(
            {
                market: len(queue)
                for market, queue in queues.items()
                if market is not None
            }
        )
        for product, supplier, *_ in sources:
            if risk[supplier] < policy.sound_below and offered[get_market(product)]:
                markets[supplier].add(get_market(product))
        for to_supplier in sorted(markets, key=lambda name: (risk[name], name)):
            eligible_units = sum(offered[market] for market in markets[to_supplier])
            headroom = capacity[to_supplier]
            for market in markets[to_supplier]:
                for _ in range(
                    min(
                        int(headroom * offered[market] / eligible_units),
                        len(queues[market]),
                    )
                ):
                    from_supplier, product = queues[market].pop(0)
                    offers[from_supplier, product] -= 1
                    capacity[to_supplier] -= 1
                    moves[product, from_supplier, to_supplier, basis] += 1

    assert {basis for *_, basis in moves} == {"same_product", "same_subcategory"}
    expected = [
        (*move_key, units, basis) for (*move_key, basis), units in moves.items()
    ]
    assert_rows(sourcing_moves(spark, datasets["rough"], policy=policy), expected)


def test_no_moves_without_orders(spark, datasets):
    assert sourcing_moves(spark, datasets["empty"]).isEmpty()


def test_policy_rejects_overlapping_risk_thresholds():
    with pytest.raises(ValueError):
        SourcingPolicy(risky_from=10, sound_below=20)
