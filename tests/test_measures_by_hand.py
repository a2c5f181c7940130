"""Edge-case tests for dashboard measures and analyses against hand-calculated results."""

from datetime import date

import pytest

from stocklane.plans import discover_plans
from tests.compare import assert_rows
from tests.tables import (
    invoice,
    open_order,
    order,
    sale,
    sale_return,
    shipment,
    snapshot,
    parse_utc,
)


@pytest.fixture
def ask(spark, make_tables):
    """Return a function that runs a named query on a warehouse built from the given rows."""
    return lambda query_name, **tables: discover_plans()[query_name](
        spark, make_tables(**tables)
    )


def make_position(stock_end, units_sold, **overrides):
    return (
        snapshot(
            stock_begin=0,
            units_replenished=0,
            stock_end=stock_end,
            units_sold=units_sold,
        )
        | overrides
    )


# Bands: Unknown, Zero, No_Demand, Low, Healthy (30 and 180 days), Overstock; then an inactive and a prior-year row.
POSITIONS = [
    make_position(0, None, stock_begin=1),
    make_position(0, 1),
    make_position(1, 0),
    make_position(29, 30),
    make_position(30, 30),
    make_position(180, 30),
    make_position(181, 30),
    make_position(0, 0),
    make_position(5, 5, date_id="20241231"),
]


def test_active_position_requires_a_positive_quantity(ask):
    rows = [
        *POSITIONS,
        make_position(None, -1),
        make_position(0, 0, units_replenished=0.5),
    ]
    assert_rows(
        ask("kpi_active_positions", fact_inventory_snapshot=rows),
        [("202503", 10, 8, 0.8)],
    )


def test_healthy_coverage_band_includes_30_and_180_days(ask):
    bands = {
        "Unknown": (1, 0),
        "Zero": (1, 0),
        "No_Demand": (1, 1),
        "Low": (1, 29),
        "Healthy": (2, 210),
    }
    expected = [
        (band, n, units, n / 7, units / 421)
        for band, (n, units) in (bands | {"Overstock": (1, 181)}).items()
    ]
    assert_rows(ask("kpi_coverage_bands", fact_inventory_snapshot=POSITIONS), expected)


def test_risk_denominators_include_unknown_positions(ask):
    assert_rows(
        ask("kpi_zero_stock_exposure", fact_inventory_snapshot=POSITIONS),
        [("202503", 7, 1, 1 / 7)],
    )
    assert_rows(
        ask("kpi_overstock_share", fact_inventory_snapshot=POSITIONS),
        [("202503", 7, 2, 2 / 7)],
    )
    by_category_df = ask(
        "kpi_category_risk",
        fact_inventory_snapshot=[*POSITIONS, make_position(-1, 1, product_id="p1")],
    )
    assert_rows(
        by_category_df, [("Drinks", 7, 1 / 7, 1 / 7, 2 / 7), (None, 1, 1, 0, 0)]
    )


def test_cube_distinguishes_totals_from_null_dimension_values(ask):
    rows = [
        make_position(0, 1),
        make_position(1, 2, store_id="S2"),
        make_position(7, 1, product_id=None),
    ]
    cube_df = ask("kpi_slicer_cube", fact_inventory_snapshot=rows)
    assert cube_df.count() == 8 * 2 + 8
    assert_rows(
        cube_df.filter("rolled_up IN (11, 15)").drop(
            "yearmonth", "region", "store_type"
        ),
        [
            (11, "Drinks", 2, 1, 1, 0.5, 0.5, 0),
            (11, None, 1, 0, 7, 0, 0, 1),
            (15, None, 3, 1, 8, 1 / 3, 1 / 3, 1 / 3),
        ],
    )


def test_overview_uses_annual_totals_instead_of_averaging_monthly_rates(ask):
    overview_df = ask(
        "kpi_executive_overview",
        fact_inventory_snapshot=[*POSITIONS, make_position(7, 1, date_id="20251231")],
        fact_sales=[sale()],
        fact_purchase_orders=[
            order(received_qty=5),
            order(order_qty=30, received_qty=30),
        ],
        fact_logistics_events=[
            shipment(is_late=1),
            *[shipment(date_id_event="20251231")] * 3,
        ],
    )
    assert_rows(overview_df, [(2025, 7 * 6, 1 / 8, 35 / 40, 1 / 4)])


def test_overdelivery_offsets_underfill_only_within_same_position_and_month(ask):
    orders = [
        order(received_qty=4),
        order(received_qty=12),
        order(store_id="S2", received_qty=99),
        open_order(),
    ]
    orders += [
        order(product_id="unlisted", date_id_actualarrival=day, received_qty=9)
        for day in (20251231, 20260101)
    ]
    monthly_df = ask("kpi_underfill_exposure", fact_purchase_orders=orders)
    assert_rows(monthly_df, [("202503", 30, 4, 4 / 30), ("202512", 10, 1, 0.1)])
    by_subcategory_df = ask("kpi_underfill_by_subcategory", fact_purchase_orders=orders)
    assert_rows(by_subcategory_df, [("Tea", 30, 4, 4 / 30), (None, 10, 1, 0.1)])


def test_underfill_ranking_breaks_ties_by_id_and_treats_overdelivery_as_zero(ask):
    orders = [
        order(supplier_id=supplier_id, received_qty=units)
        for supplier_id, units in dict(B=8, A=8, C=4, D=15).items()
    ]
    assert_rows(
        ask("kpi_supplier_concentration", fact_purchase_orders=orders),
        [
            ("C", 6, 1, 0.6, 0.6),
            ("A", 2, 2, 0.2, 0.8),
            ("B", 2, 3, 0.2, 1),
            ("D", 0, 4, 0, 1),
        ],
    )


def test_reliability_bands_are_left_closed_and_delay_bands_are_right_closed(ask):
    cases = {"A": (0.79, 7), "B": (0.8, 9), "C": (0.9, 9.5), "D": (None, None)}
    matrix_df = ask(
        "kpi_reliability_delay_matrix",
        dim_supplier=[
            {"supplier_id": supplier_id, "reliability_score": score}
            for supplier_id, (score, _) in cases.items()
        ],
        fact_purchase_orders=[
            order(supplier_id=supplier_id, lead_time_days_actual=days)
            for supplier_id, (_, days) in cases.items()
        ],
    )
    bands = [
        ("<0.80", "On_Time"),
        ("0.80–0.90", "Up_To_2"),
        (">0.90", "Over_2"),
        ("Unknown", "Unknown"),
    ]
    assert_rows(matrix_df, [(*pair, 1, 1) for pair in bands])


def test_rates_of_one_or_more_fall_in_last_histogram_bin(ask):
    received_qtys = (-1, 3.5, 9.99, 10, 30)
    orders = [
        order(supplier_id=i, received_qty=units, is_late=None)
        for i, units in enumerate(received_qtys)
    ]
    histogram_df = ask("kpi_fill_late_distribution", fact_purchase_orders=orders)
    fill_rate_bins = [
        ("fill_rate", *row)
        for row in [(0, 1, 0.2), (7, 1, 0.2), (19, 1, 0.2), (20, 2, 0.4)]
    ]
    assert_rows(histogram_df, [*fill_rate_bins, ("late_share", 0, 5, 1)])


def test_top_ten_risk_ranking_breaks_ties_by_lowest_supplier_id(ask):
    suppliers = [
        {"supplier_id": supplier_id, "reliability_score": 1}
        for supplier_id in "ABCDEFGHIJK"
    ]
    orders = [
        order(supplier_id=supplier_id, is_late=supplier_id == "K")
        for supplier_id in "ABCDEFGHIJKL"
    ]
    high_risk_df = ask(
        "kpi_high_risk_suppliers", dim_supplier=suppliers, fact_purchase_orders=orders
    )
    assert_rows(
        high_risk_df,
        [
            (supplier_id, rank, 40 * (rank == 1), None, 10)
            for rank, supplier_id in enumerate("KABCDEFGHI", 1)
        ],
    )


def test_avg_transit_time_weights_lanes_by_event_count_and_skips_null_times(ask):
    events = [
        shipment(),
        shipment(transit_days_actual=None),
        shipment(to_store_id="S2", transit_days_actual=5),
    ]
    events += [
        shipment(from_store_id="S2", transit_days_actual=None),
        shipment(date_id_event="20260101"),
    ]
    transit_times_df = ask("kpi_avg_transit_time", fact_logistics_events=events)
    assert_rows(
        transit_times_df,
        [("DC_to_Store", 3, 3), ("Store_to_Store", 0, None), ("All", 3, 3)],
    )


def test_late_trend_spans_year_boundary_but_not_missing_months(ask):
    flags = [
        ("20241231", 1),
        ("20250101", 1),
        ("20250131", 0),
        ("20250301", 0),
        ("20250401", None),
    ]
    trend_df = ask(
        "kpi_late_trend",
        fact_logistics_events=[shipment(date_id_event=d, is_late=f) for d, f in flags],
    )
    consecutive_months = [("202412", 1, 1, None), ("202501", 2, 0.5, -0.5)]
    assert_rows(
        trend_df,
        [*consecutive_months, ("202503", 1, 0, None), ("202504", 0, None, None)],
    )


def test_destination_exposure_ties_share_rank_and_skip_next_rank(ask):
    events = [
        shipment(to_store_id=store, is_late=is_late)
        for store, is_late in [("S1", 1), ("S1", 0), (None, 1), ("S2", 0)]
    ]
    exposure_df = ask("kpi_destination_exposure", fact_logistics_events=events)
    assert_rows(
        exposure_df,
        [("S1", 2, 6, 1, 0.5, 1), (None, 1, 3, 1, 0.5, 1), ("S2", 1, 3, 0, 0, 3)],
    )


def test_invoices_paid_on_due_date_or_unpaid_are_not_late(ask):
    invoices = [invoice(date_id_paid=day) for day in ("20250410", "20250411", None)]
    delays_df = ask("invoice_payment_delay", fact_supplier_invoices=invoices)
    assert_rows(
        delays_df.select(
            "paid_date", "delay_days", "is_payment_late", "stored_differs"
        ),
        [
            (date(2025, 4, 10), 0, False, False),
            (date(2025, 4, 11), 1, True, True),
            (None, None, False, False),
        ],
    )


def test_turnover_averages_max_monthly_stock_over_twelve_months(ask):
    turnover_df = ask(
        "inventory_turnover",
        fact_sales=[sale(), sale(), sale(product_id="P2", units_sold=0)],
        fact_inventory_snapshot=[
            snapshot(stock_end=12),
            snapshot(stock_end=36),
            snapshot(store_id=None, stock_end=12),
        ],
    )
    assert_rows(turnover_df, [("Drinks", 1, 12, 8, 4 * 6, 12 / 24, 8 / 24)])


def test_missing_or_on_target_year_ends_underfill_streak(ask):
    received_by_supplier = {
        "gap": {2022: 5, 2024: 5, 2025: 9},
        "target": {2022: 9.4, 2023: 9.4, 2024: 9.5, 2025: 1},
    }
    orders = [
        order(supplier_id=supplier_id, date_id_po=f"{year}0301", received_qty=units)
        for supplier_id, received_by_year in received_by_supplier.items()
        for year, units in received_by_year.items()
    ]
    streaks_df = ask("chronic_underfill_suppliers", fact_purchase_orders=orders)
    assert_rows(
        streaks_df,
        [
            ("gap", 2024, 2025, 2, 0.7, 6, True),
            ("target", 2022, 2023, 2, 0.94, 1.2, False),
        ],
    )


def test_stockout_is_linked_to_order_only_in_arrival_month_or_next(ask):
    orders = [
        order(po_id=month, date_id_actualarrival=f"20250{month}10", received_qty=9)
        for month in range(1, 6)
    ]
    stockouts = [snapshot(stock_end=0), snapshot(date_id="20250430", stock_end=0)]
    result_df = ask(
        "underfill_stockout_link",
        fact_purchase_orders=[*orders, order()],
        fact_inventory_snapshot=stockouts,
    )
    assert_rows(result_df, [("V1", 5, 1, 3, 1, 0.6, 1)])


def test_top_supplier_ties_are_broken_by_lowest_id(ask):
    orders = [
        order(po_id=supplier_id, supplier_id=supplier_id, order_qty=n)
        for supplier_id, n in dict(V2=10, V1=10, V3=5, V4=0).items()
    ]
    assert_rows(
        ask("supplier_dependency", fact_purchase_orders=orders),
        [("P1", 3, 25, "V1", 0.4, 0.36, 2)],
    )


def test_dc_matching_overall_late_rate_is_not_a_bottleneck(ask):
    events = [shipment(is_late=1, to_store_id="D1"), shipment(from_store_id="D2")]
    events += [shipment(from_store_id="WEB", is_late=flag) for flag in (0, 1, None)]
    assert_rows(
        ask("dc_bottlenecks", fact_logistics_events=events).drop("yearmonth"),
        [
            ("D1", 3, 3, 1, 1, 0.5, True),
            ("D2", 0, 3, 1, 0, 0.5, False),
            ("WEB", 0, 9, 3, 0.5, 0.5, False),
        ],
    )


def test_activity_without_null_safe_key_match_in_sales_is_dropped(ask):
    dropped_df = ask(
        "bridge_dropped_activity",
        fact_sales=[sale(), sale(store_id=None)],
        fact_returns=[
            sale_return(store_id=None),
            sale_return(store_id="S2", return_qty=3),
        ],
        fact_inventory_snapshot=[
            snapshot(date_id="20250401", stock_end=units) for units in (4, 9)
        ],
        fact_purchase_orders=[open_order()],
    )
    expected = [
        ("returns", "202503", 2, 1, 4, 3, 0.5),
        ("inventory", "202504", 1, 1, 9, 9, 1),
    ]
    assert_rows(dropped_df, [*expected, ("orders", None, 1, 1, 0, 0, 1)])


def test_landing_delay_uses_utc_dates_and_counts_undated_rows_separately(ask):
    sales = [
        sale(loaded_at=parse_utc(ts))
        for ts in ("2025-03-10T23:59:59", "2025-03-11", "2025-03-11T23:00")
    ]
    delays_df = ask(
        "landing_delay_profile", fact_sales=[*sales, sale(date_id="unknown")]
    ).drop("table_name")
    assert_rows(delays_df, [(0, 1, 1 / 3), (1, 2, 1), (None, 1, None)])


def test_losses_with_null_product_id_are_uncosted(ask):
    losses_df = ask(
        "stock_losses",
        fact_sales=[sale(product_id=None)],
        fact_inventory_snapshot=[snapshot(product_id=None, units_shrinkage=2)],
    )
    assert_rows(
        losses_df.select("category", "lost_units", "lost_value", "uncosted_units"),
        [(None, 2, 0, 2)],
    )


def test_lost_sales_use_in_stock_months_within_twelve_month_lookback(ask):
    history = {
        "20240229": (5, 99),
        "20240331": (5, 8),
        "20241231": (5, -2),
        "20250131": (5, None),
        "20250331": (0, 1),
    }
    rows = [
        make_position(*quantities, date_id=day) for day, quantities in history.items()
    ] + [make_position(-1, 3, store_id="S2")]
    lost_sales_df = ask(
        "lost_sales",
        fact_inventory_snapshot=rows,
        fact_sales=[sale(units_sold=2), sale(date_id="20240310")],
    )
    assert_rows(
        lost_sales_df.drop("product_id"),
        [("S1", "202503", 1, 2, 4, 3, 6), ("S2", "202503", 3, 0, None, None, None)],
    )


def test_receipt_reconciliation_deduplicates_records_and_excludes_dcs(ask):
    events = [shipment(units_moved=units) for units in (1, 4)] + [
        shipment(event_id=None)
    ] * 2
    mismatches_df = ask(
        "qa_receipt_match",
        fact_purchase_orders=[open_order(), order(), order()],
        fact_logistics_events=[
            *events,
            shipment(to_store_id="D2"),
            shipment(to_store_id="WEB"),
        ],
        fact_inventory_snapshot=[snapshot(units_replenished=10)] * 2,
    )
    assert_rows(mismatches_df, [("P1", "WEB", "202503", 0, 3, 0, 3)])
