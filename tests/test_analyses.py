"""Tests for dashboard KPIs and stock and procurement analyses against hand-calculated results."""

from datetime import date

import pytest

from stocklane.operators.kpis.supplier_risk import RiskWeights
from stocklane.plans.dashboard.distribution import kpi_sla_breach_share
from stocklane.plans.dashboard.stock import kpi_capital_trapped, kpi_eom_inventory_trend
from stocklane.plans.dashboard.suppliers import kpi_supplier_risk_score
from stocklane.plans.procurement import queries as procurement
from stocklane.plans.stock import queries as stock
from stocklane.sources.outputs import OutputFolder
from tests.compare import assert_rows
from tests.tables import (
    invoice,
    open_order,
    order,
    sale,
    sale_return,
    shipment,
    snapshot,
)

YEAR_END = {"date_id": "20251231"}


def test_stock_change_requires_previous_calendar_month(spark, make_tables):
    end_stock = {"20241231": 4, "20250131": 9, "20250331": 1}
    tables = make_tables(
        fact_inventory_snapshot=[
            snapshot(date_id=d, stock_end=n) for d, n in end_stock.items()
        ]
    )
    trend = kpi_eom_inventory_trend(spark, tables).select("yearmonth", "stock_change")
    assert_rows(trend, [("202412", None), ("202501", 5), ("202503", None)])


def test_trapped_stock_is_valued_at_cost_or_reported_as_uncosted(spark, make_tables):
    snapshots = [
        snapshot(stock_end=7, **YEAR_END),
        snapshot(stock_end=6, store_id="S2", **YEAR_END),
        snapshot(stock_end=2, units_sold=0, product_id="P2", **YEAR_END),
        snapshot(stock_end=100),
    ]
    tables = make_tables(
        fact_inventory_snapshot=snapshots, fact_sales=[sale(units_sold=2)]
    )
    assert_rows(kpi_capital_trapped(spark, tables), [("Drinks", 2, 9, 7 * 3, 2)])


def test_sla_breach_share_weights_lanes_by_event_count_for_given_year(
    spark, make_tables
):
    day = {"date_id_event": "20230505"}
    tables = make_tables(
        fact_logistics_events=[
            shipment(is_late=1, **day),
            *[shipment(to_store_id="S2", **day)] * 9,
        ]
    )
    assert_rows(
        kpi_sla_breach_share(spark, tables, year=2023),
        [("DC_to_Store", 10, 0.1), ("All", 10, 0.1)],
    )
    assert_rows(kpi_sla_breach_share(spark, tables), [("All", 0, None)])


def test_risk_score_clips_inputs_and_is_null_if_any_is_missing(spark, make_tables):
    orders = [
        order(received_qty=15),
        order(supplier_id="V2", received_qty=5, is_late=1),
        order(supplier_id="V9"),
    ]
    scores = kpi_supplier_risk_score(
        spark, make_tables(fact_purchase_orders=orders), weights=RiskWeights(60, 30, 10)
    )
    assert_rows(
        scores,
        [("V1", 1.5, 0, 0.9, 1), ("V2", 0.5, 1, 0.7, 63), ("V9", 1, 0, None, None)],
    )


def test_null_closing_stock_ends_stockout_spell(spark, make_tables):
    end_stock = {
        "20241130": 0,
        "20241231": -1,
        "20250131": 0,
        "20250228": None,
        "20250331": 0,
        "20250430": 2,
    }
    tables = make_tables(
        fact_inventory_snapshot=[
            snapshot(date_id=d, stock_end=n) for d, n in end_stock.items()
        ]
    )
    spells = stock.stockout_spells(spark, tables).drop("product_id", "store_id")
    assert_rows(spells, [("202411", "202501", 3, False), ("202503", "202503", 1, True)])


def test_stock_age_profile_uses_fifo(spark, make_tables):
    receipts = {
        "20260131": 50,
        "20251231": 2,
        "20251031": -4,
        "20250930": 3,
        "20241231": 4,
    }
    snapshots = [
        snapshot(date_id=day, units_replenished=units, stock_end=10)
        for day, units in receipts.items()
    ]
    age_profile = stock.stock_age_profile(
        spark, make_tables(fact_inventory_snapshot=snapshots)
    )
    assert_rows(age_profile, [("P1", "S1", 10, 2, 3, 0, 4, 1)])


def test_rebalancing_matches_largest_surplus_to_largest_deficit_first(
    spark, make_tables
):
    stock_and_sales = {
        "S1": (16.9, 1),
        "S2": (4, -1),
        "S3": (-2, 12),
        "S4": (1, 6),
        "S5": (None, 50),
    }
    snapshots = [
        snapshot(store_id=store, stock_end=on_hand, units_sold=sold, **YEAR_END)
        for store, (on_hand, sold) in stock_and_sales.items()
    ]
    transfers = stock.stock_rebalancing(
        spark, make_tables(fact_inventory_snapshot=snapshots)
    )
    assert_rows(
        transfers.drop("product_id"),
        [("S1", "S3", 10), ("S2", "S3", 2), ("S2", "S4", 2)],
    )


def test_product_starting_at_eighty_percent_cumulative_share_is_class_b(
    spark, make_tables
):
    steady_sales = [
        sale(date_id=f"2025{month:02d}15", net_sales=0.1) for month in range(1, 13)
    ]
    other_sales = [
        sale(product_id="P2", net_sales=0.3),
        sale(product_id="P3", net_sales=-1, units_sold=-1),
    ]
    assert_rows(
        stock.abc_xyz_refresh(
            spark, make_tables(fact_sales=steady_sales + other_sales)
        ),
        [
            ("P1", 1.2, "A", 0, "X", False),
            ("P2", 0.3, "B", 11**0.5, "Z", True),
            ("P3", -1, "C", None, "Z", False),
        ],
    )


def test_reorder_point_is_lead_time_demand_plus_safety_stock(spark, make_tables):
    tables = make_tables(
        fact_inventory_snapshot=[
            snapshot(units_sold=6),
            snapshot(units_sold=14, stock_end=12, **YEAR_END),
        ],
        fact_purchase_orders=[order(lead_time_days_actual=30)],
    )
    row = stock.reorder_points(spark, tables, service_level=0.975).first()
    assert (row.monthly_demand, row.below_reorder_point) == (10, True)
    assert row.reorder_point == pytest.approx(10 + 1.96 * 4, abs=1e-3)


@pytest.mark.parametrize(("forecast_product", "demand"), [("P1", 3), ("P2", 10)])
def test_reorder_point_uses_forecast_when_available(
    spark, make_tables, tmp_path, forecast_product, demand
):
    position = {"product_id": "P1", "store_id": "S1"}
    snapshots = [
        snapshot(units_sold=6, **position),
        snapshot(units_sold=14, stock_end=12, **position, **YEAR_END),
    ]
    tables = make_tables(
        fact_inventory_snapshot=snapshots,
        fact_purchase_orders=[order(lead_time_days_actual=30)],
    )
    forecasts = [
        (forecast_product, "S1", *month)
        for month in [("202512", 99.0), ("202601", 2.0), ("202602", 4.0)]
    ]
    outputs = OutputFolder(spark, tmp_path / "forecasts")
    outputs.write(
        "demand_forecast",
        spark.createDataFrame(forecasts, [*position, "yearmonth", "forecast_units"]),
    )
    (row,) = stock.reorder_points(
        spark, tables, service_level=0.975, forecast_dir=outputs.location
    ).collect()
    assert (row.monthly_demand, row.below_reorder_point) == (demand, demand == 10)
    assert row.reorder_point == pytest.approx(demand + 1.96 * 4, abs=1e-3)


def test_stock_losses_are_valued_at_cost_and_returns_use_return_date(
    spark, make_tables
):
    tables = make_tables(
        fact_sales=[sale(units_sold=4)],
        fact_returns=[
            sale_return(date_id="20241230"),
            sale_return(date_id_return="20260102"),
        ],
        fact_inventory_snapshot=[
            snapshot(units_shrinkage=2),
            snapshot(product_id="P3", units_shrinkage=5),
        ],
        fact_logistics_events=[shipment(units_moved=10, units_damaged=1)],
    )
    assert_rows(
        stock.stock_losses(spark, tables),
        [
            ("Drinks", 4, 0.25, 0.5, 0.1, 3, 3 * 1.5, 0),
            ("Garden", 0, None, None, None, 5, 0, 5),
        ],
    )


def test_line_due_at_month_end_is_not_overdue_until_next_month(spark, make_tables):
    orders = [
        order(date_id_expectedarrival="20250331", date_id_actualarrival="20250531"),
        open_order(
            po_id="O2",
            date_id_po="20250430",
            date_id_expectedarrival=None,
            order_qty=None,
        ),
        order(po_id="O3", date_id_actualarrival="unknown"),
    ]
    backlog = procurement.open_po_backlog(
        spark, make_tables(fact_purchase_orders=orders), last_month=202505
    )
    assert_rows(
        backlog.drop("supplier_id"),
        [
            ("202503", 1, 0, 10, 0, 30),
            ("202504", 2, 1, 10, 10, 60),
            ("202505", 1, 0, 0, 0, 31),
        ],
    )


def test_rolling_window_counts_distinct_products(spark, make_tables):
    orders = [order(date_id_po="20240115"), order(po_id="O2", date_id_po="20240615")]
    rolling = procurement.supplier_rolling_12m(
        spark, make_tables(fact_purchase_orders=orders)
    )
    counts = {
        row.yearmonth: (row.order_count, row.product_count) for row in rolling.collect()
    }
    assert (min(counts), max(counts), len(counts)) == ("202401", "202505", 17)
    assert [counts[month] for month in ("202405", "202412", "202501")] == [
        (1, 1),
        (2, 1),
        (1, 1),
    ]


def test_unpaid_and_paid_invoice_versions_deduplicate_to_paid(spark, make_tables):
    credit_note = invoice(
        invoice_id="I2",
        date_id_due="20251201",
        date_id_paid="20260101",
        invoiced_amount=-5,
    )
    invoices = [invoice(date_id_paid=None), invoice(), credit_note]
    tables = make_tables(fact_supplier_invoices=invoices, fact_sales=[sale()])
    assert_rows(
        procurement.payables_aging(spark, tables), [("V1", "1", 1, -5, 0, -5, 0, 0, 0)]
    )
    assert_rows(
        procurement.monthly_cash_flow(spark, tables).drop("currency_id"),
        [
            ("202503", 10, 55, 0, 10, 10, 55),
            ("202504", 0, 0, 60, -60, -50, -5),
            ("202601", 0, 0, -5, 5, -45, 0),
        ],
    )


def test_overbilling_flags_double_billing_but_not_split_invoices(spark, make_tables):
    amounts_by_po = {"O1": [60], "O2": [30, 30], "O3": [60, 60], "O4": [62]}
    invoices = [
        invoice(po_id=po_id, invoice_id=invoice_id, invoiced_amount=amount)
        for po_id, amounts in amounts_by_po.items()
        for invoice_id, amount in enumerate(amounts)
    ]
    orders = [order(po_id=po_id) for po_id in amounts_by_po]
    tables = make_tables(fact_purchase_orders=orders, fact_supplier_invoices=invoices)
    assert_rows(
        procurement.overbilled_order_lines(spark, tables),
        [("O3", "1", "V1", "P1", "1", 10, 120, 6, 60)],
    )


def test_overbilling_flags_undelivered_lines_and_higher_priced_of_two_lines(
    spark, make_tables
):
    orders = [
        order(),
        order(po_id="O2"),
        open_order(po_id="O3"),
        order(po_id="O4", product_id="P2", received_qty=0),
    ]
    invoices = [invoice(po_id=row["po_id"]) for row in orders] + [
        invoice(po_id="O2", invoice_id="I2")
    ]
    tables = make_tables(fact_purchase_orders=orders, fact_supplier_invoices=invoices)
    overbilled = procurement.overbilled_order_lines(spark, tables).select(
        "po_id", "usual_price", "excess_amount"
    )
    assert_rows(overbilled, [("O2", 6, 60), ("O3", 6, 60), ("O4", None, 60)])


def test_cash_flow_separates_undated_amounts_and_prepayment_keeps_payables_non_negative(
    spark, make_tables
):
    invoices = [
        invoice(date_id_invoice="unknown"),
        invoice(invoice_id="I2", date_id_invoice="20250510"),
    ]
    tables = make_tables(
        fact_supplier_invoices=invoices, fact_sales=[sale(date_id=None)]
    )
    assert_rows(
        procurement.monthly_cash_flow(spark, tables).drop("currency_id"),
        [
            (None, 10, 60, 0, 10, None, None),
            ("202504", 0, 0, 120, -120, -120, 0),
            ("202505", 0, 60, 0, 0, -120, 0),
        ],
    )


@pytest.mark.parametrize("dataset", ["sample", "rough"])
def test_year_end_payables_match_aging_report(spark, datasets, dataset):
    flows = (
        procurement.monthly_cash_flow(spark, datasets[dataset])
        .filter("yearmonth <= '202512'")
        .orderBy("yearmonth")
    )
    payables = {row.currency_id: row.owed_to_suppliers for row in flows.collect()}
    aging_totals = (
        procurement.payables_aging(spark, datasets[dataset])
        .groupBy("currency_id")
        .sum("amount_open")
    )
    assert payables == pytest.approx(
        dict.fromkeys(payables, 0) | dict(aging_totals.collect())
    )


def test_otif_fails_overdue_orders_and_counts_unparseable_orders_separately(
    spark, make_tables
):
    orders = [order(), *(open_order(po_id=po_id) for po_id in range(8))]
    orders += [order(po_id="came next year", date_id_actualarrival="20260102")]
    orders += [open_order(po_id="due today", date_id_expectedarrival="20251231")]
    orders += [
        order(
            po_id="unreadable", received_qty="?", date_id_actualarrival="?", is_late="?"
        )
    ]
    otif = procurement.supplier_otif(spark, make_tables(fact_purchase_orders=orders))
    assert_rows(otif, [("V1", 2025, 1, 1, 10, 9, 0.1, 0.1, 0.1)])


def test_otif_fails_order_with_any_under_delivered_line(spark, make_tables):
    orders = [
        order(received_qty=9),
        order(po_line_id=2, received_qty=20),
        order(po_id="O2"),
        open_order(po_id="O3"),
    ]
    otif = procurement.supplier_otif(
        spark, make_tables(fact_purchase_orders=orders), as_of=date(2025, 3, 8)
    )
    assert_rows(otif, [("V1", 2025, 1, 0, 2, 0, 1, 0.5, 0.5)])


def test_penalties_use_contract_terms_and_invoiced_price(spark, make_tables):
    orders = [
        order(po_id="within grace", date_id_actualarrival="20250309"),
        order(po_id="five days late", date_id_actualarrival="20250313"),
        order(po_id="capped", date_id_actualarrival="20250808"),
        open_order(po_id="never came", order_qty=100),
        open_order(po_id="not yet written off", date_id_expectedarrival="20251201"),
        order(po_id="no price", supplier_id="V2", received_qty=5),
    ]
    invoices = [invoice(po_id="five days late"), invoice(po_id="five days late")]
    tables = make_tables(fact_purchase_orders=orders, fact_supplier_invoices=invoices)
    late_fee = 60 * 4 * 0.005 + 2 * 60 * 0.10
    shortfall_fee = 98 * 6 * 0.15
    assert_rows(
        procurement.contract_penalties(spark, tables),
        [
            (
                "V1",
                "Framework",
                "1",
                2025,
                5,
                3,
                1,
                98,
                0,
                60,
                late_fee,
                shortfall_fee,
                late_fee + shortfall_fee,
            ),
            ("V2", "Spot", "1", 2025, 1, 0, 1, 4.5, 1, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("arrival", [None, "20250314", "20251201"])
def test_penalties_ignore_events_after_as_of_date(spark, make_tables, arrival):
    orders = [
        order(),
        order(po_id="O2", date_id_actualarrival=arrival, received_qty=arrival and 1),
    ]
    orders += [
        order(
            po_id="O3",
            date_id_expectedarrival="20260105",
            date_id_actualarrival="20260301",
        )
    ]
    invoices = [
        invoice(),
        invoice(invoice_id="I2", date_id_invoice="20250314", invoiced_amount=900),
    ]
    tables = make_tables(fact_purchase_orders=orders, fact_supplier_invoices=invoices)
    late_fee = 60 * (5 - 1) * 0.005
    penalties = procurement.contract_penalties(spark, tables, as_of=date(2025, 3, 13))
    assert_rows(
        penalties,
        [("V1", "Framework", "1", 2025, 2, 1, 0, 0, 0, 60, late_fee, 0, late_fee)],
    )
