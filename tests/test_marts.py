"""Tests for the four marts and their diagnostics against hand-calculated results."""

import json
import logging

import pytest

from stocklane.errors import MissingColumnsError, MissingTableError
from stocklane.operators.diagnostics import suppliers
from stocklane.operators.marts.lanes import (
    conform_shipments,
    build_lane_mart,
    aggregate_lane_totals,
)
from stocklane.plans.diagnostics.jobs import diagnose_bridge, diagnose_scorecard
from stocklane.plans.marts.jobs import (
    mart_bridge,
    mart_dc_flows,
    mart_inventory_monthly,
    mart_supplier_scorecard,
)
from stocklane.plans.marts.queries import flow_classify
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.tables import (
    CLEAN_DIMENSIONS,
    create_df,
    invoice,
    order,
    sale,
    sale_return,
    shipment,
    snapshot,
)


def test_bridge_distinguishes_null_measures_from_missing_fact_rows(spark, make_tables):
    tables = make_tables(
        fact_sales=[
            sale(net_sales=0.1),
            sale(net_sales=0.2),
            sale(store_id="S2", units_sold="?"),
        ],
        fact_returns=[
            sale_return(return_qty=None),
            sale_return(store_id="S2", date_id_return="20250401"),
        ],
        fact_inventory_snapshot=[
            snapshot(date_id="20250315", stock_end=9),
            snapshot(),
            snapshot(store_id="S3"),
        ],
    )
    columns = (
        "store_id",
        "units_sold_month",
        "net_sales_month",
        "return_qty_month",
        "stock_end_month",
    )
    rows = mart_bridge(spark, tables).select(*columns).collect()
    assert sorted(rows) == [("S1", 2, 0.3, 0, 9), ("S2", 0, 10, None, None)]


def test_bridge_matches_null_join_keys_across_facts(spark, make_tables):
    tables = make_tables(
        fact_sales=[sale(date_id="unknown", store_id="NA")],
        fact_purchase_orders=[order(date_id_actualarrival=None, store_id=None)],
    )
    bridge_df = mart_bridge(spark, tables)
    assert_rows(
        bridge_df.select("store_id", "yearmonth", "po_qty_ordered_month", "brand"),
        [(None, None, 10, "Leaf")],
    )


def test_duplicate_date_doubles_totals_and_duplicate_product_doubles_rows(
    spark, make_tables
):
    duplicated_dims = {
        name: CLEAN_DIMENSIONS[name] * 2 for name in ("dim_date", "dim_product")
    }
    tables = make_tables(
        **duplicated_dims, fact_sales=[sale()], fact_inventory_snapshot=[snapshot()]
    )
    assert_rows(mart_bridge(spark, tables).select("units_sold_month"), [(2,), (2,)])
    assert mart_inventory_monthly(spark, tables).count() == 4


def test_mart_job_writes_named_output_and_logs_row_and_column_counts(
    spark, make_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "stocklane")
    mart_bridge(
        spark, make_tables(fact_sales=[sale(), sale()]), tmp_path / "marts", "bridge_v2"
    )
    assert spark.read.parquet(str(tmp_path / "marts" / "bridge_v2")).count() == 1
    assert "loaded fact_sales: 2 rows, 9 columns" in caplog.text
    assert "loaded fact_returns: 0 rows" in caplog.text
    assert "bridge_v2: 1 rows, 21 columns" in caplog.text


def test_row_and_column_counts_are_saved_with_mart_regardless_of_log_level(
    spark, make_tables, tmp_path
):
    for sales in ([], [sale(), sale()]):
        mart_bridge(spark, make_tables(fact_sales=sales), tmp_path / "marts", "bridge")
        mart_dir = tmp_path / "marts" / "bridge"
        input_stats, output_stats = (
            json.loads((mart_dir / name).read_text())
            for name in ("_loaded.json", "_finished.json")
        )
        assert input_stats["fact_sales"] == {"rows": len(sales), "columns": 9}
        assert (output_stats["rows"], output_stats["columns"]) == (len(sales) // 2, 21)


def test_mart_job_reports_missing_columns_and_tables(spark, make_tables, tmp_path):
    tables = make_tables(
        without=["dim_product.brand", "fact_sales.net_sales", "fact_sales.store_id"]
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        mart_bridge(spark, tables)
    assert exc_info.value.missing == {
        "dim_product": ["brand"],
        "fact_sales": ["store_id", "net_sales"],
    }
    with pytest.raises(MissingTableError, match="dim_date"):
        mart_dc_flows(spark, tmp_path)


def test_scorecard_divides_late_lines_by_distinct_orders_by_default(spark, make_tables):
    tables = make_tables(
        fact_purchase_orders=[
            order(po_line_id=n, is_late="Y", order_qty=0) for n in (1, 2)
        ]
    )
    columns = ("po_lines_count", "po_pct_late", "po_fillrate_year", "invoices_count")
    assert_rows(
        mart_supplier_scorecard(spark, tables).select(*columns), [(1, 2, None, None)]
    )
    by_lines_df = mart_supplier_scorecard(spark, tables, count_mode="lines")
    assert_rows(by_lines_df.select(*columns), [(2, 1, None, None)])


def test_scorecard_groups_by_invoice_year_and_treats_unpaid_as_not_late(
    spark, make_tables
):
    invoices = [
        invoice(
            invoice_id=invoice_id,
            date_id_invoice="20241220",
            date_id_due="20250110",
            date_id_paid=paid_date,
        )
        for invoice_id, paid_date in enumerate(("20250113", "20250109", None))
    ]
    tables = make_tables(
        fact_supplier_invoices=invoices,
        without=["fact_supplier_invoices.invoiced_amount"],
    )
    columns = (
        "year",
        "po_lines_count",
        "invoiced_amount_year",
        "payment_delay_days_avg",
        "invoices_pct_late",
    )
    assert_rows(
        mart_supplier_scorecard(spark, tables).select(*columns),
        [(2024, None, 0, 1, 1 / 3)],
    )


def test_flow_type_uses_first_matching_rule(spark, make_tables):
    expected = [
        (None, "D1", "Supplier_to_DC"),
        (None, "S1", "Other"),
        ("nowhere", "D1", "Other"),
        ("D1", "D2", "Other"),
        ("WEB", "WEB", "DC_to_Store"),
        ("S1", "WEB", "Store_to_DC"),
        ("S1", "S2", "Store_to_Store"),
        ("S1", "spelled", "Other"),
    ]
    tables = make_tables(
        dim_store=[
            *CLEAN_DIMENSIONS["dim_store"],
            {"store_id": "spelled", "is_store": "true"},
        ],
        fact_logistics_events=[
            shipment(from_store_id=origin, to_store_id=dest)
            for origin, dest, _ in expected
        ],
    )
    assert_rows(
        flow_classify(spark, tables).select(
            "from_store_id", "to_store_id", "flow_type"
        ),
        expected,
    )


def test_lane_job_writes_mart_and_both_extracts(spark, make_tables, tmp_path):
    events = [
        shipment(is_late=1),
        shipment(event_id=None, is_late="?", units_moved=None),
    ]
    events += [shipment(to_store_id="S2")] * 9 + [shipment(from_store_id="S2")]
    lanes_df = mart_dc_flows(
        spark, make_tables(fact_logistics_events=events), tmp_path, "csv"
    )
    assert ("202503", "D1", "S1", "DC_to_Store", 1, 3, 1, 6, 0, 2) in lanes_df.collect()
    outputs = OutputFolder(spark, tmp_path)
    assert ("DC_to_Store", 10, 30, 0.5, 0, 2) in outputs.read(
        "dc_flows_summary"
    ).collect()
    assert outputs.read("dc_flows_dc_to_store").count() == 2


def test_missing_shipment_columns_use_per_column_fallbacks(spark, make_tables, caplog):
    caplog.set_level(logging.INFO, "stocklane")
    warehouse = Warehouse(spark, make_tables())
    raw_df = create_df(
        spark,
        "Pallet string, TO_STORE_ID string",
        [("a", "D1"), ("b", "D1"), (None, "D1")],
    )
    lanes_df = build_lane_mart(
        aggregate_lane_totals(
            conform_shipments(raw_df), warehouse.calendar, warehouse.table("dim_store")
        )
    )
    assert_rows(
        lanes_df, [(None, None, "D1", "Supplier_to_DC", 2, 3, None, None, None, None)]
    )
    assert "event_id=Pallet" in caplog.text and "to_store_id=TO_STORE_ID" in caplog.text
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [
        ("date_id_event",),
        ("from_store_id",),
    ]


def test_actuals_fall_back_to_planned_values_and_otif_inversion_is_opt_in(spark):
    raw_df = create_df(
        spark,
        "Planned_Units string, transit_days_planned string, OTIF_Flag string",
        [("5", "2", "1")],
    )
    columns = ("units_moved", "units_planned", "transit_days", "is_late")
    assert_rows(conform_shipments(raw_df).select(*columns), [(5, 5, 2, 1)])
    assert_rows(
        conform_shipments(raw_df, invert_otif=True).select(*columns), [(5, 5, 2, 0)]
    )


def test_bridge_diagnostics_accept_csv_mart_without_class_columns(spark, tmp_path):
    mart_path = tmp_path / "bridge.csv"
    lines = [
        "P,1,6,Tea,Mall",
        "P,2,1,Tea,Mall",
        "P,0,0,Tea,Mall",
        "P,1,,Tea,Mall",
        "P,1,1,Bags,Mall",
    ]
    mart_path.write_text(
        "\n".join(
            [
                "Product_ID,Units_Sold_Month,Units_Replenished_Month,Category,Store_Type",
                *lines,
            ]
        )
    )
    combined_df = diagnose_bridge(spark, mart_path, tmp_path / "reports", "csv")
    assert (
        "heatmap",
        "Tea",
        "Mall",
        None,
        4 / 3,
        0.25,
        0.25,
        None,
        None,
    ) in combined_df.collect()
    reports = OutputFolder(spark, tmp_path / "reports")
    assert reports.location.names() == [
        f"demand_supply_{name}" for name in ("by_category", "by_store_type", "heatmap")
    ]
    expected_by_size_desc = [
        ("Tea", 4, 4 / 3, 0.25, 0.25, 3.25),
        ("Bags", 1, 0, 0, 0, 1),
    ]
    assert reports.read("demand_supply_by_category").collect() == expected_by_size_desc

    mart_path.write_text("Product_ID,Category,Units_Sold_Month\n")
    with pytest.raises(
        MissingColumnsError, match="units_replenished_month, store_type"
    ):
        diagnose_bridge(spark, mart_path)


def test_supplier_reports_skip_missing_scorecard_columns(spark, tmp_path):
    scorecard_path = tmp_path / "scorecard.csv"
    scorecard_path.write_text(
        "Supplier_ID;PO_FillRate_Year;Reliability_Score\nV1;0.90;0.9\nV2;0.95;0.9\nV3;;0.5\n"
    )
    combined_df = diagnose_scorecard(spark, scorecard_path, tmp_path / "reports")
    assert combined_df.columns == ["report", "group_value", "suppliers", "avg_fillrate"]
    reports = OutputFolder(spark, tmp_path / "reports")
    assert len(reports.location.names()) == 3
    expected_bands = [("<0.80", 1, None), ("0.80–0.90", 0, None), (">0.90", 2, 0.925)]
    assert reports.read("supplier_by_reliability_band").collect() == expected_bands
    expected_shares = [("FillRate_lt_0.95_Pct", 1 / 3), ("FillRate_gt_1.02_Pct", 0)]
    assert_rows(reports.read("supplier_overall_extra_kpi"), expected_shares)
    assert_rows(
        reports.read("supplier_overall_summary").select("metric", "count"),
        [("PO_FillRate_Year", 2)],
    )


def test_diagnostics_reject_partially_written_mart(spark, make_tables, tmp_path):
    mart_bridge(spark, make_tables(), tmp_path, "bridge")
    (tmp_path / "bridge" / "_temporary").mkdir()
    with pytest.raises(MissingTableError, match="stopped"):
        diagnose_bridge(spark, tmp_path / "bridge")


def test_supplier_groups_are_sorted_by_size_descending(spark):
    scorecard_df = create_df(
        spark,
        "supplier_id string, region string",
        [("a", "East"), ("b", None), ("c", None)] * 2,
    )
    assert suppliers.summarize_by_attribute(scorecard_df, "region").collect() == [
        (None, 2),
        ("East", 1),
    ]
