"""Tests for jobs that publish tables downstream: key repair, replenishment planning and dashboard export."""

import pytest

from stocklane.errors import MissingColumnsError, MissingTableError, UnsafeOutputError
from stocklane.plans.audit.jobs import qa_loaded_shapes
from stocklane.plans.audit.queries import qa_foreign_keys
from stocklane.plans.dashboard.export import dashboard_header, dashboard_model_export
from stocklane.plans.predictions.jobs import replenishment_plan
from stocklane.plans.staging.jobs import warehouse_key_repair
from stocklane.plans.statements import load_statement
from stocklane.sources.catalog import BRIDGE_MART, DIMENSIONS, MART_COLUMN_READERS
from stocklane.sources.outputs import OutputFolder
from tests.compare import assert_rows, connect
from tests.tables import make_clean_facts, create_df, open_order, order, sale, snapshot


def test_key_repair_fixes_unambiguous_matches_and_quarantines_other_orphans(
    spark, make_tables, tmp_path
):
    products = [{"product_id": key} for key in ("0017", "0017", "P1", "07", "007", "0")]
    keys = [" 17.0", " 17.0", "p1", "NA", "7", "00", "17.0.0"]
    sales = [sale(product_id=key, units_sold=" 1") for key in keys] + [
        sale(product_id="17", store_id="S9")
    ]
    tables = make_tables(dim_product=products, fact_sales=sales)
    output_dir = tmp_path / "repaired"
    report = warehouse_key_repair(spark, tables, output_dir)
    assert_rows(
        report.filter("subject = 'fact_sales.product_id'").drop("subject"),
        [(1, 0, 4, 1, 2, 4, 4)],
    )

    outputs = OutputFolder(spark, output_dir)
    valid_df = outputs.read("fact_sales").select("product_id", "units_sold")
    assert_rows(valid_df, [(key, " 1") for key in ("0017", "0017", "P1", "NA")])
    quarantined_df = outputs.read("quarantine_fact_sales").select(
        "product_id", "failed_keys"
    )
    assert_rows(
        quarantined_df,
        [*((key, ["product_id"]) for key in keys[4:]), ("17", ["store_id"])],
    )
    repairs_df = outputs.read("key_repairs").select("old_key", "new_key")
    assert_rows(repairs_df, [(" 17.0", "0017"), ("17", "0017"), ("p1", "P1")])
    assert qa_foreign_keys(spark, output_dir).filter("status != 'PASS'").isEmpty()
    with pytest.raises(UnsafeOutputError):
        warehouse_key_repair(spark, output_dir, output_dir)


def test_replenishment_orders_whole_units_and_counts_only_open_lines_not_overdue(
    spark, make_tables, tmp_path
):
    demand = {"202510": 2.5, "202511": 1.0, "202512": 6.0000001}
    forecasts = [
        ("P1", store, *month) for store in ("S1", "S2") for month in demand.items()
    ]
    schema = (
        "product_id string, store_id string, yearmonth string, forecast_units double"
    )
    OutputFolder(spark, tmp_path / "forecasts").write(
        "demand_forecast", create_df(spark, schema, forecasts)
    )
    due_nov = {"date_id_expectedarrival": "20251105"}
    orders = [
        open_order(**due_nov),
        order(date_id_actualarrival="20251001", **due_nov),
        open_order(po_id="overdue"),
    ]
    orders += [order(po_id="came early", date_id_actualarrival="20250930", **due_nov)]
    orders += [open_order(po_id="not yet placed", date_id_po="20251001", **due_nov)]
    snapshots = [snapshot(date_id="20250930", stock_end=-3)]
    tables = make_tables(fact_purchase_orders=orders, fact_inventory_snapshot=snapshots)
    plan = replenishment_plan(spark, tables, tmp_path / "forecasts")
    assert plan.columns[3:] == [
        "forecast_units",
        "stock_units",
        "inbound_units",
        "planned_units",
        "closing_units",
    ]
    planned = [
        ("S1", "202510", 0, 0, 5, 2.5),
        ("S1", "202511", 0, 10, 0, 11.5),
        ("S1", "202512", 0, 0, 1, 6.4999999),
    ]
    unplanned = [("S2", month, None, 0, None, None) for month in demand]
    assert_rows(plan.drop("product_id", "forecast_units"), planned + unplanned)


def test_replenishment_leaves_minimum_closing_stock_covering_forecast(spark, datasets):
    rows = sorted(
        replenishment_plan(spark, datasets["sample"])
        .filter("stock_units IS NOT NULL")
        .collect()
    )
    assert any(row.planned_units for row in rows)
    for prev_row, row in zip([None, *rows], rows):
        opening = (
            row.stock_units if row.yearmonth == "202510" else prev_row.closing_units
        )
        assert row.closing_units == pytest.approx(
            opening + row.inbound_units + row.planned_units - row.forecast_units
        )
        surplus = row.closing_units - row.forecast_units + 1e-6
        assert (
            row.planned_units % 1 == 0
            and surplus >= 0
            and (row.planned_units == 0 or surplus < 1)
        )


def test_headers_match_dashboard_column_names():
    columns = [
        "po_fillrate_year",
        "date_id",
        "yearmonth",
        "is_dc",
        "calendar_date",
        "to_store_id",
        "abc_class",
    ]
    expected = [
        "PO_FillRate_Year",
        "Date_ID",
        "YearMonth",
        "Is_DC",
        "Date",
        "to_store_id",
        "ABC_Class",
    ]
    assert list(map(dashboard_header, columns)) == expected


def test_export_control_totals_match_marts(spark, datasets, tmp_path):
    totals = dashboard_model_export(spark, datasets["rough"], output_dir=tmp_path)
    expected = []
    with connect(datasets["rough"]) as connection:
        for mart, numeric_columns in MART_COLUMN_READERS.items():
            cursor = connection.execute(
                load_statement("mart_bridge" if mart == BRIDGE_MART else mart)
            )
            for ordinal, ((name, *_), values) in enumerate(
                zip(cursor.description, zip(*cursor.fetchall())), start=1
            ):
                non_null = [value for value in values if value is not None]
                sums = (
                    (None, sum(non_null))
                    if name in numeric_columns
                    else (sum(map(len, non_null)), None)
                )
                expected.append(
                    (
                        mart,
                        dashboard_header(name),
                        ordinal,
                        len(values),
                        values.count(None),
                        *sums,
                    )
                )
    assert_rows(totals.filter(~totals.table_name.isin(*DIMENSIONS)), expected)
    stores = OutputFolder(spark, tmp_path).read("dim_store")
    assert stores.count() == stores.select("Store_ID").dropna().distinct().count()
    assert {dtype for _, dtype in stores.dtypes} == {"string"}


def test_errors_name_missing_columns_and_marts(spark, make_tables, tmp_path):
    with pytest.raises(MissingColumnsError, match="region.*channel_name"):
        dashboard_model_export(
            spark, make_tables(without=["dim_store.region", "dim_channel.channel_name"])
        )
    with pytest.raises(MissingTableError, match="mart_inventory_monthly"):
        qa_loaded_shapes(spark, make_tables(**make_clean_facts()), tmp_path)
