"""Tests that each audit check passes on clean input and detects injected errors."""

import pytest
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError, MissingTableError
from stocklane.operators.audit import keys, rebuilds
from stocklane.operators.audit import marts as checks
from stocklane.operators.audit.findings import has_passed, verdict
from stocklane.operators.marts.bridge import BRIDGE_FACTS
from stocklane.plans.audit import queries
from stocklane.plans.audit.jobs import (
    BAD_KEYS,
    LOADED_SHAPES,
    qa_loaded_shapes,
    qa_report,
)
from stocklane.plans.marts.access import DerivedMarts
from stocklane.plans.marts.jobs import write_marts
from stocklane.sources.catalog import RAW_TABLES
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.tables import (
    make_clean_facts,
    create_df,
    invoice,
    order,
    sale,
    sale_return,
    shipment,
    snapshot,
    parse_utc,
    write_tables,
)


def collect_audit_issues(findings) -> dict:
    """Map (check_name, subject) to (status, n_bad) for each failed or skipped check."""
    rows = findings.filter("status IN ('FAIL', 'SKIP')").collect()
    return {(row.check_name, row.subject): (row.status, row.n_bad) for row in rows}


@pytest.fixture(scope="module")
def bridge_and_rebuild(spark, tmp_path_factory):
    sales = [sale(), sale(store_id="S2"), sale(store_id=None)]
    warehouse = Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("bridge"), fact_sales=sales)
    )
    rebuilt = rebuilds.rebuild_bridge(
        warehouse.tables(BRIDGE_FACTS), warehouse.calendar
    )
    return materialize(DerivedMarts(warehouse).bridge()), materialize(rebuilt)


def test_thorough_audit_passes_clean_tables_and_skips_fail_only_with_fail_on_warn(
    spark, make_tables
):
    tables = make_tables(
        **make_clean_facts(),
        without=["fact_sales.channel_id", "fact_supplier_invoices.po_id"],
    )
    report = qa_report(spark, tables, thorough=True)
    assert has_passed(report)
    assert report.filter("stage = 0").count() == 18 + 2 + 9
    assert collect_audit_issues(report) == {
        ("foreign_key", "fact_sales.channel_id"): ("SKIP", None),
        ("po_linkage", "fact_supplier_invoices"): ("SKIP", None),
    }
    assert collect_audit_issues(verdict(report, fail_on_warn=True)) == {
        ("verdict", "all"): ("FAIL", 2)
    }


def test_audit_writes_ten_bad_keys_per_check_and_continues_after_failure(
    spark, make_tables, tmp_path
):
    sales = [sale(product_id=f"X{i:02d}") for i in range(12)] * 2
    tables = make_tables(
        fact_sales=sales, fact_supplier_invoices=[invoice(po_line_id=None)]
    )
    report = qa_report(spark, tables, output_dir=tmp_path / "audit")
    assert report.count() == 66
    assert collect_audit_issues(report) == {
        ("foreign_key", "fact_sales.product_id"): ("FAIL", 12),
        ("po_linkage", "fact_supplier_invoices"): ("FAIL", 1),
        ("verdict", "all"): ("FAIL", 2),
    }
    orphan_products = [
        ("fact_sales.product_id", f"X{i:02d}", i + 1, 2) for i in range(10)
    ]
    bad_keys = OutputFolder(spark, tmp_path / "audit").read(BAD_KEYS)
    assert_rows(
        bad_keys, [*orphan_products, ("fact_supplier_invoices", "O1 / null", 1, 1)]
    )


def test_audit_skips_reconciliation_when_raw_key_columns_are_missing(
    spark, make_tables, tmp_path
):
    write_marts(
        Warehouse(spark, make_tables(**make_clean_facts())),
        OutputFolder(spark, tmp_path / "marts"),
    )
    dropped = [
        "fact_sales.store_id",
        "fact_supplier_invoices.supplier_id",
        "fact_logistics_events.to_store_id",
    ]
    report = qa_report(
        spark, make_tables(**make_clean_facts(), without=dropped), tmp_path / "marts"
    )
    assert dict(
        report.filter("status = 'SKIP'").groupBy("stage").count().collect()
    ) == {1: 3, 3: 9, 4: 10, 5: 5}
    assert has_passed(report)


def test_audit_raises_on_missing_mart(spark, make_tables, tmp_path):
    with pytest.raises(MissingTableError, match="mart_inventory_monthly"):
        qa_report(spark, make_tables(), tmp_path / "no-marts")


def test_null_keys_count_as_one_orphan_unless_nulls_are_allowed(spark, make_tables):
    tables = make_tables(
        fact_sales=[sale(store_id=key) for key in ("S1", "s1", "s1", None, "NA")]
    )
    for allow_nulls, n_orphans in ((True, 1), (False, 2)):
        findings = queries.qa_foreign_keys(spark, tables, allow_nulls)
        assert collect_audit_issues(findings) == {
            ("foreign_key", "fact_sales.store_id"): ("FAIL", n_orphans)
        }


def test_three_rows_with_same_key_count_as_two_duplicates(spark, make_tables):
    orders = [
        order(),
        order(order_qty=1),
        order(),
        order(po_id=None),
        order(po_id=None),
    ]
    tables = make_tables(
        fact_purchase_orders=orders, without=["dim_channel.channel_id"]
    )
    assert collect_audit_issues(queries.qa_primary_keys(spark, tables)) == {
        ("duplicate_key", "fact_purchase_orders"): ("FAIL", 2),
        ("missing_key", "fact_purchase_orders"): ("FAIL", 2),
        ("duplicate_key", "dim_channel"): ("SKIP", None),
        ("missing_key", "dim_channel"): ("SKIP", None),
    }


def test_inventory_check_tolerates_three_percent_unbalanced_rows(spark, make_tables):
    rows = [
        snapshot(product_id=i, stock_end=5 if i < 3 else 4.0000004) for i in range(100)
    ]
    mart = Warehouse(spark, make_tables(fact_inventory_snapshot=rows)).table(
        "fact_inventory_snapshot"
    )
    subject = "mart_inventory_monthly"
    assert collect_audit_issues(checks.check_inventory(mart, mart)) == {}

    mart_with_null = mart.withColumn(
        "units_sold", F.when(F.col("product_id") != "50", F.col("units_sold"))
    )
    assert collect_audit_issues(checks.check_inventory(mart_with_null, mart)) == {
        ("stock_balance", subject): ("FAIL", 4)
    }
    assert collect_audit_issues(checks.check_inventory(mart.filter("false"), mart)) == {
        ("row_count", subject): ("FAIL", 100)
    }
    assert collect_audit_issues(
        checks.check_inventory(mart.drop("date_id", "stock_end"), mart)
    ) == {
        ("duplicate_grain", subject): ("FAIL", None),
        ("stock_balance", subject): ("SKIP", None),
    }


def test_bridge_reconciliation_detects_duplicates_and_metric_diffs_on_null_keys(
    bridge_and_rebuild,
):
    mart, rebuilt = bridge_and_rebuild
    delta = F.when(F.isnull("store_id"), 0.1).when(F.col("store_id") == "S1", 5e-7)
    corrupted = mart.union(mart).withColumn(
        "units_sold_month", F.col("units_sold_month") + delta
    )
    assert collect_audit_issues(
        checks.reconcile_bridge(corrupted.drop("net_sales_month"), rebuilt)
    ) == {
        ("duplicate_grain", "mart_bridge"): ("FAIL", 3),
        ("metric_diff", "units_sold_month"): ("FAIL", 2),
        ("metric_diff", "net_sales_month"): ("SKIP", None),
    }


def test_unmatched_rows_are_info_in_reconciliation_but_fail_completeness(
    bridge_and_rebuild,
):
    mart, rebuilt = bridge_and_rebuild
    corrupted = (
        mart.filter("store_id IS NOT NULL")
        .replace("S2", "X2")
        .withColumn("return_qty_month", F.lit(0.0))
    )
    findings = checks.reconcile_bridge(corrupted, rebuilt).filter("status != 'PASS'")
    assert_rows(
        findings.select("subject", "n_bad", "n_total", "status"),
        [
            ("both", 1, 4, "INFO"),
            ("left_only", 1, 4, "INFO"),
            ("right_only", 2, 4, "INFO"),
        ],
    )
    assert collect_audit_issues(
        checks.check_completeness(corrupted, rebuilt, checks.BRIDGE_SPEC)
    ) == {
        ("lost_rows", "mart_bridge"): ("FAIL", 2),
        ("extra_rows", "mart_bridge"): ("FAIL", 1),
        ("one_sided_values", "mart_bridge"): ("FAIL", 1),
    }


def test_reconcile_distinguishes_composite_keys_that_collide_when_concatenated(spark):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        ("a:1", "b"),
        ("a", "1:b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
    ]
    df = create_df(
        spark,
        "k string, l string, units double",
        [(*key, float(n)) for n, key in enumerate(pairs)],
    )
    findings = checks.reconcile(df, df, checks.MartSpec("mart", ("k", "l"), ("units",)))
    assert_rows(findings.select("n_bad", "n_total"), [(0, 8)])


def test_reconcile_matches_keys_across_numeric_types(spark):
    mart = create_df(spark, "year double, units double", [(2025.0, 1.0)])
    rebuilt = create_df(spark, "year int, units double", [(2025, 2.0)])
    findings = checks.reconcile(
        mart, rebuilt, checks.MartSpec("mart", ("year",), ("units",))
    )
    assert_rows(findings.select("n_bad", "n_total"), [(1, 1)])


def test_bridge_missing_key_column_fails_and_skips_reconciliation(bridge_and_rebuild):
    mart, rebuilt = bridge_and_rebuild
    findings = checks.reconcile_bridge(mart.drop("yearmonth"), rebuilt)
    assert dict(findings.groupBy("status").count().collect()) == {
        "FAIL": 1,
        "PASS": 1,
        "SKIP": 12,
    }


def test_scorecard_audit_uses_source_provided_columns(spark, make_tables):
    facts = {
        "fact_purchase_orders": [
            order(is_late=1, is_late_po=1),
            order(po_line_id=2, is_late_po=1),
        ],
        "fact_supplier_invoices": [invoice(payment_delay_days=3)],
    }
    issues = collect_audit_issues(
        queries.qa_reconcile_supplier(spark, make_tables(**facts))
    )
    assert {metric for _, metric in issues} == {
        "po_lines_count",
        "po_late_count",
        "payment_delay_days_avg",
    }

    dropped = [
        "fact_purchase_orders.is_late_po",
        "fact_supplier_invoices.payment_delay_days",
    ]
    findings = queries.qa_reconcile_supplier(
        spark, make_tables(**facts, without=dropped), count_mode="orders"
    )
    assert collect_audit_issues(findings) == {
        ("metric_diff", "payment_delay_days_avg"): ("SKIP", None)
    }


def test_lane_audit_treats_unknown_flags_as_on_time_even_with_null_origin(
    spark, make_tables
):
    events = [
        shipment(from_store_id=None, to_store_id="D1", is_late=flag)
        for flag in ("yes", "no", "?")
    ]
    tables = make_tables(
        fact_logistics_events=events, without=["fact_logistics_events.units_damaged"]
    )
    assert collect_audit_issues(queries.qa_reconcile_dc_flows(spark, tables)) == {
        ("metric_diff", "late_share"): ("FAIL", 1),
        ("metric_diff", "damage_loss_total"): ("SKIP", None),
    }
    with pytest.raises(MissingColumnsError, match="to_store_id"):
        queries.qa_reconcile_dc_flows(
            spark, make_tables(without=["fact_logistics_events.to_store_id"])
        )


def test_transit_days_check_does_not_fall_back_to_planned_days(spark, make_tables):
    tables = make_tables(
        fact_logistics_events=[shipment()],
        without=["fact_logistics_events.transit_days_actual"],
    )
    findings = queries.qa_reconcile_dc_flows(spark, tables)
    assert collect_audit_issues(findings) == {
        ("metric_diff", "transit_days_avg"): ("SKIP", None)
    }


def test_audit_writes_shapes_of_all_sixteen_tables(spark, make_tables, tmp_path):
    tables = make_tables(fact_sales=[sale(), sale(), {}])
    write_marts(Warehouse(spark, tables), OutputFolder(spark, tmp_path / "marts"))
    qa_report(spark, tables, tmp_path / "marts", tmp_path / "audit")
    shapes = set(OutputFolder(spark, tmp_path / "audit").read(LOADED_SHAPES).collect())
    assert (
        len(shapes) == 16
        and ("mart_bridge_sales_inventory_po", "mart", 2, 21) in shapes
    )
    assert {
        ("fact_sales", "raw", 3, 8),
        ("fact_returns", "raw", 0, 7),
        ("mart_dc_flows", "mart", 0, 10),
    } <= shapes


def test_audit_row_counts_include_dirty_rows_and_tables_with_skipped_checks(
    spark, datasets, make_tables, tmp_path
):
    write_marts(
        Warehouse(spark, datasets["rough"]), OutputFolder(spark, tmp_path / "marts")
    )
    dropped = [
        f"fact_inventory_snapshot.{key}"
        for key in ("date_id", "product_id", "store_id")
    ]
    dropped += [
        "fact_sales.date_id",
        "fact_purchase_orders.po_line_id",
        "fact_logistics_events.to_store_id",
    ]
    for name, tables in {
        "rough": datasets["rough"],
        "keyless": make_tables(**make_clean_facts(), without=dropped),
    }.items():
        report = qa_report(spark, tables, tmp_path / "marts", tmp_path / name)
        shapes = qa_loaded_shapes(spark, tables, tmp_path / "marts").collect()
        assert_rows(OutputFolder(spark, tmp_path / name).read(LOADED_SHAPES), shapes)
        row_counts = {row.table_name: row.row_count for row in shapes}
        row_count_diff = (
            row_counts["mart_inventory_monthly"] - row_counts["fact_inventory_snapshot"]
        )
        assert_rows(
            report.filter("check_name = 'row_count'").select("n_bad"),
            [(row_count_diff,)],
        )


def test_key_usage_summary_lists_only_orphan_keys_individually(spark, make_tables):
    sales = [
        sale(store_id=store) for store in ("S1", "S1", "S2", "S3", "unlisted", None)
    ]
    usage = keys.foreign_key_usage(
        Warehouse(spark, make_tables(fact_sales=sales)).tables(RAW_TABLES)
    )
    summary = (
        keys.summarise_key_usage(usage)
        .filter("subject = 'fact_sales.store_id'")
        .drop("subject")
    )
    assert_rows(summary, [(False, None, 5, 3), (True, "unlisted", 1, 1)])


def test_drift_counts_new_keys_and_changed_values_but_ignores_noop_late_rows(
    spark, make_tables
):
    late_load = {"loaded_at": parse_utc("2026-01-01")}
    voided_sale = sale(units_sold=0, net_sales=0, gross_profit=0, **late_load)
    tables = make_tables(
        fact_sales=[
            sale(),
            sale(store_id="S2"),
            voided_sale,
            sale(store_id="S3", **late_load),
        ],
        fact_returns=[sale_return(store_id="S2", return_qty=0, **late_load)],
        fact_inventory_snapshot=[
            snapshot(),
            snapshot(stock_end=1, units_replenished=0, **late_load),
        ],
    )
    assert_rows(
        queries.qa_stale_bridge(spark, tables), [("202503", 3, 1, 1, 1, "FAIL")]
    )


def test_stock_ledger_detects_each_discrepancy_type(spark, make_tables):
    snapshots = [
        snapshot(date_id="20241231", units_sold=0),
        snapshot(date_id="20250131", units_sold=None, stock_begin=3),
        snapshot(units_sold=2, stock_begin=9),
    ]
    discrepancies = queries.qa_stock_ledger(
        spark, make_tables(fact_inventory_snapshot=snapshots, fact_sales=[sale()])
    )
    assert_rows(
        discrepancies.drop("product_id", "store_id"),
        [
            ("202501", "carry_over", 4, 3),
            ("202503", "gap", None, None),
            ("202503", "sales_mismatch", 1, 2),
        ],
    )
