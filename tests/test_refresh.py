"""Tests for the full refresh: audit-gated publishing and resuming after a failure."""

from unittest.mock import patch

import pytest

from stocklane.errors import MissingColumnsError, MissingTableError
from stocklane.operators.kpis import stock
from stocklane.plans import discover_plans
from stocklane.plans.dashboard.overview import publish_dashboard
from stocklane.plans.marts.access import WrittenMarts
from stocklane.plans.marts.jobs import write_marts
from stocklane.plans.refresh.full import warehouse_refresh
from stocklane.plans.statements import load_statement
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows
from tests.reads import count_input_rows
from tests.stops import SimulatedClusterFailure, list_data_files, stop_before_record
from tests.tables import make_clean_facts, sale, snapshot


def test_refresh_resumes_after_failure_and_publishes_only_if_audit_passes(
    spark, make_tables, tmp_path
):
    tables = make_tables(**make_clean_facts())
    marts = tmp_path / "marts"
    reports = tmp_path / "reports"

    # Fail after the scorecard's part files are written but before its completion marker is.
    with stop_before_record("mart_supplier_scorecard"), pytest.raises(
        SimulatedClusterFailure
    ):
        warehouse_refresh(spark, tables, marts, reports)
    with pytest.raises(MissingTableError, match="passed the audit"):
        WrittenMarts(spark, marts)
    files_before_resume = list_data_files(marts)

    outputs = warehouse_refresh(spark, tables, marts, reports).collect()
    assert len(outputs) == 16 and all(row.audit_passed for row in outputs)
    assert {
        file.parent.name for file in files_before_resume - list_data_files(marts)
    } == {"mart_supplier_scorecard"}
    assert WrittenMarts(spark, marts).bridge().count() == 1

    files_after_resume = list_data_files(tmp_path)
    assert_rows(warehouse_refresh(spark, tables, marts, reports), outputs)
    assert list_data_files(tmp_path) == files_after_resume

    tables_with_orphan = make_tables(
        **make_clean_facts() | {"fact_sales": [sale(), sale(product_id="unlisted")]}
    )
    failed_outputs = warehouse_refresh(
        spark, tables_with_orphan, marts, reports
    ).collect()
    assert (
        len(failed_outputs) == 16
        and ("mart_bridge_sales_inventory_po", "build", 2, False) in failed_outputs
    )
    assert WrittenMarts(spark, marts).bridge().count() == 1


def test_refresh_does_not_rescan_facts_or_marts_for_row_counts(spark, make_tables):
    num_rows, outputs = 100_000, []
    tables = make_tables(fact_inventory_snapshot=[snapshot(), {}] * (num_rows // 2))
    rows_read = count_input_rows(
        spark, lambda: outputs.extend(warehouse_refresh(spark, tables).collect())
    )
    assert ("mart_inventory_monthly", "build", num_rows, False) in outputs
    # Two marts, the key check and the bridge rebuild scan the snapshots, and one check scans the inventory mart.
    assert rows_read // num_rows == 5


def test_refresh_validates_input_before_building(spark, make_tables, tmp_path):
    with pytest.raises(MissingColumnsError, match="date_id_invoice"):
        warehouse_refresh(
            spark,
            make_tables(without=["fact_supplier_invoices.date_id_invoice"]),
            tmp_path / "m",
        )
    assert not (tmp_path / "m").exists()


def test_dashboard_from_csv_marts_matches_dashboard_from_raw_tables(
    spark, datasets, tmp_path
):
    tables = datasets["rough"]
    write_marts(
        Warehouse(spark, tables), OutputFolder(spark, tmp_path / "marts", "csv")
    )
    with patch.object(
        stock, "banded_positions", wraps=stock.banded_positions
    ) as banding_spy:
        published = dict(
            publish_dashboard(
                spark, tables, tmp_path / "marts", tmp_path / "dashboard"
            ).collect()
        )
    banding_spy.assert_called_once()
    assert published.keys() == {
        name for name in discover_plans() if name.startswith("kpi_")
    }
    for name in published:
        assert_matches_sql(
            OutputFolder(spark, tmp_path / "dashboard").read(name),
            tables,
            load_statement(name),
        )
