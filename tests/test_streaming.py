"""Tests for the streaming jobs, with files arriving one at a time and failures injected between writes."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from stocklane.plans.refresh import streams
from stocklane.plans.statements import load_statement
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows
from tests.stops import stop_before_record
from tests.tables import (
    invoice,
    open_order,
    order,
    sale,
    shipment,
    snapshot,
    parse_utc,
    write_table,
)


@pytest.fixture
def folders(tmp_path):
    """Return the landing and storage directories for a stream."""
    return tmp_path / "landing", tmp_path / "store"


@pytest.fixture
def land(folders):
    """Return a function that writes a new Parquet file to a fact table's landing directory."""
    file_ids = itertools.count()
    return lambda fact, rows: write_table(
        folders[0] / fact / f"{next(file_ids)}.parquet", fact, rows
    )


def read_versioned_table(spark, folders, name):
    return VersionedTable(Location(spark, folders[1] / name)).read()


def test_lane_averages_include_late_arriving_events(spark, make_tables, folders, land):
    first_batch = [
        shipment(is_late=1, transit_days_actual=5),
        shipment(date_id_event="20251201"),
    ]
    second_batch = [
        shipment(),
        shipment(),
        shipment(date_id_event=None, from_store_id=None),
    ]
    tables = make_tables(fact_logistics_events=first_batch + second_batch)
    land("fact_logistics_events", first_batch)
    land("fact_logistics_events", second_batch)
    with stop_before_record("lanes"), pytest.raises(StreamingQueryException):
        streams.follow_shipments(spark, tables, *folders, files_per_batch=1)
    lanes = streams.follow_shipments(spark, tables, *folders, files_per_batch=1)
    assert_matches_sql(lanes, tables, load_statement("mart_dc_flows"))


@pytest.mark.parametrize("stopped_table", ["totals", "quarantine"])
def test_sales_are_aggregated_or_quarantined_exactly_once(
    spark, make_tables, folders, land, stopped_table
):
    tables = make_tables()
    orphan = sale(channel_id="9", currency_id="1.0", units_sold=" 7 ")
    land(
        "fact_sales",
        [sale(), sale(channel_id="NA", units_sold="?"), orphan, sale(store_id="s1")],
    )
    with stop_before_record(stopped_table), pytest.raises(StreamingQueryException):
        streams.follow_sales(spark, tables, *folders)
    land("fact_sales", [sale()])
    assert_rows(
        streams.follow_sales(spark, tables, *folders),
        [
            ("P1", "S1", "202503", 3, 1, 2, 30, 12),
            ("P1", "s1", "202503", 0, 1, 0, 0, 0),
        ],
    )
    quarantined = read_versioned_table(spark, folders, "quarantine").select(
        "units_sold", "failed_keys"
    )
    assert_rows(
        quarantined, [(" 7 ", ["channel_id", "currency_id"]), ("1", ["store_id"])]
    )


def test_alert_is_raised_and_cleared_once_and_redelivered_events_are_deduplicated(
    spark, make_tables, folders, land
):
    tables = make_tables()

    def run_stream():
        return streams.follow_late_shipments(spark, tables, *folders)

    land(
        "fact_logistics_events",
        [shipment(event_id=i) for i in range(5)] + [shipment(event_id=None)],
    )
    assert run_stream().isEmpty()

    land(
        "fact_logistics_events",
        [shipment(event_id=0, is_late=1), shipment(event_id=1)] * 2,
    )
    with stop_before_record("log"), pytest.raises(StreamingQueryException):
        run_stream()
    assert_rows(run_stream(), [("S1", "202503", 5, 1, 0.2)])

    land(
        "fact_logistics_events",
        [shipment(event_id=i, is_late=i == 0) for i in range(10)],
    )
    assert run_stream().isEmpty()
    log = read_versioned_table(spark, folders, "log").select(
        "batch_id", "action", "shipments", "late_shipments"
    )
    assert_rows(log, [(1, "raised", 5, 1), (2, "cleared", 10, 1)])


def test_restated_snapshot_is_applied_and_stale_snapshot_is_ignored(
    spark, make_tables, folders, land
):
    later_load = {"loaded_at": parse_utc("2025-08-01")}
    land(
        "fact_inventory_snapshot",
        [
            snapshot(),
            snapshot(store_id="S2"),
            snapshot(date_id="unknown", store_id="S3"),
        ],
    )
    land(
        "fact_inventory_snapshot",
        [snapshot(stock_end=0, **later_load), snapshot(stock_end=None, **later_load)],
    )
    land(
        "fact_inventory_snapshot",
        [snapshot(store_id="S2", date_id="20250228", stock_end=99, **later_load)],
    )
    positions = streams.follow_stock(spark, make_tables(), *folders, files_per_batch=1)
    assert_rows(
        positions.select("store_id", "stock_end", "band"),
        [("S1", 0, "Zero"), ("S2", 4, "Healthy")],
    )


def test_match_status_is_updated_when_matching_order_or_invoice_arrives(
    spark, folders, land
):
    def run_stream():
        return streams.follow_invoices(spark, *folders).select(
            "po_id", "invoices", "status"
        )

    land(
        "fact_supplier_invoices",
        [invoice(), invoice(po_id="O2"), invoice(po_id="O4"), invoice(po_id=None)],
    )
    land("fact_purchase_orders", [open_order(po_id="O2"), order(po_id="O3")])
    assert_rows(
        run_stream(),
        [("O1", 1, "no_order"), ("O2", 1, "not_received"), ("O4", 1, "no_order")],
    )

    land(
        "fact_supplier_invoices",
        [invoice(), invoice(invoice_id="I2"), invoice(po_id="O3", invoice_id=None)],
    )
    land("fact_purchase_orders", [order(), order(po_id="O2", received_qty=9)])
    with stop_before_record("matches"), pytest.raises(StreamingQueryException):
        run_stream()
    assert_rows(
        run_stream(),
        [
            ("O1", 2, "matched"),
            ("O2", 1, "short"),
            ("O3", 0, "matched"),
            ("O4", 1, "no_order"),
        ],
    )
