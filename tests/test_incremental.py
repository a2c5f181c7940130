"""Tests for versioned tables and the incremental loads built on them."""

import itertools
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stocklane.errors import MissingTableError
from stocklane.incremental.derived import IncrementalView
from stocklane.incremental.loads import LoadJournal
from stocklane.incremental.marts import IncrementalBridge
from stocklane.incremental.order_lines import IncrementalOrderLines
from stocklane.plans.refresh.incremental import (
    bridge_incremental_refresh,
    po_line_upsert,
    scorecard_incremental_refresh,
)
from stocklane.plans.statements import load_statement
from stocklane.sources.storage import Location
from stocklane.sources.versioned import CompactionPolicy, VersionedTable
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows
from tests.reads import count_input_rows
from tests.stops import SimulatedClusterFailure, list_data_files, stop_before_record
from tests.tables import (
    create_df,
    invoice,
    open_order,
    order,
    sale,
    sale_return,
    snapshot,
    parse_utc,
)

LATER_LOAD = {"loaded_at": parse_utc("2025-07-01")}


@pytest.fixture
def open_totals(spark, tmp_path):
    """Return a factory for a versioned table that sums x by key k, partitioned by floor(k / 10)."""

    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("x").alias("x"))

    partition_expr = F.floor(F.col("k") / 10)
    location = Location(spark, tmp_path)
    return lambda compaction=CompactionPolicy(): VersionedTable(
        location, sum_by_key, partition_expr, ["k"], compaction
    )


def totals(spark, *rows):
    return create_df(spark, "k int, x bigint", rows)


def test_upsert_is_idempotent_per_load_id(spark, open_totals):
    with pytest.raises(MissingTableError):
        open_totals().read()
    for load_id in (0, 0, "june", 5, 3, "june", "may"):
        open_totals().upsert(load_id, totals(spark, (1, 1)))
    assert_rows(open_totals().read(), [(1, 4)])


def test_uncommitted_load_is_not_visible_and_leaves_only_unused_folders(
    spark, open_totals
):
    open_totals().upsert(0, totals(spark, (1, 1)))
    with stop_before_record("versions"), pytest.raises(SimulatedClusterFailure):
        open_totals().upsert(1, totals(spark, (1, 10)))
    assert_rows(open_totals().read(), [(1, 1)])
    open_totals().upsert(1, totals(spark, (1, 10)))
    assert_rows(open_totals().read(), [(1, 11)])
    assert len(open_totals().unused_folders()) == 1


@pytest.mark.parametrize(
    ("compaction", "unused"),
    [
        (CompactionPolicy(), 0),
        (CompactionPolicy(min_bytes=0), 3),
        (CompactionPolicy(max_folders=1), 1),
    ],
)
def test_compaction_preserves_rows_and_skips_unaffected_partitions(
    spark, open_totals, compaction, unused
):
    table = open_totals(compaction)
    for load_id, rows in enumerate([[(1, 1), (2, 1), (11, 1)], [(1, 2)], [], [(3, 4)]]):
        table.upsert(load_id, totals(spark, *rows))
    assert_rows(table.read(), [(1, 3), (2, 1), (3, 4), (11, 1)])
    assert_rows(table.read_changed(["k"], after_version=1), [(1, 3), (3, 4)])
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=0"
    ] * unused
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read_last_load().inputFiles()
    )


def test_view_scans_initial_load_once_and_upserts_null_and_duplicate_keys(
    spark, tmp_path
):
    num_keys, actual_rows = 1000, []
    source = VersionedTable(Location(spark, tmp_path / "source"))
    view = IncrementalView(Location(spark, tmp_path / "view"), source, ["k"])
    loads = [
        [(key, 1) for key in (None, *range(num_keys))],
        [(None, 2), (7, 1)],
        [],
        [(7, 3), (-1, 4)],
    ]
    for load_id, rows in enumerate(loads):
        source.upsert(load_id, totals(spark, *rows))
        view.refresh(lambda changed_df: changed_df)
    assert (
        count_input_rows(spark, lambda: actual_rows.extend(view.read().collect()))
        // num_keys
        == 1
    )
    assert Counter(actual_rows) == Counter(itertools.chain(*loads))


def test_subsequent_loads_share_one_scan_and_are_returned_in_order(
    spark, make_tables, tmp_path
):
    months, loads = [1, 2, 3, 5, 9, 11, 12], []
    sales = [
        sale(units_sold=month, loaded_at=parse_utc(f"2025-{month:02d}-01"))
        for month in months
    ] * 100
    tables = make_tables(
        fact_sales=[*sales, {"loaded_at": parse_utc("2025-01-31T23:59:59.999999")}]
    )
    cutoffs = [date(2025, month, 1) for month in (3, *range(12, 0, -1))]
    journal = LoadJournal(Location(spark, tmp_path / "journal"), ["fact_sales"])
    assert (
        count_input_rows(spark, lambda: loads.extend(journal.loads(tables, cutoffs)))
        // len(sales)
        <= 2
    )

    assert [load.number for load in loads] == list(range(1, 9))
    units_per_load = [
        Counter(row.units_sold for row in load.facts["fact_sales"].collect())
        for load in loads
    ]
    assert units_per_load == [
        {},
        {"1": 100, None: 1},
        *({str(month): 100} for month in months[1:]),
    ]


def test_pending_journal_loads_are_applied_exactly_once_after_failure(
    spark, make_tables, tmp_path
):
    sales = [
        sale(product_id=key, loaded_at=parse_utc(f"2025-0{month}-01"))
        for month in (1, 2, 3)
        for key in ("P1", None)
    ]
    tables = make_tables(fact_sales=sales * 2)
    cutoffs = [date(2025, 2, 1), date(2025, 3, 1)]
    original_apply = IncrementalBridge.apply

    def fail_after_first_load(bridge, load, facts):
        if load > 1:
            raise SimulatedClusterFailure
        original_apply(bridge, load, facts)

    with patch.object(IncrementalBridge, "apply", fail_after_first_load), pytest.raises(
        SimulatedClusterFailure
    ):
        bridge_incremental_refresh(spark, tables, tmp_path / "store", cutoffs)
    resumed_df = bridge_incremental_refresh(spark, tables, tmp_path / "store", cutoffs)
    assert_matches_sql(resumed_df, tables, load_statement("mart_bridge"))


def test_split_loads_are_compacted_with_existing_log_loads(spark, tmp_path):
    log_table = VersionedTable(
        Location(spark, tmp_path), compaction=CompactionPolicy(min_share=0, min_bytes=0)
    )
    log_table.upsert(5, totals(spark, (0, 1)))
    assert list(
        log_table.append_cuts(totals(spark, (2, 1), (1, 1), (2, 1)), F.col("k"))
    ) == [6, 7]
    assert_rows(log_table.read_last_load(), [(2, 1)] * 2)
    assert_rows(log_table.read(), [(0, 1), (1, 1), (2, 1), (2, 1)])
    assert len({file.rpartition("/")[0] for file in log_table.read().inputFiles()}) == 1


def test_bridge_refresh_writes_only_affected_partitions_and_recovers_from_failure(
    spark, make_tables, tmp_path
):
    state_dir = tmp_path / "store"
    first_batch = {
        "fact_sales": [sale(date_id="20250110"), sale()],
        "fact_returns": [sale_return(date_id_return="20250210")],
        "fact_inventory_snapshot": [snapshot(stock_end=9)],
        "fact_purchase_orders": [order(), order()],
    }
    assert (
        bridge_incremental_refresh(spark, make_tables(**first_batch), state_dir).count()
        == 2
    )
    files_after_first = list_data_files(state_dir)

    second_batch = {
        "fact_sales": [
            sale(date_id="20250201", **LATER_LOAD),
            sale(date_id=None, **LATER_LOAD),
        ],
        "fact_inventory_snapshot": [snapshot(stock_end=2, **LATER_LOAD)],
        "fact_purchase_orders": [order(lead_time_days_actual=10, **LATER_LOAD)],
    }
    tables = make_tables(
        **{
            name: rows + second_batch.get(name, [])
            for name, rows in first_batch.items()
        }
    )
    with stop_before_record("mart"), pytest.raises(SimulatedClusterFailure):
        bridge_incremental_refresh(spark, tables, state_dir)
    assert_matches_sql(
        bridge_incremental_refresh(spark, tables, state_dir),
        tables,
        load_statement("mart_bridge"),
    )
    files_after_second = list_data_files(state_dir)
    written_partitions = {
        file.parent.name
        for file in files_after_second ^ files_after_first
        if "journal" not in file.parts
    }
    assert written_partitions == {"part=202502", "part=202503", "part=0"}

    bridge_incremental_refresh(spark, tables, state_dir, cutoffs=[date(2025, 6, 15)])
    assert list_data_files(state_dir) == files_after_second


@pytest.mark.parametrize(
    ("job", "whole"),
    [
        (bridge_incremental_refresh, "mart_bridge"),
        (scorecard_incremental_refresh, "mart_supplier_scorecard"),
        (po_line_upsert, "po_line_upsert"),
    ],
)
def test_late_arriving_rows_at_or_before_watermark_are_loaded(
    spark, make_tables, tmp_path, job, whole
):
    first_batch = {
        "fact_sales": [sale(**LATER_LOAD)],
        "fact_purchase_orders": [order(**LATER_LOAD)],
    }
    second_batch = {
        "fact_sales": [sale(**LATER_LOAD), sale(units_sold=5, **LATER_LOAD)],
        "fact_purchase_orders": [
            order(**LATER_LOAD),
            order(po_id="O2", **LATER_LOAD),
            order(po_id="O3"),
        ],
        "fact_returns": [sale_return()],
        "fact_supplier_invoices": [invoice()],
    }
    backfill = {
        "fact_sales": [sale(loaded_at=parse_utc("2024-01-01"))],
        "fact_purchase_orders": [order(po_id="O4", loaded_at=parse_utc("2024-01-01"))],
    }

    def write_batches(*batches):
        return make_tables(
            **{
                fact: [row for batch in batches for row in batch.get(fact, [])]
                for fact in second_batch
            }
        )

    for tables in (
        write_batches(first_batch),
        write_batches(first_batch, second_batch),
        write_batches(backfill),
    ):
        result_df = job(spark, tables, tmp_path / "store", cutoffs=())
    assert_matches_sql(
        result_df,
        write_batches(first_batch, second_batch, backfill),
        load_statement(whole),
    )


def test_single_row_upsert_writes_and_merges_only_one_bucket(
    spark, make_tables, tmp_path
):
    state_dir = tmp_path / "store"
    orders = [open_order(po_id=po_id) for po_id in range(200)]
    po_line_upsert(
        spark, make_tables(fact_purchase_orders=orders), state_dir, cutoffs=()
    )
    files_before = list_data_files(state_dir / "lines")
    lines_df = po_line_upsert(
        spark,
        make_tables(fact_purchase_orders=[*orders, order(po_id=7, **LATER_LOAD)]),
        state_dir,
    )
    assert lines_df.count() == 200 and lines_df.filter("received_qty = 10").count() == 1
    (new_file,) = list_data_files(state_dir / "lines") ^ files_before

    merge_inputs = []
    VersionedTable(
        Location(spark, state_dir / "lines"),
        lambda df: merge_inputs.append(df) or df,
        keys=["po_id"],
    ).read()
    assert_rows(merge_inputs[0].select("po_id"), [("7",)] * 2)
    assert {file.split("/")[-2] for file in merge_inputs[0].inputFiles()} == {
        new_file.parent.name
    }


def test_order_with_lines_in_multiple_loads_is_counted_once(spark, make_tables):
    orders = [
        order(),
        order(supplier_id="V2"),
        order(po_line_id=2, lead_time_days_actual=9, **LATER_LOAD),
    ]
    tables = make_tables(
        fact_purchase_orders=orders, fact_supplier_invoices=[invoice(**LATER_LOAD)]
    )
    scorecard_df = scorecard_incremental_refresh(
        spark, tables, cutoffs=[date(2025, 7, 1)]
    )
    columns = ("supplier_id", "po_lines_count", "po_lt_actual_avg", "invoices_count")
    assert_rows(scorecard_df.select(*columns), [("V1", 1, 8, 1), ("V2", 1, 7, None)])


def test_line_upsert_selects_same_version_regardless_of_load_order(
    spark, make_tables, tmp_path
):
    versions = [
        open_order(order_qty=1, loaded_at=parse_utc("2025-09-01")),
        order(order_qty=2, received_qty=None, **LATER_LOAD),
        order(order_qty=2, received_qty=8, **LATER_LOAD),
        order(order_qty=3),
    ]
    raw_df = Warehouse(spark, make_tables(fact_purchase_orders=versions)).raw(
        "fact_purchase_orders"
    )
    for load_order in itertools.islice(itertools.permutations("123"), 0, None, 3):
        order_lines = IncrementalOrderLines(
            Location(spark, tmp_path / "".join(load_order))
        )
        for load_id in load_order:
            order_lines.apply(load_id, raw_df.filter(F.col("order_qty") == load_id))
        assert_rows(order_lines.read().select("order_qty", "received_qty"), [(2, 8)])


def test_rows_with_missing_keys_are_quarantined_once_when_more_arrive_before_retry(
    spark, make_tables, tmp_path
):
    state_dir = tmp_path / "store"
    orders = [order(), order(po_id="N/A", order_qty="1,5")]
    with stop_before_record("lines"), pytest.raises(SimulatedClusterFailure):
        po_line_upsert(spark, make_tables(fact_purchase_orders=orders), state_dir)
    orders += [order(po_id="O2", **LATER_LOAD), order(po_line_id=None, **LATER_LOAD)]
    assert (
        po_line_upsert(
            spark, make_tables(fact_purchase_orders=orders), state_dir
        ).count()
        == 2
    )
    quarantined_df = IncrementalOrderLines(Location(spark, state_dir)).quarantine.read()
    assert_rows(
        quarantined_df.select("po_id", "po_line_id", "order_qty"),
        [("N/A", "1", "1,5"), ("O1", None, "10")],
    )
