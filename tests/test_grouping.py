"""Tests for high-cardinality aggregations: per-task state must not grow with input size."""

import re

import pytest
from pyspark.sql import functions as F

from stocklane.operators import grouping
from stocklane.operators.audit.rebuilds import rebuild_bridge
from stocklane.operators.marts.bridge import (
    BRIDGE_FACTS,
    merge_monthly_totals,
    monthly_totals,
)
from stocklane.plans.audit.queries import qa_receipt_match
from stocklane.sources.storage import estimate_input_bytes
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.tables import make_clean_facts, create_df, shipment


def get_operators_before_position_shuffles(df, capsys) -> list[str]:
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\(product_id.*\n\W*(\w+)", capsys.readouterr().out
    )


@pytest.mark.parametrize("add_up", [monthly_totals, rebuild_bridge])
def test_bridge_has_no_partial_aggregation_before_shuffle(
    spark, make_tables, capsys, add_up
):
    warehouse = Warehouse(spark, make_tables(**make_clean_facts()))
    (operator,) = get_operators_before_position_shuffles(
        add_up(warehouse.tables(BRIDGE_FACTS), warehouse.calendar), capsys
    )
    assert "Aggregate" not in operator


def test_merge_monthly_totals_keeps_partition_size_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    def make_parquet_totals(n_groups: int):
        columns = (
            "md5(string(id)) AS product_id",
            "'S1' AS store_id",
            "'202503' AS yearmonth",
            "1D AS units_sold_month",
        )
        spark.range(n_groups, numPartitions=1).selectExpr(*columns).write.parquet(
            str(tmp_path / str(n_groups))
        )
        return spark.read.parquet(str(tmp_path / str(n_groups)))

    def count_groups_per_partition(totals) -> list[int]:
        return [
            size
            for _, size in merge_monthly_totals(totals)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]

    small_df = make_parquet_totals(20_000)
    large_df = make_parquet_totals(100_000)
    monkeypatch.setattr(grouping, "MAX_TASK_BYTES", estimate_input_bytes(small_df) // 8)
    small_counts = count_groups_per_partition(small_df)
    large_counts = count_groups_per_partition(large_df)
    assert (sum(small_counts), sum(large_counts)) == (20_000, 100_000)
    assert max(small_counts + large_counts) < 3_000


def test_estimate_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "50% of a+b"
    spark.range(9, numPartitions=3).write.parquet(str(folder))
    assert estimate_input_bytes(spark.read.parquet(str(folder))) == sum(
        file.stat().st_size for file in folder.glob("part-*")
    )


def test_group_by_grain_handles_in_memory_dataframe(spark):
    df = create_df(spark, "k string", [("a",), (None,), (None,)])
    assert_rows(grouping.group_by_grain(df, "k").count(), [("a", 1), (None, 2)])


def test_receipt_match_has_no_partial_aggregation_before_shuffle(
    spark, make_tables, capsys, monkeypatch
):
    monkeypatch.setattr(grouping, "MAX_TASK_BYTES", 1024)
    event_units = [("E1", 2), ("E1", 5), ("E2", 1), (None, 3), (None, 3)]
    common_fields = {
        "product_id": "P1",
        "to_store_id": "S1",
        "date_id_event": "20250310",
    }
    events = [
        shipment(event_id=event_id, units_moved=units, **common_fields)
        for event_id, units in event_units
    ]
    mismatches = qa_receipt_match(spark, make_tables(fact_logistics_events=events))
    assert [
        "Aggregate" in op
        for op in get_operators_before_position_shuffles(mismatches, capsys)
    ] == [False, False]
    assert_rows(mismatches, [("P1", "S1", "202503", 0.0, 12.0, 0.0, 12.0)])
