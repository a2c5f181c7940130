"""Tests for the physical plan properties that determine whether a query scales to a much larger warehouse."""

import re

import pytest
from pyspark.sql import functions as F

from stocklane.operators.audit.profile import row_counts, value_counts
from stocklane.operators.joins import lookup_attributes
from stocklane.operators.procurement.order_lines import get_current_order_lines
from stocklane.plans import discover_plans
from stocklane.plans.marts.access import DerivedMarts
from stocklane.plans.marts.jobs import write_marts
from stocklane.plans.statements import load_statement
from stocklane.session import temporary_settings
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys):
    def get_plan_text(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan_of(spark, datasets, explain):
    return lambda name: explain(discover_plans()[name](spark, datasets["sample"]))


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_marts_have_expected_shuffle_counts_and_no_python_udfs_or_cross_joins(
    spark, datasets, explain
):
    marts = DerivedMarts(Warehouse(spark, datasets["sample"]))
    plans = [
        explain(mart)
        for mart in (
            marts.bridge(),
            marts.inventory(),
            marts.lanes(),
            marts.scorecard(),
        )
    ]
    assert [count_operators(plan, "Exchange") for plan in plans] == [1, 0, 1, 2]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_lane_mart_prunes_remarks_column(plan_of):
    assert "remarks" not in plan_of("dc_flows_summary")


@pytest.mark.parametrize(
    "name", ["kpi_low_coverage", "kpi_po_fill_rate", "kpi_sla_breach_share"]
)
def test_single_year_kpis_push_down_date_key_filter(plan_of, name):
    assert re.search(r"PushedFilters: .*In\(date_id\w*, \[20250101,", plan_of(name))


def test_single_year_kpis_prune_partitions_of_written_marts(
    spark, datasets, explain, tmp_path
):
    write_marts(Warehouse(spark, datasets["rough"]), OutputFolder(spark, tmp_path))
    kpi_df = discover_plans()["kpi_capital_trapped"](spark, datasets["rough"], tmp_path)
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*mart_year#\d+ >= 2025.*<= 2025", explain(kpi_df)
            )
        )
        == 2
    )
    assert_matches_sql(kpi_df, datasets["rough"], load_statement("kpi_capital_trapped"))


def test_overview_scans_snapshots_once(plan_of):
    assert (
        plan_of("kpi_executive_overview").count("fact_inventory_snapshot.parquet") == 1
    )


def test_fill_rate_does_not_shuffle_orders_to_count_them(plan_of):
    assert "po_id" not in plan_of("kpi_po_fill_rate")


def test_reconciliation_computes_each_side_once_without_window_or_full_outer_join(
    plan_of,
):
    plan = plan_of("qa_reconcile_bridge")
    assert (
        plan.count("fact_sales.parquet") == 1
        and count_operators(plan, "Scan ExistingRDD") == 2
    )
    assert not re.search("Window|FullOuter", plan)


@pytest.mark.parametrize(
    ("name", "fact"),
    [
        ("qa_reconcile_supplier", "fact_purchase_orders"),
        ("qa_reconcile_dc_flows", "fact_logistics_events"),
    ],
)
def test_measure_only_reconciliation_does_not_materialize_rebuild(plan_of, name, fact):
    plan = plan_of(name)
    assert (
        plan.count(f"{fact}.parquet") == 2
        and count_operators(plan, "Scan ExistingRDD") == 0
    )


def test_reconciliation_sorts_both_sides_by_key_hash_first(spark, plan_of):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert (
            len(
                re.findall(
                    r"Arguments: \[key_hash#\d+L ASC", plan_of("qa_reconcile_bridge")
                )
            )
            == 2
        )


def test_row_counts_aggregate_without_grouping_keys(spark, explain):
    counts = row_counts(
        {"some": spark.range(3), "none": spark.range(3).filter("id > 5")}
    )
    assert set(re.findall(r"^Keys.*", explain(counts), re.MULTILINE)) == {"Keys: []"}
    assert_rows(counts, [("some", 3), ("none", 0)])


def test_foreign_key_checks_share_one_scan_per_fact(plan_of):
    assert count_operators(plan_of("qa_foreign_keys"), "Scan parquet") == 12


def test_value_counts_partially_aggregate_directly_after_expand(spark, capsys):
    tables = {
        name: spark.range(4).selectExpr("string(id % 2) AS a", "'x' AS b")
        for name in ("one", "two")
    }
    counts = value_counts(tables).filter("n_rows > 0")
    counts.explain()
    assert re.findall(r"partial_count.*\n\W*(\w+)", capsys.readouterr().out) == [
        "Expand",
        "Expand",
    ]
    expected = [("a", "0", 2), ("a", "1", 2), ("b", "x", 4)]
    assert_rows(
        counts,
        [
            (f"{name}.{column}", *count)
            for name in tables
            for column, *count in expected
        ],
    )


@pytest.mark.parametrize("name", ["kpi_supplier_concentration", "abc_xyz_refresh"])
def test_global_ranking_is_partitioned_by_slice_column(plan_of, name):
    assert re.search(r"hashpartitioning\(_slice", plan_of(name))


def test_order_lines_are_deduplicated_before_shuffle(spark, datasets, explain):
    order_lines = get_current_order_lines(
        Warehouse(spark, datasets["sample"]).table("fact_purchase_orders")
    )
    assert "row_number(), 1, Partial" in explain(order_lines)


@pytest.mark.parametrize(
    "name", ["kpi_executive_overview", "contract_penalties", "qa_foreign_keys"]
)
def test_no_broadcast_is_forced(spark, plan_of, name):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_screening_shuffles_less_than_the_exact_check_even_without_broadcasts(
    spark, sample_root
):
    def measure_shuffle_bytes(name: str) -> int:
        sc = spark.sparkContext
        sc.setJobGroup(name, name)
        discover_plans()[name](spark, sample_root / "sf0.1").collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(name)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
        )

    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert (
            0
            < measure_shuffle_bytes("approx_linkage_screen")
            < 0.8 * measure_shuffle_bytes("qa_po_linkage")
        )


def test_skew_join_splits_hot_key_when_grouped_dimension_is_too_large_to_broadcast(
    spark, explain
):
    facts = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS k", "uuid() AS load"
    )
    dimension = spark.range(90_000).selectExpr("string(id) AS k", "id AS label")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        per_key = (
            lookup_attributes(facts, dimension, "k", "label")
            .groupBy("k", "label")
            .agg(F.max("load").alias("load"))
        )
        result = per_key.agg(F.count("label"), F.max("load"))
        assert result.collect()[0][0] == 60_001
        assert "skew=true" in explain(result)
