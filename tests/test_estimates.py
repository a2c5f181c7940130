"""Tests that approximate queries match exact results within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from stocklane.operators import sketches
from stocklane.plans.estimates import queries
from tests.compare import assert_rows, run_sql
from tests.tables import create_df, invoice, order


@pytest.fixture(params=["sf0.01", "rough", "empty"])
def tables(request, datasets, sample_root):
    return datasets.get(request.param, sample_root / request.param)


def assert_is_quantile(estimate, probability, values):
    assert estimate in values
    assert (
        sum(value < estimate for value in values) / len(values) <= probability + 0.005
    )
    assert (
        sum(value <= estimate for value in values) / len(values) >= probability - 0.005
    )


def test_selling_position_estimates_are_within_five_percent(spark, tables):
    exact = run_sql(
        tables,
        """SELECT category, period, count(*), count(DISTINCT (product_id, store_id))
           FROM (SELECT *, unnest([yearmonth, yearmonth[:4], 'all']) AS period
                 FROM {{fact_sales}} JOIN {{dates}} USING (date_id) LEFT JOIN {{product_labels}} USING (product_id)
                 WHERE units_sold > 0 AND product_id || store_id || month IS NOT NULL)
           GROUP BY category, period""",
    )
    estimates = {
        row[:3]: row.positions
        for row in queries.approx_selling_positions(spark, tables).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_position_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    sales = spark.range(300_000).selectExpr(
        "'d' AS date_id",
        "string(id) AS product_id",
        "'S' AS store_id",
        "1D AS units_sold",
    )
    dates = create_df(spark, "date_id string, month int", [("d", 2025 * 12)])
    sketch_df = sketches.selling_position_sketches(
        sales, dates, create_df(spark, "product_id string, category string", [])
    )
    assert len(sketch_df.first().sketch) < 17_000
    assert sketches.estimate_selling_positions(
        sketch_df
    ).first().positions == pytest.approx(300_000, rel=0.03)


def test_lead_time_quantiles_are_within_rank_error(spark, tables):
    groups = run_sql(
        tables,
        """SELECT supplier_id, year, count(*), list(lead_time_days_actual)
           FROM {{fact_purchase_orders}} JOIN {{dates}} ON date_id = date_id_po
           WHERE supplier_id || year || lead_time_days_actual IS NOT NULL
           GROUP BY GROUPING SETS ((supplier_id, year), (year))""",
    )
    estimates = {
        row[:3]: row
        for row in queries.approx_lead_time_quantiles(spark, tables).collect()
    }
    assert len(estimates) == len(groups)
    for *group_key, values in groups:
        for name, probability in sketches.QUANTILES.items():
            assert_is_quantile(estimates[tuple(group_key)][name], probability, values)


def test_linkage_screen_reports_only_unmatched_lines_with_high_recall(spark, tables):
    unmatched_sql = "SELECT po_id, po_line_id, n_rows FROM {{qa_po_linkage}} WHERE po_id || po_line_id IS NOT NULL"
    exact = set(run_sql(tables, unmatched_sql))
    reported = queries.approx_linkage_screen(spark, tables).collect()
    assert len(set(reported)) == len(reported) and set(reported) <= exact
    assert len(exact) - len(reported) <= max(3, 0.03 * len(exact))


def test_key_filter_false_positive_rate_is_below_half_percent_at_capacity(spark):
    lines = spark.range(200_000).selectExpr(
        "string(id DIV 4) AS po_id", "string(id % 4) AS po_line_id", "id"
    )
    key_filter = sketches.order_key_filter(
        lines.filter("id < 100000"), expected_keys=100_000
    )
    min_po_id, count = (
        sketches.find_unmatched_invoice_lines(lines, key_filter)
        .agg(F.min(F.col("po_id") + 0), F.count("*"))
        .first()
    )
    assert min_po_id >= 25_000 and count > 99_500


def test_invoice_screen_uses_saved_filter_without_order_data(
    spark, make_tables, tmp_path
):
    queries.approx_linkage_screen(
        spark, make_tables(fact_purchase_orders=[order()]), tmp_path / "summary"
    )
    without_orders = make_tables(
        fact_supplier_invoices=[invoice(), invoice(po_line_id="1.0")]
    )
    assert_rows(
        queries.screen_invoices(spark, without_orders, tmp_path / "summary"),
        [("O1", "1.0", 1)],
    )
