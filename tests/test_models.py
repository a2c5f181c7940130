"""Tests for model accuracy on held-out months and for data leakage from those months."""

import shutil

import numpy as np
import pandas as pd
import pytest

from stocklane.errors import MissingTableError
from stocklane.models.logistic import LogisticModel
from stocklane.models.segments import FEATURES, segment_suppliers
from stocklane.plans.predictions import jobs
from stocklane.sources.catalog import RAW_TABLES
from stocklane.sources.outputs import OutputFolder
from tests.compare import assert_rows, connect, run_sql
from tests.tables import create_df, order, sale


@pytest.fixture(scope="module")
def tables(sample_root):
    return sample_root / "sf0.01"


def copy_tables_with_updates(source_dir, folder, table_name, condition, **updates):
    """Copy the raw tables to `folder`, applying `updates` to the rows of `table_name` that match `condition`."""
    folder.mkdir()
    for name in RAW_TABLES.keys() - {table_name}:
        shutil.copyfile(source_dir / f"{name}.parquet", folder / f"{name}.parquet")
    replace_exprs = ", ".join(
        f"IF({condition}, '{value}', {name}) AS {name}"
        for name, value in updates.items()
    )
    with connect(source_dir) as connection:
        connection.execute(
            f"COPY (SELECT * REPLACE ({replace_exprs}) FROM {table_name}) TO '{folder}/{table_name}.parquet'"
        )
    return folder


def quality(scored_df) -> tuple[float, float]:
    """Return ROC AUC and absolute prediction bias. The last two columns must be the probability and the label."""
    probabilities, labels = np.array(
        [row[-2:] for row in scored_df.collect() if row[-1] is not None]
    ).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    positives = labels.sum()
    negatives = (1 - labels).sum()
    positive_rank_sum = pd.Series(probabilities).rank()[labels == 1].sum()
    auc = (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    return auc, abs(probabilities.mean() - labels.mean())


def test_forecast_beats_naive_baseline_without_leaking_future_sales(
    spark, tables, tmp_path
):
    forecast_df = jobs.demand_forecast(spark, tables, tmp_path / "out")
    expected = run_sql(
        tables,
        """SELECT p.product_id, p.store_id, m.yearmonth, coalesce(actual.units, 0), coalesce(naive.units, 0)
           FROM (SELECT DISTINCT product_id, store_id FROM {{monthly_demand}}
                 WHERE month BETWEEN 2024 * 12 + 9 AND 2025 * 12 + 8) p
           JOIN {{trading_months}} m ON m.yearmonth BETWEEN '202510' AND '202512'
           LEFT JOIN {{monthly_demand}} actual USING (product_id, store_id, month)
           LEFT JOIN (FROM {{monthly_demand}} WHERE month = 2025 * 12 + 8) naive USING (product_id, store_id)""",
    )
    assert_rows(forecast_df.drop("forecast_units"), [row[:4] for row in expected])
    forecast_sse = sum(
        (row.forecast_units - row.actual_units) ** 2 for row in forecast_df.collect()
    )
    naive_sse = sum((naive - actual) ** 2 for *_, actual, naive in expected)
    assert forecast_sse <= 0.75 * naive_sse
    metrics_df = OutputFolder(spark, tmp_path / "out").read("demand_forecast_error")
    assert_rows(
        metrics_df, [(len(expected), forecast_sse, naive_sse, forecast_sse / naive_sse)]
    )

    inflated_tables = copy_tables_with_updates(
        tables, tmp_path / "boom", "fact_sales", "date_id >= '20251001'", units_sold=500
    )
    assert_rows(
        jobs.demand_forecast(spark, inflated_tables).drop("actual_units"),
        forecast_df.drop("actual_units").collect(),
    )


def test_late_order_model_ranks_held_out_lines_without_target_leakage(
    spark, tables, tmp_path
):
    model_dir = tmp_path / "model"
    scored_df = jobs.po_late_risk(spark, tables, model_dir, tmp_path / "out")
    expected_labels = run_sql(
        tables,
        "SELECT po_id, po_line_id, is_late FROM {{dated_order_lines}} WHERE order_year = 2025",
    )
    assert_rows(scored_df.drop("late_probability"), expected_labels)
    auc, bias = quality(scored_df)
    assert auc >= 0.70 and bias <= 0.03
    metrics = OutputFolder(spark, tmp_path / "out").read("po_late_risk_quality").first()
    assert metrics.auc == pytest.approx(auc, abs=1e-3)

    outcomes = {
        "is_late": 1,
        "is_late_po": 1,
        "received_qty": 0,
        "lead_time_days_actual": 99,
    }
    all_late_tables = copy_tables_with_updates(
        tables,
        tmp_path / "late",
        "fact_purchase_orders",
        "date_id_po >= '2025'",
        **outcomes,
    )
    expected_scores = scored_df.drop("is_late").collect()
    assert_rows(
        jobs.po_late_risk(spark, all_late_tables).drop("is_late"), expected_scores
    )

    unlabeled_tables = copy_tables_with_updates(
        tables, tmp_path / "new", "fact_purchase_orders", "true", is_late=""
    )
    assert_rows(
        jobs.score_orders(spark, unlabeled_tables, model_dir).drop("is_late"),
        expected_scores,
    )


def test_stockout_model_ranks_held_out_months_without_leaking_future_snapshots(
    spark, tables, tmp_path
):
    scored_df = jobs.stockout_risk(spark, tables, tmp_path / "model")
    expected_labels = run_sql(
        tables,
        """SELECT m.product_id, m.store_id, m.yearmonth, (n.stock_end <= 0)::INTEGER
           FROM {{monthly_stock}} m LEFT JOIN {{monthly_stock}} n
               ON n.product_id = m.product_id AND n.store_id = m.store_id AND n.month = m.month + 1
           WHERE m.month // 12 = 2025 AND m.stock_end > 0""",
    )
    assert_rows(scored_df.drop("stockout_probability"), expected_labels)
    auc, bias = quality(scored_df)
    assert auc >= 0.78 and bias <= 0.02
    assert_rows(
        jobs.score_stock(spark, tables, tmp_path / "model"), scored_df.collect()
    )

    stockout_tables = copy_tables_with_updates(
        tables,
        tmp_path / "out",
        "fact_inventory_snapshot",
        "date_id >= '202507'",
        stock_end=0,
    )
    first_half_scores = (
        scored_df.where("yearmonth < '202507'").drop("stocked_out").collect()
    )
    assert_rows(
        jobs.stockout_risk(spark, stockout_tables).drop("stocked_out"),
        first_half_scores,
    )


def test_scoring_requires_saved_model(spark, tables, tmp_path):
    with pytest.raises(MissingTableError, match="no model"):
        jobs.score_orders(spark, tables, tmp_path)


@pytest.mark.parametrize("dataset", ["rough", "empty"])
@pytest.mark.parametrize(
    ("job", "valid"),
    [
        (jobs.demand_forecast, "forecast_units BETWEEN 0 AND 1e9"),
        (jobs.po_late_risk, "late_probability BETWEEN 0 AND 1"),
        (jobs.stockout_risk, "stockout_probability BETWEEN 0 AND 1"),
        (jobs.supplier_segments, "segment BETWEEN 0 AND 3"),
    ],
)
def test_every_row_gets_a_valid_prediction(spark, datasets, dataset, job, valid):
    predictions_df = job(spark, datasets[dataset])
    assert predictions_df.where(valid).count() == predictions_df.count()
    assert predictions_df.isEmpty() == (dataset == "empty")


def test_forecast_and_segmentation_handle_extreme_values(spark, make_tables):
    sales = [
        sale(date_id="20241001"),
        sale(date_id="20250901"),
        *[sale(units_sold="1e308")] * 2,
    ]
    orders = [order(), *[order(supplier_id="V2", received_qty="1e308")] * 2]
    tables = make_tables(fact_sales=sales, fact_purchase_orders=orders)
    assert (
        np.isfinite(
            [
                row.forecast_units
                for row in jobs.demand_forecast(spark, tables).collect()
            ]
        ).sum()
        == 3
    )
    assert (
        jobs.supplier_segments(spark, tables).select("segment").distinct().count() == 2
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 0), (2.0, 0)],
        [(1.0, 0), (1.0, 1)],
        [(0.0, 0), (0.0, 1), (0.0, None)],
        [(-700.0, 0), (700.0, 1)],
    ],
    ids=["one outcome", "constant feature", "zero feature", "perfect separation"],
)
def test_classifier_handles_degenerate_training_data(spark, rows):
    train_df = create_df(spark, "x double, y int", rows)
    probability = LogisticModel.fit(train_df, ["x"], "y").probability()
    assert train_df.where(probability.between(0, 1)).count() == len(rows)


def test_segments_have_low_inertia_and_are_independent_of_partitioning(spark, tables):
    segments_df = jobs.supplier_segments(spark, tables)
    features_sql = "SELECT supplier_id, fill_rate, late_share, delay_days FROM {{review_year_suppliers}}"
    assert_rows(
        segments_df.drop("segment"),
        [row for row in run_sql(tables, features_sql) if None not in row],
    )

    rows = np.array(segments_df.select(*FEATURES, "segment").collect())
    points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * (points**2).sum()
    assert (np.diff(centroids @ list(FEATURES.values())) > 0).all()
    assert_rows(
        segment_suppliers(segments_df.drop("segment").repartition(7)),
        segments_df.collect(),
    )


@pytest.mark.parametrize("count", [1, 2, 9])
def test_identical_suppliers_share_a_segment_even_if_other_segments_are_empty(
    spark, count
):
    rows = [(f"V{i}", 0.1, float(i % 2), 0.3) for i in range(count)]
    suppliers_df = create_df(
        spark,
        "supplier_id string, fill_rate double, late_share double, delay_days double",
        rows,
    )
    assert_rows(segment_suppliers(suppliers_df), [(*row, int(row[2])) for row in rows])
