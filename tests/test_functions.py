"""Tests for null handling, month arithmetic and band classification."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stocklane.functions.bands import (
    CoverageThresholds,
    coverage_band,
    delay_band,
    reliability_band,
)
from stocklane.functions.measures import (
    clip,
    differs,
    safe_divide,
    fraction_where,
    round_to_cents,
    total,
)
from stocklane.functions.months import (
    Period,
    last_day_of_month,
    month_index,
    format_month_index,
)
from tests.tables import create_df


def values(spark, schema, rows, expression) -> list:
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_aggregates_include_null_rows_in_denominator(spark):
    df = create_df(
        spark,
        "x double, nothing double",
        [(5.0, None), (-1.0, None), (0.0, None), (None, None)],
    )
    assert tuple(df.agg(total("nothing"), fraction_where(F.col("x") > 0)).first()) == (
        0,
        0.25,
    )


def test_safe_divide_differs_and_clip_handle_nulls(spark):
    schema = "a double, b double"
    rows = [(3.0, 2.0), (1.0, 1.0000005), (-1.0, 0.0), (None, 1.0)]
    assert values(spark, schema, rows, safe_divide("a", "b")) == [
        1.5,
        pytest.approx(1),
        None,
        None,
    ]
    assert values(spark, schema, rows, differs("a", "b")) == [True, False, True, False]
    assert values(spark, schema, rows, clip("a", 0, 1)) == [1, 1, 0, None]


def test_round_to_cents_rounds_half_up_despite_floating_point_error(spark):
    rows = [(1.005 - 1e-13,), (1.005 + 1e-13,)]
    assert values(
        spark, "x double", rows, round_to_cents(F.col("x")).cast("double")
    ) == [1.01, 1.01]


def test_month_index_is_null_for_invalid_months(spark):
    rows = [
        ("202412",),
        ("000101",),
        ("202513",),
        ("202500",),
        ("2025-1",),
        ("202501\n",),
        (None,),
    ]
    next_month = format_month_index(month_index("m") + 1)
    assert values(spark, "m string", rows, next_month) == [
        "202501",
        "000102",
        *[None] * 5,
    ]
    assert values(
        spark, "m string", [("202402",)], last_day_of_month(month_index("m"))
    ) == [date(2024, 2, 29)]


def test_period_contains_only_valid_months_and_complete_years(spark):
    period = Period.between(202411, 202601)
    months = [("202410",), ("202411",), ("202513",), ("2025011",), ("202601",)]
    assert values(spark, "m string", months, period.has_month("m")) == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert values(
        spark, "y int", [(2024,), (2025,), (2026,)], period.has_year("y")
    ) == [False, True, False]
    with pytest.raises(ValueError, match="202513"):
        Period.between(202501, 202513)


def test_healthy_coverage_band_includes_boundaries(spark):
    cases = {
        (None, 1.0): "Unknown",
        (0.0, None): "Unknown",
        (-2.0, 0.0): "Zero",
        (5.0, -1.0): "No_Demand",
        (9.0, 10.0): "Low",
        (10.0, 10.0): "Healthy",
        (1.1, 1.1): "Healthy",
        (60.0, 10.0): "Healthy",
        (61.0, 10.0): "Overstock",
    }
    schema = "stock double, sold double"
    assert values(spark, schema, list(cases), coverage_band("stock", "sold")) == list(
        cases.values()
    )
    assert values(
        spark,
        schema,
        [(10.0, 10.0)],
        coverage_band("stock", "sold", CoverageThresholds(45)),
    ) == ["Low"]


def test_supplier_band_boundaries(spark):
    scores = [(0.79,), (0.80,), (0.90,), (None,)]
    assert values(spark, "x double", scores, reliability_band("x")) == [
        "<0.80",
        "0.80–0.90",
        ">0.90",
        "Unknown",
    ]
    delays = [(1e-12,), (2 + 1e-12,), (2.01,), (None,)]
    assert values(spark, "x double", delays, delay_band("x")) == [
        "On_Time",
        "Up_To_2",
        "Over_2",
        "Unknown",
    ]
