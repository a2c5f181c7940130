"""Tests for the generic operators: schema conformance, lookups, calendar normalization and ordered operations."""

import itertools
import random
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError
from stocklane.operators.calendar import normalize_calendar
from stocklane.operators.conform import require_columns, resolve_aliases
from stocklane.operators.joins import join_null_safe, lookup, lookup_attributes
from stocklane.operators.ordered import (
    compute_summary_stats,
    allocate_in_order,
    with_running_totals,
)
from stocklane.session import temporary_settings
from tests.compare import assert_rows
from tests.tables import create_df


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test tables keep multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_require_columns_selects_in_order_or_reports_all_missing(spark):
    df = create_df(spark, "a int, b int", [])
    assert require_columns(df, ["b", "a"], "feed").columns == ["b", "a"]
    with pytest.raises(MissingColumnsError, match="feed lacks columns: x, y"):
        require_columns(df, ["x", "a", "y"], "feed")


def test_resolve_aliases_prefers_earlier_alias_then_exact_case():
    aliases = {"units": ("units_moved", "qty"), "late": ("is_late",)}
    assert resolve_aliases(["qty", "Units_Moved"], aliases) == {"units": "Units_Moved"}
    assert resolve_aliases(["QTY", "qty"], aliases) == {"units": "qty"}


def test_lookup_fans_out_and_lookup_attributes_takes_min_value(spark):
    df = create_df(spark, "k string", [("a",), ("z",), ("",), (None,)])
    dimension = create_df(
        spark, "k string, v int", [("a", 2), ("a", 1), ("a", None), (None, 9)]
    )
    unmatched = [("z", None), ("", None), (None, None)]
    assert_rows(
        lookup(df, dimension, "k"), [("a", 1), ("a", 2), ("a", None), *unmatched]
    )
    assert_rows(lookup_attributes(df, dimension, "k", "v"), [("a", 1), *unmatched])


def test_null_safe_join_matches_null_keys_and_keeps_both_sides(spark):
    left = create_df(spark, "k string, x int", [(None, 1), ("a", 2)])
    right = create_df(spark, "k string, y int", [(None, 3), ("b", 4)])
    assert_rows(
        join_null_safe(left, right, ["k"], "full"),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_calendar_recomputes_yearmonth_and_falls_back_to_stored_value(spark):
    dim_date = create_df(
        spark,
        "date_id string, calendar_date string, calendar_year string, monthnumber string, yearmonth string",
        [
            ("a", "2025-03-01", "2025.0", "3", "202503"),
            ("a", "2025-03-01", "2025", "3.7", "202504"),
            ("b", "1/3/2025", "2025", "13", None),
            ("c", None, "FY24", "1", "202401"),
            ("NA", None, None, None, "NULL"),
        ],
    )
    assert_rows(
        normalize_calendar(dim_date),
        [
            ("a", date(2025, 3, 1), 2025, "202503", 2, 1),
            ("b", None, 2025, "202513", 1, 1),
            ("c", None, None, "202401", 1, 0),
            (None, None, None, None, 1, 0),
        ],
    )
    assert normalize_calendar(dim_date.select("date_id", "yearmonth")).count() == 5
    with pytest.raises(MissingColumnsError, match="yearmonth, monthnumber"):
        normalize_calendar(dim_date.drop("yearmonth", "monthnumber"))


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([None, -2, 1, 5]))
        for n in range(300)
    ]
    expected = []
    for group, n, x in rows:
        non_null = [(m, y) for key, m, y in rows if key == group and y is not None]
        window_values = [y for m, y in non_null if m >= n]
        expected.append(
            (
                group,
                n,
                x,
                sum(window_values) if window_values else None,
                sum(y for _, y in non_null),
            )
        )

    df = create_df(spark, "g string, n int, x int", rows)
    totals = with_running_totals(df, {"total": F.col("x")}, [F.desc("n")], ["g"])
    assert_rows(totals, expected)


def test_summary_stats_are_exact(spark, many_slices):
    rng = random.Random(2)
    values = [0.0] * 100 + [1e9 + rng.random() for _ in range(201)]
    groups = {
        "few": [1.0, 2.0, 3.0, 10.0, None],
        "one": [7.0],
        "none": [None],
        "many": values,
    }
    df = create_df(
        spark,
        "g string, x double",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    quartiles = statistics.quantiles(values, method="inclusive")
    assert_rows(
        compute_summary_stats(df, "g", "x"),
        [
            ("few", 4, 4, statistics.stdev([1, 2, 3, 10]), 1, 1.75, 2.5, 4.75, 10),
            ("one", 1, 7, None, 7, 7, 7, 7, 7),
            ("none", 0, *[None] * 7),
            (
                "many",
                301,
                statistics.mean(values),
                statistics.stdev(values),
                0,
                *quartiles,
                max(values),
            ),
        ],
    )


def test_allocate_in_order_matches_unit_by_unit_allocation(spark, many_slices):
    rng = random.Random(4)
    parties = [
        (rng.choice("aaabcdefgh"), n, rng.random() < 0.5, float(rng.randint(1, 4)))
        for n in range(120)
    ]
    parties += [("givers only", 0, True, 3.0), ("takers only", 0, False, 3.0)]

    def expand_units(group, side):
        return [
            party
            for g, party, gives, count in parties
            if (g, gives) == (group, side)
            for _ in range(int(count))
        ]

    expected = [
        (group, *pair, len(list(allocated)))
        for group in {party[0] for party in parties}
        for pair, allocated in itertools.groupby(
            zip(expand_units(group, True), expand_units(group, False))
        )
    ]
    df = create_df(spark, "g string, party int, gives boolean, units double", parties)
    assert_rows(allocate_in_order(df, ["g"], ["party"]), expected)
