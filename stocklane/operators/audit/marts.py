"""Mart checks: grain uniqueness, row counts, stock balance, and reconciliation against a rebuild."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, positive_part, total, sum_if
from stocklane.operators.audit.findings import (
    FAIL,
    PASS,
    SKIP,
    Check,
    evaluate_checks,
    build_unevaluated_findings,
    append_skipped_findings,
)
from stocklane.operators.conform import get_missing_columns
from stocklane.operators.joins import union_tables
from stocklane.operators.marts.bridge import BRIDGE_GRAIN, BRIDGE_MEASURES
from stocklane.operators.marts.inventory import INVENTORY_GRAIN, STOCK_MEASURES
from stocklane.operators.marts.lanes import LANE_GRAIN
from stocklane.operators.marts.scorecard import SCORECARD_GRAIN
from stocklane.policy import TOLERANCE
from stocklane.sources.catalog import INVENTORY_MART, LANE_MART, SCORECARD_MART
from stocklane.sources.scratch import materialize

TOLERATED_IMBALANCE = 0.03
"""Maximum share of rows allowed to violate the stock balance equation, since stock counts are never perfect."""

_MERGE_INDICATORS = ("both", "left_only", "right_only")

# The bridge's additive measures, grouped by source fact table. A fact's measures are all null when it has no rows.
_SUMS_BY_FACT = (
    ("units_sold_month", "net_sales_month", "gross_profit_month"),
    ("return_qty_month",),
    ("units_replenished_month", "units_shrinkage_month"),
    ("po_qty_ordered_month", "po_qty_received_month"),
)


@dataclass(frozen=True)
class MartSpec:
    """The grain and metrics used to reconcile a mart against its rebuild."""

    subject: str
    grain: Sequence[str]
    metrics: Sequence[str]


BRIDGE_SPEC = MartSpec(
    "mart_bridge", BRIDGE_GRAIN, [m for m in BRIDGE_MEASURES if m != "po_lt_actual_avg"]
)
SCORECARD_SPEC = MartSpec(
    SCORECARD_MART,
    SCORECARD_GRAIN,
    (
        "po_lines_count",
        "po_units_ordered_year",
        "po_units_received_year",
        "po_lt_planned_avg",
        "po_lt_actual_avg",
        "po_late_count",
        "invoices_count",
        "invoiced_amount_year",
        "payment_delay_days_avg",
        "invoices_late_count",
    ),
)
LANES_SPEC = MartSpec(
    LANE_MART,
    LANE_GRAIN,
    (
        "events_count",
        "units_moved_total",
        "damage_loss_total",
        "transit_days_avg",
        "late_share",
    ),
)


def check_grain(df: DataFrame, grain: Sequence[str], subject: str) -> DataFrame:
    """Count duplicate rows beyond the first per key. The check fails if any grain column is missing."""
    if get_missing_columns(df, grain):
        return build_unevaluated_findings(
            df.sparkSession, "duplicate_grain", [subject], FAIL
        )
    key_counts = df.groupBy(*grain).agg(F.count("*").alias("copies"))
    return evaluate_checks(key_counts, [_duplicate_grain_check(subject)])


def check_inventory(
    mart: DataFrame, snapshots: DataFrame, snapshot_count: int | None = None
) -> DataFrame:
    """Check the inventory mart for duplicate keys, a row count mismatch and stock balance violations.

    ``snapshots`` is only used for its row count; pass a precomputed ``snapshot_count`` to skip that scan.
    """
    has_grain = not get_missing_columns(mart, INVENTORY_GRAIN)
    has_measures = not get_missing_columns(mart, STOCK_MEASURES)
    counts = mart.groupBy(*(INVENTORY_GRAIN if has_grain else ())).agg(
        F.count("*").alias("copies"),
        F.count_if(~_is_stock_balanced() if has_measures else F.lit(False)).alias(
            "unbalanced"
        ),
    )

    n_rows = total("copies")
    n_expected = F.lit(snapshot_count)
    if snapshot_count is None:
        counts = union_tables(
            counts, snapshots.agg(F.count("*").alias("snapshot_rows"))
        )
        n_expected = total("snapshot_rows")
    checks = [Check("row_count", INVENTORY_MART, F.abs(n_rows - n_expected), n_rows)]
    if has_grain:
        checks.append(_duplicate_grain_check(INVENTORY_MART))
    if has_measures:
        checks.append(
            Check(
                "stock_balance",
                INVENTORY_MART,
                total("unbalanced"),
                n_rows,
                TOLERATED_IMBALANCE,
            )
        )
    findings = evaluate_checks(counts, checks)

    if not has_grain:
        findings = union_tables(
            findings, check_grain(mart, INVENTORY_GRAIN, INVENTORY_MART)
        )
    return append_skipped_findings(
        findings, "stock_balance", [] if has_measures else [INVENTORY_MART]
    )


def reconcile(mart: DataFrame, rebuilt: DataFrame, spec: MartSpec) -> DataFrame:
    """Count the mart rows that differ from the rebuild for each metric. A null on either side is not a mismatch."""
    if get_missing_columns(mart, spec.grain):
        return append_skipped_findings(
            check_grain(mart, spec.grain, spec.subject), "metric_diff", spec.metrics
        )
    return _compare_metrics(mart, rebuilt, spec, total("mart_rows"))


def reconcile_bridge(mart: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare metrics as in :func:`reconcile`, but over rows from both sides, and check their grain and key overlap."""
    if get_missing_columns(mart, BRIDGE_SPEC.grain):
        findings = union_tables(
            reconcile(mart, rebuilt, BRIDGE_SPEC),
            check_grain(rebuilt, BRIDGE_SPEC.grain, "raw_bridge"),
        )
        return append_skipped_findings(findings, "key_presence", _MERGE_INDICATORS)
    merge_counts = _merge_indicator_counts()
    n_compared = sum(merge_counts.values())
    grain_checks = [
        Check(
            "duplicate_grain",
            subject,
            total(positive_part(F.col(count_col) - 1)),
            total(count_col),
        )
        for subject, count_col in (
            (BRIDGE_SPEC.subject, "mart_rows"),
            ("raw_bridge", "raw_rows"),
        )
    ]
    overlap_checks = [
        Check("key_presence", name, count, n_compared, tolerated_share=None)
        for name, count in merge_counts.items()
    ]
    return _compare_metrics(
        mart, rebuilt, BRIDGE_SPEC, n_compared, [*grain_checks, *overlap_checks]
    )


def check_completeness(
    mart: DataFrame, rebuilt: DataFrame, spec: MartSpec
) -> DataFrame:
    """Count missing rows, extra rows and rows with a null on only one side, which metric comparison cannot detect."""
    if get_missing_columns(mart, spec.grain):
        return build_unevaluated_findings(
            mart.sparkSession, "lost_rows", [spec.subject], SKIP
        )
    metrics = _get_common_metrics(mart, rebuilt, spec)
    null_mismatch = " OR ".join(
        ["false", *(f"isnull({metric}) != isnull(raw_{metric})" for metric in metrics)]
    )
    merge_counts = _merge_indicator_counts()
    bad_counts = {
        "lost_rows": merge_counts["right_only"],
        "extra_rows": merge_counts["left_only"],
        "one_sided_values": total("odd"),
    }
    checks = [
        Check(name, spec.subject, count, sum(merge_counts.values()))
        for name, count in bad_counts.items()
    ]
    return evaluate_checks(
        _compare_by_key(mart, rebuilt, spec.grain, metrics, {"odd": null_mismatch}),
        checks,
    )


def compute_bridge_drift(published: DataFrame, late: DataFrame) -> DataFrame:
    """Count the keys per month that are missing or stale in the published bridge because of late-arriving rows.

    Both arguments are monthly totals. Each sum changes by exactly its late-arriving total, so the published
    sums only need a null check and their monetary columns never have to be read.
    """
    presence_cols = [measures[0] for measures in _SUMS_BY_FACT]
    renames = {name: f"old_{name}" for name in (*presence_cols, "stock_end_month")}
    combined = union_tables(
        published.select(*BRIDGE_SPEC.grain, *renames).withColumnsRenamed(renames),
        late.selectExpr(
            *BRIDGE_SPEC.grain, *(f"double({metric})" for metric in BRIDGE_SPEC.metrics)
        ),
    )
    aggregates = [
        F.max(name).alias(name)
        for name in combined.columns
        if name not in BRIDGE_SPEC.grain
    ]
    change_conditions = [
        "stock_end_month IS NOT NULL AND old_stock_end_month IS NULL",
        f"stock_end_month - old_stock_end_month > {TOLERANCE}",
        *(f"{column} IS NOT NULL AND old_{column} IS NULL" for column in presence_cols),
        *(
            f"abs({measure}) > {TOLERANCE}"
            for measures in _SUMS_BY_FACT
            for measure in measures
        ),
    ]
    return (
        combined.groupBy(*BRIDGE_SPEC.grain)
        .agg(*aggregates)
        .filter("coalesce(units_sold_month, old_units_sold_month) IS NOT NULL")
        .groupBy("yearmonth")
        .agg(
            F.count("*").alias("n_keys"),
            _count("old_units_sold_month IS NULL").alias("n_absent"),
            _count(
                f"old_units_sold_month IS NOT NULL AND ({' OR '.join(change_conditions)})"
            ).alias("n_changed"),
            total("units_sold_month").alias("units_sold_drift"),
        )
        .withColumn(
            "status", F.when(F.expr("n_absent + n_changed > 0"), FAIL).otherwise(PASS)
        )
    )


def _duplicate_grain_check(subject: str) -> Check:
    return Check(
        "duplicate_grain", subject, total(F.col("copies") - 1), total("copies")
    )


def _is_stock_balanced() -> Column:
    """Return whether the stock balance equation holds to six decimal places; false if any input is null."""
    expected_closing = "stock_begin - units_sold + units_replenished + units_returned_resellable - units_shrinkage"
    return holds(F.abs(F.expr(f"{expected_closing} - stock_end")) <= 0.5e-6)


def _count(condition: str) -> Column:
    return F.expr(f"count_if({condition})")


def _compare_metrics(
    mart: DataFrame,
    rebuilt: DataFrame,
    spec: MartSpec,
    n_compared: Column,
    key_checks: Sequence[Check] = (),
) -> DataFrame:
    metrics = _get_common_metrics(mart, rebuilt, spec)
    skipped = [metric for metric in spec.metrics if metric not in metrics]
    checks = [
        *key_checks,
        *(
            Check("metric_diff", metric, total(metric), n_compared)
            for metric in metrics
        ),
    ]
    if not checks:
        return build_unevaluated_findings(
            mart.sparkSession, "metric_diff", skipped, SKIP
        )
    diff_conditions = {
        metric: f"abs({metric} - raw_{metric}) > {TOLERANCE}" for metric in metrics
    }
    findings = evaluate_checks(
        _compare_by_key(
            mart,
            rebuilt,
            spec.grain,
            metrics,
            diff_conditions,
            per_key=bool(key_checks),
        ),
        checks,
    )
    return append_skipped_findings(findings, "metric_diff", skipped)


def _get_common_metrics(
    mart: DataFrame, rebuilt: DataFrame, spec: MartSpec
) -> list[str]:
    return [
        metric
        for metric in spec.metrics
        if metric in mart.columns and metric in rebuilt.columns
    ]


def _merge_indicator_counts() -> dict[str, Column]:
    """Return aggregates over :func:`_compare_by_key` that give full outer join row counts per merge indicator."""
    in_rebuild = F.col("raw_rows") > 0
    in_mart = F.col("mart_rows") > 0
    counts = (
        sum_if(in_rebuild, "mart_rows"),
        sum_if(~in_rebuild, "mart_rows"),
        sum_if(~in_mart, "raw_rows"),
    )
    return dict(zip(_MERGE_INDICATORS, counts))


def _compare_by_key(
    mart: DataFrame,
    rebuilt: DataFrame,
    grain: Sequence[str],
    metrics: Sequence[str],
    conditions: Mapping[str, str],
    *,
    per_key: bool = True,
) -> DataFrame:
    """Return ``mart_rows``, ``raw_rows`` and a count per condition for each key on either side (null-safe).

    Conditions are evaluated on each mart row with a match in the rebuild, whose metrics are named ``raw_<metric>``.
    An invalid mart may have any number of duplicates per key. Spark can handle that skew in a left join but not in
    a full outer join, so the rebuild is materialized and its keys are unioned in afterwards. Totals over mart rows
    need neither step: with ``per_key=False`` the rows are returned unaggregated and without ``raw_rows``.
    """
    key_expr = _composite_key_sql(
        union_tables(mart.select(*grain), rebuilt.select(*grain))
    )
    raw_df = rebuilt.selectExpr(
        key_expr, *(f"double({metric}) AS raw_{metric}" for metric in metrics)
    )
    if per_key:
        raw_df = materialize(raw_df)
    mart_df = mart.selectExpr(key_expr, *(f"double({metric})" for metric in metrics))
    # Keys often share a prefix. With the hash as the first join key, the sorts compare numbers instead of whole rows.
    hash_exprs = "*", "xxhash64(key) AS key_hash"
    joined = mart_df.selectExpr(*hash_exprs).join(
        raw_df.selectExpr(*hash_exprs, "true AS is_rebuilt"),
        ["key_hash", "key"],
        "left",
    )
    flag_exprs = (
        f"IF(is_rebuilt AND ({condition}), 1, NULL) AS {name}"
        for name, condition in conditions.items()
    )
    flagged = joined.selectExpr("key", *flag_exprs, "1 AS mart_rows")
    if not per_key:
        return flagged
    keys = union_tables(flagged, raw_df.selectExpr("key", "1 AS raw_rows"))
    return keys.groupBy("key").agg(
        *(F.count(name).alias(name) for name in (*conditions, "mart_rows", "raw_rows"))
    )


def _composite_key_sql(keys: DataFrame) -> str:
    """Build SQL that concatenates all columns into a string ``key``, length-prefixing each to prevent collisions."""
    parts = (f"string(CAST({name} AS {dtype}))" for name, dtype in keys.dtypes)
    prefixed_parts = (
        f"string(coalesce(octet_length({part}), -1)), {part}" for part in parts
    )
    return f"concat_ws(':', {', '.join(prefixed_parts)}) AS key"
