"""Audit findings, with columns ``check_name``, ``subject``, ``n_bad``, ``n_total``, ``share`` and ``status``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, safe_divide
from stocklane.operators.joins import create_placeholder_rows, union_tables

PASS = "PASS"
FAIL = "FAIL"
SKIP = "SKIP"
INFO = "INFO"

VERDICT = "verdict"


@dataclass(frozen=True, eq=False)
class Check:
    """A count-based data quality check. ``bad`` and ``total`` are aggregate expressions.

    The check fails when the share of bad rows exceeds ``tolerated_share``; ``None`` makes it informational.
    """

    name: str
    subject: Column | str
    bad: Column
    total: Column
    tolerated_share: float | None = 0.0


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all checks in a single pass, returning one finding per check and group of the ``per`` columns."""
    counts = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.subject).alias("subject"),
            check.bad.alias("n_bad"),
            check.total.alias("n_total"),
            F.lit(check.tolerated_share).alias("tolerated"),
        )
        for check in checks
    ]
    share = safe_divide("n_bad", "n_total")
    threshold = F.col("tolerated")
    status = (
        F.when(threshold.isNull(), INFO)
        .when((F.col("n_bad") == 0) | holds(share <= threshold), PASS)
        .otherwise(FAIL)
    )
    return (
        df.groupBy(*per)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumns({"share": share, "status": status})
        .drop("tolerated")
    )


def build_unevaluated_findings(
    spark: SparkSession, check_name: str, subjects: Sequence[str], status: str
) -> DataFrame:
    """Build findings with null counts for checks that cannot run because columns are missing."""
    return create_placeholder_rows(spark, "subject", subjects).selectExpr(
        f"'{check_name}' AS check_name",
        "subject",
        "bigint(NULL) AS n_bad",
        "bigint(NULL) AS n_total",
        "double(NULL) AS share",
        f"'{status}' AS status",
    )


def append_skipped_findings(
    findings: DataFrame, check_name: str, subjects: Sequence[str]
) -> DataFrame:
    """Add a ``SKIP`` finding for each of the subjects."""
    if not subjects:
        return findings
    return union_tables(
        findings,
        build_unevaluated_findings(findings.sparkSession, check_name, subjects, SKIP),
    )


def union_stages(stages: Mapping[int, DataFrame]) -> DataFrame:
    """Union the findings of several stages, adding ``stage`` as the first column."""
    return union_tables(
        *(
            findings.selectExpr(f"{stage} AS stage", "*")
            for stage, findings in stages.items()
        )
    )


def verdict(findings: DataFrame, *, fail_on_warn: bool = False) -> DataFrame:
    """Return an overall finding that fails if any check failed. With ``fail_on_warn``, skips count as failures."""
    failure_statuses = [FAIL, SKIP] if fail_on_warn else [FAIL]
    n_failed = F.count_if(F.col("status").isin(failure_statuses))
    n_passed = F.count_if(F.col("status") == PASS)
    return evaluate_checks(
        findings, [Check(VERDICT, "all", n_failed, n_failed + n_passed)]
    )


def has_passed(report: DataFrame) -> bool:
    """Return whether an audit report contains a passing verdict."""
    return not report.filter(
        (F.col("check_name") == VERDICT) & (F.col("status") == PASS)
    ).isEmpty()
