"""Audit jobs that run all stages and report an overall verdict."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError
from stocklane.operators.audit import keys
from stocklane.operators.audit.findings import (
    FAIL,
    SKIP,
    build_unevaluated_findings,
    union_stages,
    verdict,
    append_skipped_findings,
)
from stocklane.operators.audit.marts import (
    BRIDGE_SPEC,
    LANES_SPEC,
    SCORECARD_SPEC,
    MartSpec,
)
from stocklane.operators.audit.profile import row_counts
from stocklane.operators.conform import get_missing_columns, get_present_columns
from stocklane.operators.joins import union_tables
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY
from stocklane.plans.audit.stages import MartAudit
from stocklane.plans.marts.access import MART_COLUMNS, WrittenMarts
from stocklane.plans.marts.jobs import load_or_write_marts
from stocklane.session import run_concurrently
from stocklane.sources.catalog import (
    BRIDGE_MART,
    FACTS,
    INVENTORY_MART,
    LANE_MART,
    LOADED_AT,
    PRIMARY_KEYS,
    RAW_TABLES,
    SCORECARD_MART,
)
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize, materialize_to_parquet
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT = "qa_report"
BAD_KEYS = "qa_bad_keys"
LOADED_SHAPES = "qa_loaded_shapes"

# (check name, subject) -> mart, for findings whose n_total is that mart's row count.
_ROW_COUNT_CHECK_TO_MART = {
    ("row_count", INVENTORY_MART): INVENTORY_MART,
    ("duplicate_grain", BRIDGE_SPEC.subject): BRIDGE_MART,
    ("metric_diff", "po_lines_count"): SCORECARD_MART,
    ("metric_diff", "events_count"): LANE_MART,
}


def qa_report(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
    fail_on_warn: bool = False,
    thorough: bool = False,
    count_mode: str = "lines",
) -> DataFrame:
    """Audit the four persisted marts against the twelve raw tables and write the findings with a verdict.

    The stages are: 1 keys, 2 inventory mart, 3 bridge, 4 scorecard, 5 lanes and 6 verdict. A failed check
    does not stop the others. If ``marts_dir`` is omitted, the marts are first built in a scratch directory.

    ``fail_on_warn`` treats skipped checks as failures in the verdict. ``thorough`` adds stage 0, which checks
    primary keys, the grain of all marts, and rows or values missing from either side of a reconciliation.
    """
    warehouse = Warehouse(spark, input_dir)
    warehouse.require(dict.fromkeys(RAW_TABLES, ()))
    marts = load_or_write_marts(warehouse, marts_dir)
    outputs = OutputFolder(spark, output_dir, output_format)
    return write_audit(
        warehouse,
        marts,
        outputs,
        count_mode,
        fail_on_warn=fail_on_warn,
        thorough=thorough,
    )


def qa_loaded_shapes(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Return row and column counts for the sixteen audited tables, to help spot empty or truncated inputs.

    Every audit also writes this table. If ``marts_dir`` is omitted, the marts are first built in a scratch directory.
    """
    warehouse = Warehouse(spark, input_dir)
    warehouse.require(dict.fromkeys(RAW_TABLES, ()))
    return _get_table_shapes(
        warehouse, load_or_write_marts(warehouse, marts_dir).by_name()
    )


def write_audit(
    warehouse: Warehouse,
    marts: WrittenMarts,
    outputs: OutputFolder,
    count_mode: str = "lines",
    *,
    fail_on_warn: bool = False,
    thorough: bool = False,
) -> DataFrame:
    """Run the stages concurrently and write the report, table shapes and up to ten orphan keys per key check.

    Fact and mart row counts collected by the checks are reused; only the remaining tables are counted separately.
    """
    mart_tables = marts.by_name()
    audit = MartAudit(warehouse, marts, count_mode)
    tables = warehouse.tables(RAW_TABLES)
    orphans, known_counts = _scan_foreign_keys(tables)
    stages: dict[int, Callable[[], DataFrame]] = {
        1: partial(_check_keys, tables, orphans, outputs),
        2: partial(audit.inventory, known_counts.get("fact_inventory_snapshot")),
        3: partial(_compare_or_skip, warehouse.spark, audit.bridge, BRIDGE_SPEC),
        4: partial(_compare_or_skip, warehouse.spark, audit.scorecard, SCORECARD_SPEC),
        5: partial(_compare_or_skip, warehouse.spark, audit.lanes, LANES_SPEC),
    }
    if thorough:
        primary_key_findings = keys.check_primary_keys(warehouse.tables(PRIMARY_KEYS))
        stages[0] = lambda: union_tables(
            primary_key_findings, audit.summary_grains(), audit.completeness()
        )

    jobs = {
        number: lambda stage=stage: materialize(stage())
        for number, stage in stages.items()
    }
    findings = union_stages(run_concurrently(warehouse.spark, jobs))
    report = union_tables(
        findings, union_stages({6: verdict(findings, fail_on_warn=fail_on_warn)})
    )
    # The report has only one row per check, so sort it in a single partition. A global sort would
    # evaluate it twice because range partitioning needs a sampling pass.
    report = outputs.write(
        REPORT,
        report.coalesce(1).sortWithinPartitions("stage", "check_name", "subject"),
    )
    for row in report.collect():
        if row.status in (FAIL, SKIP):
            logger.warning(
                "%s %s %s: %s of %s",
                row.status,
                row.check_name,
                row.subject,
                row.n_bad,
                row.n_total,
            )
        if row.n_total is not None and (
            mart := _ROW_COUNT_CHECK_TO_MART.get((row.check_name, row.subject))
        ):
            known_counts[mart] = row.n_total
    outputs.write(
        LOADED_SHAPES, _get_table_shapes(warehouse, mart_tables, known_counts)
    )
    return report


def _get_table_shapes(
    warehouse: Warehouse,
    marts: dict[str, DataFrame],
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    raw_tables = {name: warehouse.raw(name) for name in RAW_TABLES}
    column_counts = {
        name: len(set(df.columns) - {LOADED_AT}) for name, df in raw_tables.items()
    }
    column_counts |= {
        name: len(get_present_columns(df, MART_COLUMNS[name]))
        for name, df in marts.items()
    }
    name = F.col("table_name")
    kind = F.when(name.isin(*marts), "mart").otherwise("raw")
    column_count = F.map_from_arrays(
        F.lit(list(column_counts)), F.lit(list(column_counts.values()))
    )[name]
    return row_counts(raw_tables | marts, known_counts).select(
        name, kind.alias("kind"), "row_count", column_count.alias("column_count")
    )


def _compare_or_skip(
    spark: SparkSession, compare: Callable[[], DataFrame], spec: MartSpec
) -> DataFrame:
    try:
        return compare()
    except MissingColumnsError as error:
        logger.warning("%s cannot be rebuilt: %s", spec.subject, error)
        return build_unevaluated_findings(spark, "metric_diff", spec.metrics, SKIP)


def _scan_foreign_keys(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, int]]:
    """Return orphans and totals for all foreign keys, plus the row count of each fact table with a key to check."""
    usage_summary = keys.summarise_key_usage(keys.foreign_key_usage(tables))
    observation = Observation()
    orphans = materialize_to_parquet(
        usage_summary.observe(
            observation, *(keys.fact_row_count(fact).alias(fact) for fact in FACTS)
        )
    )
    return orphans, {
        fact: row_count
        for fact, row_count in observation.get.items()
        if row_count is not None
    }


def _check_keys(
    tables: Mapping[str, DataFrame], orphans: DataFrame, outputs: OutputFolder
) -> DataFrame:
    invoices = tables["fact_supplier_invoices"]
    orders = tables["fact_purchase_orders"]
    findings = keys.check_foreign_keys(orphans, tables)
    if get_missing_columns(invoices, ORDER_LINE_KEY) or get_missing_columns(
        orders, ORDER_LINE_KEY
    ):
        findings = append_skipped_findings(
            findings, "po_linkage", ["fact_supplier_invoices"]
        )
    else:
        billed_lines = keys.aggregate_billed_order_lines(
            invoices.select(*ORDER_LINE_KEY), orders
        )
        po_orphans = materialize_to_parquet(
            keys.summarise_key_usage(keys.order_line_usage(billed_lines))
        )
        findings = union_tables(findings, keys.count_orphans(po_orphans, "po_linkage"))
        orphans = union_tables(orphans, po_orphans)
    outputs.write(BAD_KEYS, keys.sample_orphan_keys(orphans))
    return findings
