"""Full refresh: build marts from the raw tables, run the audit and diagnostics, and release if the audit passes."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane import __version__
from stocklane.operators.audit.findings import has_passed
from stocklane.operators.audit.profile import row_counts
from stocklane.operators.joins import union_tables
from stocklane.operators.marts.lanes import ROUTING_COLUMNS
from stocklane.plans.audit.jobs import LOADED_SHAPES, REPORT, write_audit
from stocklane.plans.diagnostics.jobs import (
    write_bridge_reports,
    write_scorecard_reports,
)
from stocklane.plans.marts.access import RELEASES_DIR, RUNS_DIR, WrittenMarts
from stocklane.plans.marts.jobs import MART_INPUTS, write_lane_extracts, write_marts
from stocklane.session import run_concurrently
from stocklane.sources.catalog import BRIDGE_MART, LANE_MART, RAW_TABLES, SCORECARD_MART
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import resolve_folder_or_scratch
from stocklane.sources.storage import Location, PathLike, RecordLog
from stocklane.sources.tables import find_table, fingerprint
from stocklane.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

WrittenOutputs = dict[str, DataFrame]


def warehouse_refresh(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    diagnostics_dir: PathLike | None = None,
    output_format: str = "parquet",
    fail_on_warn: bool = False,
    count_mode: str | None = None,
) -> DataFrame:
    """Build the marts, run the audit and diagnostics, and publish a release only if the audit passes.

    Each run writes to ``runs/<id>`` in both folders. The ID is derived from the raw files and the options, so
    a retry resumes an interrupted run and new input starts a new one. If the audit fails, all outputs are
    retained for inspection and the previous release stays active. Returns one row per output.

    By default the scorecard counts orders while the audit expects order lines, so any multi-line order
    fails the audit. Set ``count_mode`` to make both count at the same grain.
    """
    warehouse = Warehouse(spark, input_dir)
    required_inputs = dict.fromkeys(RAW_TABLES, ()) | {
        "fact_logistics_events": ROUTING_COLUMNS
    }
    warehouse.require(required_inputs, *MART_INPUTS.values())

    run_id = _compute_run_id(
        warehouse, __version__, output_format, fail_on_warn, count_mode
    )
    marts_root = resolve_folder_or_scratch(spark, marts_dir, "marts")
    reports_root = resolve_folder_or_scratch(spark, diagnostics_dir, "diagnostics")
    marts_folder = OutputFolder(
        spark, marts_root / RUNS_DIR / run_id, output_format, resume=True
    )
    reports_folder = OutputFolder(
        spark, reports_root / RUNS_DIR / run_id, output_format, resume=True
    )
    audit_row_counts: dict[str, int] = {}

    def run_audit(outputs: OutputFolder) -> WrittenOutputs:
        candidate_marts = WrittenMarts(spark, marts_folder.location)
        report = write_audit(
            warehouse,
            candidate_marts,
            outputs,
            count_mode or "lines",
            fail_on_warn=fail_on_warn,
        )
        audit_row_counts.update(
            outputs.read(LOADED_SHAPES).select("table_name", "row_count").collect()
        )
        return {REPORT: report}

    marts = write_marts(warehouse, marts_folder, count_mode or "orders")
    steps = {
        "audit": (reports_folder, run_audit),
        "extracts": (marts_folder, partial(write_lane_extracts, marts[LANE_MART])),
        "demand": (reports_folder, partial(write_bridge_reports, marts[BRIDGE_MART])),
        "suppliers": (
            reports_folder,
            partial(write_scorecard_reports, marts[SCORECARD_MART]),
        ),
    }
    results = run_concurrently(
        spark,
        {
            name: partial(_run_step_if_needed, name, *step)
            for name, step in steps.items()
        },
    )

    audit_passed = has_passed(results["audit"][REPORT])
    if audit_passed:
        _publish_release(marts_root, run_id)
    else:
        logger.warning(
            "the audit failed, so run %s is not released; see %s",
            run_id,
            reports_folder.location,
        )

    stages = {
        "build": marts | results["extracts"],
        "audit": results["audit"],
        "diagnose": results["demand"] | results["suppliers"],
    }
    counts = (
        row_counts(dfs, audit_row_counts).withColumn("stage", F.lit(stage))
        for stage, dfs in stages.items()
    )
    return union_tables(*counts).selectExpr(
        "table_name AS output_name",
        "stage",
        "row_count",
        f"{audit_passed} AS audit_passed",
    )


def _compute_run_id(warehouse: Warehouse, *options: object) -> str:
    """Hash the options and each raw file's name, size and modification time into a run ID."""
    tables = [
        find_table(warehouse.spark, warehouse.folder, name) for name in RAW_TABLES
    ]
    return hashlib.sha256(
        repr((fingerprint(warehouse.spark, tables), options)).encode()
    ).hexdigest()[:16]


def _run_step_if_needed(
    step: str, outputs: OutputFolder, write: Callable[[OutputFolder], WrittenOutputs]
) -> WrittenOutputs:
    """Run a step unless a previous attempt completed it. Skipping also avoids recomputing shared intermediates."""
    completion_marker = outputs.location / f"_{step}.json"
    if completion_marker.exists():
        output_names = completion_marker.read_json()["outputs"]
        if all(map(outputs.is_finished, output_names)):
            return {name: outputs.read(name) for name in output_names}
        return write(outputs)
    written_outputs = write(outputs)
    completion_marker.create_json({"outputs": list(written_outputs)})
    return written_outputs


def _publish_release(marts_root: Location, run_id: str) -> None:
    """Publish a run as the current release. A single log record switches all four marts atomically."""
    releases = RecordLog(marts_root / RELEASES_DIR)
    if releases.latest() != {"run_id": run_id}:
        releases.add({"run_id": run_id})
        logger.info("released run %s", run_id)
