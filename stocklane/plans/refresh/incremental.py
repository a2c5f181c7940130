"""Incremental loads.

Each job applies the fact rows not yet loaded into its ``store_dir``, regardless of ingestion time, and returns
the stored table. ``cutoffs`` split a backlog into several loads, each of which stays committed if a later one fails.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklane.incremental.loads import LoadJournal
from stocklane.incremental.marts import IncrementalBridge, IncrementalScorecard
from stocklane.incremental.order_lines import IncrementalOrderLines
from stocklane.operators.procurement.order_lines import LINE_COLUMNS, ORDER_LINE_KEY
from stocklane.plans.marts.jobs import MART_INPUTS
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.catalog import BRIDGE_MART, FACTS, LOADED_AT, SCORECARD_MART
from stocklane.sources.scratch import resolve_folder_or_scratch
from stocklane.sources.storage import Location, PathLike
from stocklane.sources.warehouse import Warehouse, parse_raw_rows

YEAR_END_CUTOFFS = (
    date(REVIEW_YEAR, 12, 1),
    date(REVIEW_YEAR + 1, 1, 1),
    date(REVIEW_YEAR + 1, 2, 1),
)
"""Cutoffs for four loads: history, December of the review year, the following January, and later arrivals."""

REVIEW_YEAR_CUTOFFS = (date(REVIEW_YEAR, 1, 1), date(REVIEW_YEAR + 1, 1, 1))
"""Cutoffs for three loads: history, the review year, and later arrivals."""


def bridge_incremental_refresh(
    spark: SparkSession,
    input_dir: PathLike,
    store_dir: PathLike | None = None,
    cutoffs: Sequence[date] = YEAR_END_CUTOFFS,
) -> DataFrame:
    """Apply new and late-arriving rows to a stored bridge mart, rewriting only the affected months."""
    store = resolve_folder_or_scratch(spark, store_dir, "bridge")
    return _refresh_to_cutoffs(
        IncrementalBridge, store, Warehouse(spark, input_dir), BRIDGE_MART, cutoffs
    )


def scorecard_incremental_refresh(
    spark: SparkSession,
    input_dir: PathLike,
    store_dir: PathLike | None = None,
    cutoffs: Sequence[date] = YEAR_END_CUTOFFS,
) -> DataFrame:
    """Upsert the supplier-year rows affected by newly ingested orders and invoices into a stored scorecard."""
    store = resolve_folder_or_scratch(spark, store_dir, "scorecard")
    return _refresh_to_cutoffs(
        IncrementalScorecard,
        store,
        Warehouse(spark, input_dir),
        SCORECARD_MART,
        cutoffs,
    )


def po_line_upsert(
    spark: SparkSession,
    input_dir: PathLike,
    store_dir: PathLike | None = None,
    cutoffs: Sequence[date] = REVIEW_YEAR_CUTOFFS,
) -> DataFrame:
    """Upsert the latest row for each purchase order line, and quarantine rows with an incomplete key."""
    fact = "fact_purchase_orders"
    Warehouse(spark, input_dir).require(
        {fact: (*ORDER_LINE_KEY, *LINE_COLUMNS, LOADED_AT)}
    )
    store = resolve_folder_or_scratch(spark, store_dir, "order-lines")
    target = IncrementalOrderLines(store)
    for load in LoadJournal(store / "journal", [fact]).loads(input_dir, cutoffs):
        target.apply(load.number, load.facts[fact])
    return target.read()


def _refresh_to_cutoffs(
    target_cls: type[IncrementalBridge | IncrementalScorecard],
    store: Location,
    warehouse: Warehouse,
    mart_name: str,
    cutoffs: Sequence[date],
) -> DataFrame:
    facts = [name for name in MART_INPUTS[mart_name] if name in FACTS]
    warehouse.require(MART_INPUTS[mart_name], dict.fromkeys(facts, (LOADED_AT,)))
    target = target_cls(store, warehouse)
    for load in LoadJournal(store / "journal", facts).loads(warehouse.folder, cutoffs):
        target.apply(
            load.number,
            {name: parse_raw_rows(df, name) for name, df in load.facts.items()},
        )
    return target.mart.read()
