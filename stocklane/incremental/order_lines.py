"""Maintain the current version of each purchase order line from a feed that resends lines."""

from functools import partial

from pyspark.sql import DataFrame

from stocklane.functions.cells import text
from stocklane.incremental.derived import partition_by_key_hash
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY, winning_versions
from stocklane.session import run_concurrently
from stocklane.sources.catalog import LOADED_AT
from stocklane.sources.storage import Location
from stocklane.sources.versioned import LoadId, VersionedTable
from stocklane.sources.warehouse import parse_raw_rows


class IncrementalOrderLines:
    """Stores one row per order line. Rows with an incomplete key are written to ``quarantine`` unchanged."""

    def __init__(self, folder: Location):
        self.lines = VersionedTable(
            folder / "lines",
            winning_versions,
            partition_by_key_hash(ORDER_LINE_KEY),
            ORDER_LINE_KEY,
        )
        self.quarantine = VersionedTable(folder / "quarantine")

    def apply(self, load_id: LoadId, raw_orders_df: DataFrame) -> None:
        """Upsert a load of raw order rows. Named loads produce the same result in any order."""
        missing_key_df = raw_orders_df.filter(
            text("po_id").isNull() | text("po_line_id").isNull()
        )
        deduplicated_df = winning_versions(
            parse_raw_rows(raw_orders_df, "fact_purchase_orders")
        )
        run_concurrently(
            raw_orders_df.sparkSession,
            {
                "quarantine": partial(self.quarantine.upsert, load_id, missing_key_df),
                "lines": partial(self.lines.upsert, load_id, deduplicated_df),
            },
        )

    def read(self) -> DataFrame:
        return self.lines.read().drop(LOADED_AT)
