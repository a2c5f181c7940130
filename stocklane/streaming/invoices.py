"""Incremental matching of the invoice stream against the purchase order stream."""

from pyspark.sql import DataFrame

from stocklane.incremental.derived import IncrementalView, partition_by_key_hash
from stocklane.operators.procurement.matching import (
    union_order_line_records,
    match_invoices,
    merge_sightings,
)
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import parse_raw_rows
from stocklane.streaming.base import TableStream


class InvoiceMatchStream(TableStream):
    """Flag invoice lines that have no order or were not received in full, updating their status as rows arrive.

    Either side may arrive arbitrarily late and a status can change, which rules out a
    stream-stream join. Instead, both streams are upserted into one table, and matches are
    recomputed for the order lines in each micro-batch.
    """

    facts = ("fact_supplier_invoices", "fact_purchase_orders")

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.sightings = VersionedTable(
            folder / "sightings",
            merge_sightings,
            partition_by_key_hash(ORDER_LINE_KEY),
            ORDER_LINE_KEY,
        )
        self.matches = IncrementalView(
            folder / "matches",
            self.sightings,
            ORDER_LINE_KEY,
            partition_by_key_hash(ORDER_LINE_KEY),
        )

    def prepare(self, invoices_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        return union_order_line_records(
            parse_raw_rows(invoices_df, "fact_supplier_invoices"),
            parse_raw_rows(orders_df, "fact_purchase_orders"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.upsert(batch_id, merge_sightings(batch_df))
        self.matches.refresh(match_invoices)

    def read(self) -> DataFrame:
        return self.matches.read()
