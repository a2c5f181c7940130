"""Incremental aggregation of validated sales lines into monthly totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.cells import MONEY_TOTAL_TYPE, text
from stocklane.functions.measures import total
from stocklane.incremental.derived import partition_by_year
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import lookup
from stocklane.operators.marts.bridge import BRIDGE_GRAIN
from stocklane.session import run_concurrently
from stocklane.sources.catalog import FOREIGN_KEYS
from stocklane.sources.storage import Location
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import Warehouse, parse_raw_rows
from stocklane.streaming.base import TableStream

_MONEY_COLUMNS = ("net_sales_month", "gross_profit_month")


class MonthlySalesStream(TableStream):
    """Maintain monthly sales per position, quarantining lines that fail a foreign key check.

    Rejected lines are written unchanged to ``quarantine``, with the key names in ``failed_keys``. They are
    counted in their month but excluded from its sales totals. Null keys and unparseable numbers are accepted.
    """

    facts = ("fact_sales",)

    def __init__(self, folder: Location, dimensions: Warehouse):
        super().__init__(folder)
        self._dates = dimensions.dates
        self._listed_keys = {
            key: dimensions.table(dimension)
            .selectExpr(key, f"true AS {key}_listed")
            .distinct()
            for key, dimension in FOREIGN_KEYS["fact_sales"].items()
        }
        self.totals = VersionedTable(
            folder / "totals", _merge_totals, partition_by_year()
        )
        self.quarantine = VersionedTable(folder / "quarantine")

    def prepare(self, sales_df: DataFrame) -> DataFrame:
        return sales_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = self._validated(batch_df)
        rejected_df = validated_df.filter("NOT accepted").select(
            *batch_df.columns, "failed_keys"
        )
        dated_df = attach_dates(
            parse_raw_rows(validated_df, "fact_sales"),
            self._dates,
            "date_id",
            yearmonth="yearmonth",
        )
        increments_df = dated_df.selectExpr(
            *BRIDGE_GRAIN,
            "bigint(accepted) AS n_accepted",
            "bigint(NOT accepted) AS n_quarantined",
            "IF(accepted, units_sold, NULL) AS units_sold_month",
            "IF(accepted, net_sales, NULL) AS net_sales_month",
            "IF(accepted, gross_profit, NULL) AS gross_profit_month",
        )
        run_concurrently(
            batch_df.sparkSession,
            {
                "quarantine": partial(self.quarantine.upsert, batch_id, rejected_df),
                "totals": partial(
                    self.totals.upsert, batch_id, _merge_totals(increments_df)
                ),
            },
        )

    def read(self) -> DataFrame:
        return self.totals.read().withColumns(
            {name: F.col(name).cast("double") for name in _MONEY_COLUMNS}
        )

    def _validated(self, sales_df: DataFrame) -> DataFrame:
        """Check the foreign keys of raw sales lines, adding an ``accepted`` flag and a ``failed_keys`` array."""
        violations = {}
        for key, dimension_keys_df in self._listed_keys.items():
            sales_df = lookup(sales_df, dimension_keys_df, key)
            violations[key] = F.isnull(f"{key}_listed") & text(key).isNotNull()
        failed_keys = F.array_compact(
            F.array(*(F.when(condition, key) for key, condition in violations.items()))
        )
        return sales_df.withColumns(
            {"accepted": ~F.greatest(*violations.values()), "failed_keys": failed_keys}
        )


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BRIDGE_GRAIN).agg(
        *(
            total(name).alias(name)
            for name in ("n_accepted", "n_quarantined", "units_sold_month")
        ),
        *(total(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in _MONEY_COLUMNS),
    )
