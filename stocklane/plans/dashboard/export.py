"""CSV export of the dashboard data model."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.errors import UnsafeOutputError
from stocklane.functions.cells import text
from stocklane.operators.audit.profile import column_totals
from stocklane.operators.conform import require_tables
from stocklane.operators.joins import drop_null_rows, deduplicate_dimension
from stocklane.plans.marts.access import MART_COLUMNS
from stocklane.plans.marts.jobs import load_or_write_marts
from stocklane.sources.catalog import DIMENSIONS
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

# Exceptions to the default header capitalisation: special casing per word, and overrides for whole headers.
_HEADER_WORD_CASING = {
    word.lower(): word
    for word in (
        "ID",
        "PO",
        "LT",
        "DC",
        "ABC",
        "XYZ",
        "YearMonth",
        "MonthNumber",
        "FillRate",
    )
}
_HEADER_OVERRIDES = {
    "calendar_date": "Date",
    "calendar_year": "Year",
    "from_store_id": "from_store_id",
    "to_store_id": "to_store_id",
}


def dashboard_header(column: str) -> str:
    """Convert a column name to the header the dashboard expects, such as ``PO_Qty_Ordered_Month``."""
    return _HEADER_OVERRIDES.get(column) or "_".join(
        _HEADER_WORD_CASING.get(word, word.capitalize()) for word in column.split("_")
    )


def dashboard_model_export(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    output_dir: PathLike | None = None,
) -> DataFrame:
    """Export the four marts and six dimensions as CSV files with the dashboard's headers.

    Dashboard relationships require unique keys, so each dimension is deduplicated by key, keeping the minimum
    string value of each attribute. Returns per-column control totals computed from the written files.
    If ``marts_dir`` is omitted, the marts are first built in a scratch directory.
    """
    warehouse = Warehouse(spark, input_dir)
    warehouse.require(DIMENSIONS)
    marts = load_or_write_marts(warehouse, marts_dir)
    outputs = OutputFolder(spark, output_dir, "csv")
    if outputs.location.uri() in (warehouse.folder.uri(), marts.folder.uri()):
        raise UnsafeOutputError(
            "the export needs a folder apart from the raw tables and the marts"
        )
    tables = marts.by_name()
    require_tables(tables, MART_COLUMNS)

    tables = {name: df.select(*MART_COLUMNS[name]) for name, df in tables.items()}
    for name, (key, *attributes) in DIMENSIONS.items():
        dimension = warehouse.raw(name).select(
            *(text(column).alias(column) for column in (key, *attributes))
        )
        tables[name] = deduplicate_dimension(
            drop_null_rows(dimension, key), key, *attributes
        )
    export_tables = {
        name: df.toDF(*map(dashboard_header, df.columns)) for name, df in tables.items()
    }
    return column_totals(outputs.write_all(export_tables))
