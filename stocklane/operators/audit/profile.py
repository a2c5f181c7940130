"""Profiling for the raw tables: row counts, column statistics and ingestion delays."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stocklane.functions.cells import ColumnParser, flag, money, number, quoted, text
from stocklane.functions.measures import safe_divide, sum_if
from stocklane.operators.calendar import attach_dates
from stocklane.operators.conform import get_present_columns
from stocklane.operators.joins import create_placeholder_rows, union_tables
from stocklane.sources.catalog import LOADED_AT, RAW_TABLES

MEASURE_COLUMNS: dict[str, dict[str, ColumnParser]] = {
    table: figures
    for table, columns in RAW_TABLES.items()
    if (
        figures := {
            column: parser for column, parser in columns.items() if parser is not text
        }
    )
}

# Per fact table, the SQL expression for the date key of a row's latest event.
_EVENT_DATE_KEYS = {
    "fact_sales": "date_id",
    "fact_returns": "date_id_return",
    "fact_inventory_snapshot": "date_id",
    "fact_purchase_orders": "coalesce(date_id_actualarrival, date_id_po)",
    "fact_supplier_invoices": "coalesce(date_id_paid, date_id_invoice)",
    "fact_logistics_events": "date_id_event",
}


def row_counts(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones, without reading any columns.

    Tables in ``known_counts`` reuse the count from an earlier pass and are not scanned.
    """
    count_dfs = []
    for name, df in tables.items():
        row_count = F.count("*")
        if known_counts and name in known_counts:
            df = df.sparkSession.range(1, numPartitions=1)
            row_count = F.lit(known_counts[name]).cast("bigint")
        count_dfs.append(
            df.select(F.lit(name).alias("table_name"), row_count.alias("row_count"))
        )
    return union_tables(*count_dfs)


def text_totals(df: DataFrame) -> list[Column]:
    """Build the ``row_count``, ``null_cells`` and ``text_length`` aggregate expressions for a text table."""
    columns = [quoted(column) for column in df.columns]
    return [
        F.count("*").alias("row_count"),
        F.expr(" + ".join(f"count_if({column} IS NULL)" for column in columns)).alias(
            "null_cells"
        ),
        F.expr(
            " + ".join(f"coalesce(sum(length({column})), 0)" for column in columns)
        ).alias("text_length"),
    ]


def profile_text_tables(
    tables: Mapping[str, DataFrame],
    observations: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Compute load control totals for each text table: row, column, null and character counts.

    Tables in ``observations`` reuse the :func:`text_totals` collected on write and are not scanned again.
    """
    profiles = []
    for name, df in tables.items():
        if observations and name in observations:
            metric_exprs = (
                f"bigint({value}) AS {metric}"
                for metric, value in observations[name].get.items()
            )
            totals = df.sparkSession.range(1, numPartitions=1).selectExpr(*metric_exprs)
        else:
            totals = df.agg(*text_totals(df))
        n_cols = f"{len(df.columns)} AS column_count"
        profiles.append(
            totals.selectExpr(
                f"'{name}' AS table_name",
                "row_count",
                n_cols,
                "null_cells",
                "text_length",
            )
        )
    return union_tables(*profiles)


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals in one pass per table: null count, plus total string length or numeric sum."""

    def build_totals_sql(position: int, column: str, dtype: str) -> str:
        quoted_column = quoted(column)
        length_sql = (
            f"coalesce(sum(length({quoted_column})), 0)"
            if dtype == "string"
            else "NULL"
        )
        sum_sql = "NULL" if dtype == "string" else f"coalesce(sum({quoted_column}), 0)"
        return f"""struct('{column}' AS header, {position} AS column_position, count(*) AS row_count,
            count_if({quoted_column} IS NULL) AS null_cells, bigint({length_sql}) AS text_length,
            double({sum_sql}) AS number_total)"""

    profiles = []
    for name, df in tables.items():
        structs = ", ".join(
            build_totals_sql(position, *field)
            for position, field in enumerate(df.dtypes, start=1)
        )
        profiles.append(
            df.selectExpr(f"'{name}' AS table_name", f"array({structs}) AS columns")
        )
    return union_tables(*profiles).select("table_name", F.inline("columns"))


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per distinct value of each (string) column, scanning each table once and shuffling only counts.

    Returns ``subject`` (``table.column``), ``value`` and ``n_rows``. Every column also gets a placeholder row
    with a null value and a count of 0, so that columns of empty tables still appear in the result.
    """
    subjects, count_dfs = [], []
    for table, df in tables.items():
        # Replace column names with short numeric IDs, since the grouping key is hashed for every value.
        column_ids = [
            str(len(subjects) + position) for position in range(len(df.columns))
        ]
        subjects += [f"{table}.{column}" for column in df.columns]
        unpivoted = df.toDF(*column_ids).unpivot([], None, "slot", "value")
        count_dfs.append(
            unpivoted.groupBy("slot", "value").agg(F.count("*").alias("n_rows"))
        )
    subject = F.get(F.lit(subjects), F.col("slot").cast("int"))
    counts = union_tables(*count_dfs)
    placeholders = create_placeholder_rows(
        counts.sparkSession, "subject", subjects
    ).withColumn("n_rows", F.lit(0))
    return union_tables(
        counts.select(subject.alias("subject"), "value", "n_rows"), placeholders
    )


def lookup_by_subject(mapping: Mapping[str, str]) -> Column:
    """Look up each row's ``subject`` in ``mapping``."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("subject")
    ]


def count_coercion_losses(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, unparseable and valid values in every number, money and flag column.

    Unparseable values are silently coerced to null, so these counts reveal changes in the export format.
    """
    measure_dfs, parser_names = {}, {}
    for table, df in raw_tables.items():
        if columns := get_present_columns(df, MEASURE_COLUMNS[table]):
            measure_dfs[table] = df.selectExpr(
                *(f"string({column})" for column in columns)
            )
            parser_names |= {
                f"{table}.{column}": MEASURE_COLUMNS[table][column].__name__
                for column in columns
            }

    parser = lookup_by_subject(parser_names)
    # Aggregate first so that each distinct string is parsed only once.
    is_valid = F.coalesce(
        *(
            F.when(parser == fn.__name__, fn("value").isNotNull())
            for fn in (number, money, flag)
        )
    )
    counts = value_counts(measure_dfs).withColumns(
        {"kind": parser, "valid": is_valid, "missing": text("value").isNull()}
    )

    is_unparseable = F.expr("NOT (valid OR missing)")
    row_count = F.sum("n_rows")
    unparseable_count = sum_if(is_unparseable, "n_rows")
    most_frequent = F.min(F.when(is_unparseable, F.struct(-F.col("n_rows"), "value")))[
        "value"
    ]
    return counts.groupBy(
        F.substring_index("subject", ".", 1).alias("table_name"),
        F.substring_index("subject", ".", -1).alias("column_name"),
        "kind",
    ).agg(
        row_count.alias("n_rows"),
        sum_if(F.col("missing"), "n_rows").alias("n_missing"),
        unparseable_count.alias("n_unreadable"),
        sum_if(F.col("valid"), "n_rows").alias("n_valid"),
        safe_divide(unparseable_count, row_count).alias("unreadable_share"),
        most_frequent.alias("top_unreadable"),
    )


def compute_ingestion_delays(
    facts: Mapping[str, DataFrame], dates: DataFrame
) -> DataFrame:
    """Compute the row count and cumulative share per fact table and delay in days from event date to load date (UTC).

    Rows without a valid date are counted under a null delay and excluded from the shares.
    """
    load_date_sql = f"date_from_unix_date(int(floor(unix_seconds(timestamp({LOADED_AT})) / 86400))) AS landed_on"
    load_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{_EVENT_DATE_KEYS[name]} AS date_id",
            load_date_sql,
        )
        for name, df in facts.items()
    ]
    delays = (
        attach_dates(union_tables(*load_dfs), dates, "date_id", day="day")
        .groupBy("table_name", F.datediff("landed_on", "day").alias("delay_days"))
        .agg(F.count("*").alias("n_rows"))
    )
    window = Window.partitionBy("table_name")
    n_dated = F.sum(F.when(F.isnotnull("delay_days"), F.col("n_rows")))
    return delays.withColumn(
        "landed_share",
        safe_divide(n_dated.over(window.orderBy("delay_days")), n_dated.over(window)),
    )
