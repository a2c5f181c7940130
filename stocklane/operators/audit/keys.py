"""Key integrity checks: primary keys, foreign keys, and references from invoices to order lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import total, sum_if
from stocklane.operators.audit.findings import (
    Check,
    evaluate_checks,
    append_skipped_findings,
)
from stocklane.operators.audit.profile import lookup_by_subject, value_counts
from stocklane.operators.conform import get_missing_columns, with_optional_columns
from stocklane.operators.joins import lookup, create_placeholder_rows, union_tables
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY
from stocklane.sources.catalog import DIMENSIONS, FOREIGN_KEYS, PRIMARY_KEYS

SAMPLES_PER_CHECK = 10


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows with a null primary key column, and its duplicates beyond the first row per key."""
    skipped = [
        name
        for name, df in tables.items()
        if get_missing_columns(df, PRIMARY_KEYS[name])
    ]
    keys = [
        with_optional_columns(df, PRIMARY_KEYS[name]).selectExpr(
            f"'{name}' AS subject",
            " AND ".join(f"{column} IS NOT NULL" for column in PRIMARY_KEYS[name])
            + " AS is_full",
            *(
                f"{column} AS key_{position}"
                for position, column in enumerate(PRIMARY_KEYS[name])
            ),
        )
        for name, df in tables.items()
    ]
    keys = union_tables(*keys)
    key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("copies"))
    key_counts = union_tables(
        key_counts, create_placeholder_rows(keys.sparkSession, "subject", list(tables))
    )

    subject = F.col("subject")
    is_complete = F.col("is_full")
    checks = [
        Check("missing_key", subject, sum_if(~is_complete, "copies"), total("copies")),
        Check(
            "duplicate_key",
            subject,
            sum_if(is_complete, F.col("copies") - 1),
            total("copies"),
        ),
    ]
    findings = evaluate_checks(
        key_counts.filter(~subject.isin(skipped)), checks, per=["subject"]
    )
    return append_skipped_findings(
        append_skipped_findings(findings, "missing_key", skipped),
        "duplicate_key",
        skipped,
    )


def foreign_key_usage(
    tables: Mapping[str, DataFrame], *, allow_nulls: bool = True
) -> DataFrame:
    """Return each distinct foreign key value in the fact tables, with its row count and an orphan flag.

    Columns: ``subject`` (``table.column``), ``dimension``, ``value``, ``n_rows``, ``is_key`` and ``is_orphan``.
    Keys are aggregated before the dimension join to avoid skew. If ``allow_nulls`` is false, null counts as
    an additional key and as an orphan.
    """
    fact_keys = {name: FOREIGN_KEYS[name] for name in tables if name in FOREIGN_KEYS}
    targets = {
        f"{fact}.{column}": target
        for fact, keys in fact_keys.items()
        for column, target in keys.items()
    }
    key_counts = value_counts(
        {
            fact: with_optional_columns(tables[fact], keys).select(*keys)
            for fact, keys in fact_keys.items()
        }
    ).filter(~F.col("subject").isin(uncheckable_foreign_keys(tables)))
    is_key = F.isnotnull("value") if allow_nulls else F.col("n_rows") > 0
    key_counts = key_counts.withColumn("dimension", lookup_by_subject(targets))
    return lookup(key_counts, get_dimension_keys(tables), "dimension", "value").select(
        "subject",
        "dimension",
        "value",
        "n_rows",
        is_key.alias("is_key"),
        (is_key & F.isnull("is_listed")).alias("is_orphan"),
    )


def get_dimension_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct keys (``value``) of each ``dimension`` in ``tables``."""
    dimension_keys = [
        with_optional_columns(tables[name], PRIMARY_KEYS[name]).selectExpr(
            f"'{name}' AS dimension",
            f"{PRIMARY_KEYS[name][0]} AS value",
            "true AS is_listed",
        )
        for name in tables
        if name in DIMENSIONS
    ]
    return union_tables(*dimension_keys).distinct()


def summarise_key_usage(usage: DataFrame) -> DataFrame:
    """Aggregate each subject's valid keys into one row, keeping orphans separate. ``n_keys`` counts keys per row."""
    orphan_key = F.when(F.col("is_orphan"), F.col("value")).alias("value")
    totals = F.sum("n_rows").alias("n_rows"), F.count_if("is_key").alias("n_keys")
    return usage.groupBy("subject", "is_orphan", orphan_key).agg(*totals)


def fact_row_count(fact: str) -> Column:
    """Return a fact table's row count as an aggregate over key usage, or null if no foreign key can be checked."""
    subjects = (f"{fact}.{column}" for column in FOREIGN_KEYS[fact])
    return F.coalesce(
        *(
            F.sum(F.when(F.col("subject") == subject, F.col("n_rows")))
            for subject in subjects
        )
    )


def uncheckable_foreign_keys(tables: Mapping[str, DataFrame]) -> list[str]:
    """List the relationships whose key column is missing from the fact or dimension table."""
    return [
        f"{fact}.{column}"
        for fact in tables
        for column, dimension in FOREIGN_KEYS.get(fact, {}).items()
        if column not in tables[fact].columns
        or get_missing_columns(tables[dimension], PRIMARY_KEYS[dimension])
    ]


def count_orphans(summary: DataFrame, check_name: str) -> DataFrame:
    """Count the distinct orphan keys per subject in the output of :func:`summarise_key_usage`."""
    orphan_check = Check(
        check_name,
        F.col("subject"),
        sum_if(F.col("is_orphan"), "n_keys"),
        total("n_keys"),
    )
    return evaluate_checks(summary, [orphan_check], per=["subject"])


def check_foreign_keys(
    summary: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the distinct keys missing from the referenced dimension for each relationship."""
    return append_skipped_findings(
        count_orphans(summary, "foreign_key"),
        "foreign_key",
        uncheckable_foreign_keys(tables),
    )


def aggregate_billed_order_lines(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the invoice row count, invoiced amount and ``is_orphan`` flag for each invoiced order line.

    Matching is null-safe: an invoice line with a null order id is an orphan unless an order row has the same key.
    """
    amount = (
        "invoiced_amount"
        if "invoiced_amount" in invoices.columns
        else "0 AS invoiced_amount"
    )
    invoice_lines = invoices.selectExpr(*ORDER_LINE_KEY, amount, "true AS is_invoice")
    return (
        union_tables(invoice_lines, orders.select(*ORDER_LINE_KEY))
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            F.count("is_invoice").alias("n_rows"),
            total("invoiced_amount").cast("double").alias("invoiced_amount"),
            (F.count("is_invoice") == F.count("*")).alias("is_orphan"),
        )
        .filter("n_rows > 0")
    )


def order_line_usage(billed_lines: DataFrame) -> DataFrame:
    """Convert billed order lines to the :func:`foreign_key_usage` format, with keys formatted as ``order / line``."""
    key = F.array_join(F.array(*ORDER_LINE_KEY), " / ", "null")
    subject = "fact_supplier_invoices"
    usage = billed_lines.withColumns(
        {"subject": F.lit(subject), "value": key, "is_key": F.lit(True)}
    )
    return union_tables(
        usage, create_placeholder_rows(usage.sparkSession, "subject", [subject])
    )


def sample_orphan_keys(usage: DataFrame, limit: int = SAMPLES_PER_CHECK) -> DataFrame:
    """Return the ``limit`` smallest orphan keys per subject. Each task applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("subject").orderBy(F.asc_nulls_last("value"))
    )
    return (
        usage.filter("is_orphan")
        .select(
            "subject",
            F.col("value").alias("orphan_key"),
            rank.alias("sample_rank"),
            "n_rows",
        )
        .filter(F.col("sample_rank") <= limit)
    )
