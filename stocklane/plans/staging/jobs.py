"""Staging jobs that validate, load and repair raw exports before the marts are built."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stocklane.errors import InputError, MissingTableError, UnsafeOutputError
from stocklane.functions.measures import sum_if
from stocklane.operators.audit import repair
from stocklane.operators.audit.profile import (
    row_counts,
    profile_text_tables,
    text_totals,
)
from stocklane.operators.joins import lookup, create_placeholder_rows, union_tables
from stocklane.session import run_concurrently
from stocklane.sources.catalog import (
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RAW_TABLES,
    get_required_columns,
)
from stocklane.sources.delimited import select_data_columns, is_malformed, read_records
from stocklane.sources.delimited_records import (
    FAULT,
    FILE,
    FAULT_SHORT_RECORD,
    FAULT_EXTRA_FIELDS,
    FAULT_UNCLOSED_QUOTE,
)
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import Location, PathLike
from stocklane.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MALFORMED_FILES = "malformed_files"
KEY_REPAIRS = "key_repairs"


def load_warehouse(
    spark: SparkSession, export_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Load a folder of twelve delimited exports into Parquet tables, and return a profile of each table.

    Delimiters are auto-detected, values remain strings, and null markers become null. Nothing is written
    unless every export exists, is well formed and has its required columns. Any previous load is overwritten.
    """
    exports = Warehouse(spark, export_dir)
    exports.require({name: get_required_columns(name) for name in RAW_TABLES})
    target = _open_separate_output_folder(exports.folder, output_dir)
    tables = {name: exports.raw(name) for name in RAW_TABLES}
    observations = {name: Observation() for name in tables}
    observed_tables = {
        name: df.observe(observations[name], *text_totals(df))
        for name, df in tables.items()
    }
    return profile_text_tables(
        target.write_all(observed_tables, draft_first=True), observations
    )


def screen_exports(
    spark: SparkSession, export_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Load each well-formed feed in a folder as a table, and reject the rest entirely. Returns one row per feed.

    A feed is malformed if it has extra fields, an unclosed quote, a mismatched header or invalid UTF-8. Short
    records are padded with nulls. A rejected feed retains its previous load, and ``malformed_files`` lists its
    errors by file.
    """
    exports = Location(spark, export_dir)
    entries = exports.names()
    feeds = {entry.partition(".")[0]: exports / entry for entry in entries}
    if not feeds:
        raise MissingTableError(f"no feeds in {exports}")
    if len(feeds) < len(entries) or MALFORMED_FILES in feeds:
        raise InputError(
            f"the feeds in {exports} need distinct names other than {MALFORMED_FILES}"
        )
    target = _open_separate_output_folder(exports, output_dir)

    def parse_feed(feed: Location) -> DataFrame:
        return materialize_to_parquet(read_records(spark, feed))

    records = run_concurrently(
        spark, {name: partial(parse_feed, feed) for name, feed in feeds.items()}
    )
    statuses = union_tables(
        *(
            df.select(F.lit(name).alias("feed"), FILE, FAULT)
            for name, df in records.items()
        )
    )
    fault_counts = materialize_to_parquet(
        statuses.filter(F.isnotnull(FAULT))
        .groupBy(*statuses.columns)
        .agg(F.count("*").alias("records"))
    )
    malformed = target.write(
        MALFORMED_FILES,
        fault_counts.filter(is_malformed()).toDF("feed", "file", "fault", "records"),
    )
    rejected = dict(
        malformed.groupBy("feed")
        .agg(F.min(F.concat_ws(": ", "file", "fault")))
        .collect()
    )
    for name, sample_fault in sorted(rejected.items()):
        logger.warning(
            "refused %s (%s); see %s",
            name,
            sample_fault,
            target.location / MALFORMED_FILES,
        )
    loaded = target.write_all(
        {
            name: select_data_columns(df)
            for name, df in records.items()
            if name not in rejected
        }
    )

    fault_metrics = {
        "surplus_records": FAULT_EXTRA_FIELDS,
        "short_records": FAULT_SHORT_RECORD,
        "unclosed_files": FAULT_UNCLOSED_QUOTE,
    }
    profile_columns = dict.fromkeys(
        ["row_count", "null_cells", "text_length"], F.lit(None).cast("bigint")
    )
    parts = [
        create_placeholder_rows(spark, "feed", list(feeds)).withColumns(
            profile_columns
        ),
        fault_counts,
    ]
    parts += [
        profile_text_tables({name: df}).withColumnRenamed("table_name", "feed")
        for name, df in loaded.items()
    ]
    agg_exprs = [
        sum_if(F.col(FAULT) == fault, "records").alias(name)
        for name, fault in fault_metrics.items()
    ]
    agg_exprs += [F.max(name).alias(name) for name in profile_columns]
    return (
        union_tables(*parts)
        .groupBy("feed")
        .agg(F.bool_and(~is_malformed()).alias("accepted"), *agg_exprs)
    )


def warehouse_key_repair(
    spark: SparkSession, input_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write a copy of the warehouse whose fact tables pass the key audit. Returns one row per foreign key.

    An orphan key is repaired if exactly one dimension key differs from it only in padding, case, leading zeros
    or a trailing ``.0``. Repairs are listed in ``key_repairs``. Rows with any other orphan key are written
    unchanged to ``quarantine_<fact>``, with the failing column names in ``failed_keys``.
    """
    warehouse = Warehouse(spark, input_dir)
    warehouse.require({name: PRIMARY_KEYS[name] for name in DIMENSIONS}, FOREIGN_KEYS)
    target = _open_separate_output_folder(warehouse.folder, output_dir)
    classified_keys = materialize_to_parquet(
        repair.classify_foreign_keys(warehouse.tables(RAW_TABLES))
    )

    outputs = {name: warehouse.raw(name) for name in DIMENSIONS}
    outputs[KEY_REPAIRS] = classified_keys.filter(F.isnotnull("new_key")).drop(
        "outcome"
    )
    for fact in FACTS:
        outputs[fact], outputs[f"quarantine_{fact}"] = repair.repair_fact(
            warehouse.raw(fact), fact, classified_keys
        )
    written_outputs = target.write_all(outputs)

    report = repair.count_outcomes(classified_keys).withColumn(
        "fact", F.substring_index("subject", ".", 1)
    )
    for column, prefix in (("rows_kept", ""), ("rows_quarantined", "quarantine_")):
        counts = row_counts({fact: written_outputs[prefix + fact] for fact in FACTS})
        report = lookup(report, counts.toDF("fact", column), "fact")
    return report.drop("fact")


def _open_separate_output_folder(
    source: Location, output_dir: PathLike | None
) -> OutputFolder:
    target = OutputFolder(source.spark, output_dir)
    if target.location.uri() == source.uri():
        raise UnsafeOutputError(
            f"the tables cannot be stored in {source}, which they are read from"
        )
    return target
