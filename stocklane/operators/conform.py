"""Bringing a table's columns into the shape that a job expects.

These are decisions on column names, taken while the plan is built. None of them runs a job.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError
from stocklane.functions.cells import ColumnParser, quoted


def get_missing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Those of the columns that the table lacks."""
    return [column for column in columns if column not in rows.columns]


def get_present_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Those of the columns that the table has."""
    return [column for column in columns if column in rows.columns]


def require_columns(rows: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """The listed columns in their order. Fails naming every one that ``table`` lacks."""
    if absent := get_missing_columns(rows, columns):
        raise MissingColumnsError({table: absent})
    return rows.selectExpr(*map(quoted, columns))


def require_tables(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Iterable[str]]
) -> None:
    """Fail naming every listed column that any of the tables lacks."""
    missing = {
        name: get_missing_columns(rows, columns[name]) for name, rows in tables.items()
    }
    if any(missing.values()):
        raise MissingColumnsError(
            {name: absent for name, absent in missing.items() if absent}
        )


def with_optional_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add those of the columns that are absent as null text, which any reader turns into a typed null."""
    absent = get_missing_columns(rows, columns)
    return (
        rows.withColumns(dict.fromkeys(absent, F.lit(None).cast("string")))
        if absent
        else rows
    )


def coerce_columns(rows: DataFrame, readers: Mapping[str, ColumnParser]) -> DataFrame:
    """Read each listed column by its rule. Absent columns are ignored and others pass through."""
    typed = {
        column: readers[column](column) for column in get_present_columns(rows, readers)
    }
    return rows.withColumns(typed) if typed else rows


def resolve_aliases(
    columns: Sequence[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """The column that plays each role. Roles that no column plays are left out.

    An earlier alias beats a later one. Case does not matter, but an exact match wins a tie.
    """
    chosen = {}
    for role, names in aliases.items():
        matches = [
            (priority, column != name, column)
            for priority, name in enumerate(names)
            for column in columns
            if column.lower() == name.lower()
        ]
        if matches:
            chosen[role] = min(matches)[-1]
    return chosen


def rename_by_alias(rows: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Name each column that plays a role after that role."""
    roles = {
        column: role for role, column in resolve_aliases(rows.columns, aliases).items()
    }
    names = [roles.get(column, column) for column in rows.columns]
    return rows if names == rows.columns else rows.toDF(*names)
