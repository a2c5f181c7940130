"""Simple DuckDB SQL reference implementations of the queries that have exact results.

Each statement is stored next to its query as ``<name>.sql``, and the tests compare the two. Statements expect
the raw tables to be registered as views of the same name. A ``{{name}}`` placeholder refers to the result of
another statement or to the typed version of a raw table.
"""

import re
from functools import cache
from pathlib import Path

from stocklane.functions import cells
from stocklane.sources.catalog import RAW_TABLES

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")

_TRIM_SQL = "trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_IS_NUMBER_SQL = rf"regexp_full_match({_TRIM_SQL}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_AS_DOUBLE_SQL = f"TRY_CAST({_TRIM_SQL} AS DOUBLE)"
_READER_SQL = {
    cells.text: f"CASE WHEN {{0}} NOT IN {cells.NULL_STRINGS} THEN {{0}} END",
    cells.number: f"CASE WHEN {_IS_NUMBER_SQL} AND isfinite({_AS_DOUBLE_SQL}) THEN {_AS_DOUBLE_SQL} END",
    cells.money: f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_TRIM_SQL} AS DECIMAL(18, 4)) END",
    cells.flag: (
        f"CASE WHEN lower({_TRIM_SQL}) IN {cells.TRUE_STRINGS} THEN 1"
        f" WHEN lower({_TRIM_SQL}) IN {cells.FALSE_STRINGS} THEN 0 END"
    ),
}


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Return the SQL for a named statement, including all its dependencies."""
    return expand_placeholders(f"SELECT * FROM {{{{{name}}}}}")


def expand_placeholders(sql: str) -> str:
    """Make SQL self-contained by defining a CTE for each ``{{name}}`` placeholder."""
    ctes: dict[str, str] = {}

    def register_cte(placeholder: re.Match) -> str:
        name = placeholder[1]
        alias = f"typed_{name}" if name in RAW_TABLES else name
        if alias not in ctes:
            ctes[alias] = _PLACEHOLDER.sub(register_cte, _get_source_sql(name))
        return alias

    body = _PLACEHOLDER.sub(register_cte, sql)
    cte_clauses = [
        f"{alias} AS (\n{definition.strip()}\n)" for alias, definition in ctes.items()
    ]
    return (
        "WITH "
        + ",\n".join([*cte_clauses, f"result AS (\n{body.strip()}\n)"])
        + "\nSELECT * FROM result"
    )


def _get_source_sql(name: str) -> str:
    if name not in RAW_TABLES:
        return statement_files()[name].read_text(encoding="utf-8")
    parse_exprs = (
        f"{_READER_SQL[parser].format(column)} AS {column}"
        for column, parser in RAW_TABLES[name].items()
    )
    return f"SELECT * REPLACE ({', '.join(parse_exprs)}) FROM {name}"
