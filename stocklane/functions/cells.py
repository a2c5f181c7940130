"""Column parsers for raw export data.

Each parser takes a column name and returns a typed Column. Malformed values become null and
never fail a job. The parsers are written as SQL strings because every plan contains dozens of them,
and parsing one expression is far cheaper than building the same tree through the Column API.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnParser = Callable[[str], Column]

# Null markers used by spreadsheets and export tools. Matched exactly, without trimming.
NULL_STRINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted boolean strings. Matched case-insensitively after trimming.
TRUE_STRINGS = ("1", "true", "y", "yes")
FALSE_STRINGS = ("0", "false", "n", "no")

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

# Spark's casts also accept "1d", "0x1p3", "inf" and non-ASCII digits. Restricted to these characters,
# they accept exactly the supported number formats, so the patterns need not encode the full grammar.
_DECIMAL_PATTERN = r"r'\A[0123456789.+\s-]++\z'"
_NUMBER_PATTERN = r"r'\A[0123456789.eE+\s-]++\z'"
_ISO_DATE_PATTERN = r"r'\A(?!0000)\d{4}-\d{2}-\d{2}\z'"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(name: str, missing: Sequence[str] = NULL_STRINGS) -> Column:
    """Read a key or label as a string, converting ``missing`` markers to null and leaving the rest unchanged."""
    return F.expr(
        f"IF({_is_one_of_sql(name, missing)}, NULL, {_cast_to_string_sql(name)})"
    )


def number(name: str) -> Column:
    """Parse a finite double from ASCII digits with optional sign, decimal point, exponent and whitespace padding."""
    raw = _cast_to_string_sql(name)
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e400 into NaN.
    finite_sql = f"nanvl(TRY_CAST({raw} AS DOUBLE) % double('inf'), NULL)"
    # Fast path: quantities are often a single digit, which needs neither the regex nor the floating-point parser.
    return F.expr(
        f"""CASE WHEN octet_length({raw}) = 1 AND {raw} >= '0' AND {raw} <= '9' THEN double(TRY_CAST({raw} AS INT))
                 WHEN {raw} RLIKE {_NUMBER_PATTERN} THEN {finite_sql} END"""
    )


def money(name: str) -> Column:
    """Parse a decimal with scale 4, rounding half away from zero. Magnitudes of 1e14 or more become null."""
    raw = _cast_to_string_sql(name)
    # Cast scientific notation via double: rescaling 1e-999999999 as a decimal would stall a task for hours.
    return F.expr(
        f"""CASE WHEN {raw} RLIKE {_DECIMAL_PATTERN} THEN TRY_CAST({raw} AS {MONEY_TYPE})
                 WHEN {raw} RLIKE {_NUMBER_PATTERN} THEN TRY_CAST(TRY_CAST({raw} AS DOUBLE) AS {MONEY_TYPE}) END"""
    )


def flag(name: str) -> Column:
    """Parse a nullable flag as 1 or 0. Unrecognized values become null."""
    raw = _cast_to_string_sql(name)
    return F.expr(
        f"""CASE WHEN {raw} = '0' THEN 0
                 WHEN {raw} RLIKE {_build_alternation_pattern(TRUE_STRINGS)} THEN 1
                 WHEN {raw} RLIKE {_build_alternation_pattern(FALSE_STRINGS)} THEN 0 END"""
    )


def integer(name: str) -> Column:
    """Parse a 32-bit integer, truncating any fraction (``2025.0`` becomes 2025). Overflow yields null."""
    return number(name).try_cast("int")


def tally(name: str) -> Column:
    """Parse a count as a 64-bit integer, truncating any fraction."""
    return number(name).try_cast("bigint")


def day(name: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. No other format is inferred."""
    raw = _cast_to_string_sql(name)
    return F.expr(
        f"CASE WHEN {raw} RLIKE {_ISO_DATE_PATTERN} THEN TRY_CAST({raw} AS DATE) END"
    )


def is_one_of(name: str, values: Sequence[str]) -> Column:
    """Check whether the column exactly matches any of ``values``."""
    return F.expr(_is_one_of_sql(name, values))


def _cast_to_string_sql(name: str) -> str:
    return f"CAST({quoted(name)} AS STRING)"


def _is_one_of_sql(name: str, values: Sequence[str]) -> str:
    # Escape braces too, or Spark would apply variable substitution to "${...}" in a value.
    literals = ("'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'" for value in values)
    return (
        f"{_cast_to_string_sql(name)} IN ({', '.join(literals)})" if values else "false"
    )


def _build_alternation_pattern(alternatives: Sequence[str]) -> str:
    return rf"r'\A\s*+(?i:{'|'.join(alternatives)})\s*+\z'"
