"""Month arithmetic.

Months are represented as ``yyyyMM`` strings. A *month index* counts months since year 0, so consecutive
months differ by 1 even across year boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.functions.measures import as_column

_VALID_MONTH_PATTERN = r"\A\d{4}(?:0[1-9]|1[0-2])\z"


def is_valid_month(month: Column | str) -> Column:
    """Check whether the string is six ASCII digits ending in 01 to 12."""
    return as_column(month).rlike(_VALID_MONTH_PATTERN)


def month_index(month: Column | str) -> Column:
    """Convert a ``yyyyMM`` string to a month index, or null if it is invalid."""
    year = F.substring(month, 1, 4).try_cast("int")
    month_of_year = F.substring(month, 5, 2).try_cast("int")
    return F.when(is_valid_month(month), year * 12 + month_of_year - 1)


def month_index_from_date(date_col: Column | str) -> Column:
    """Convert a date to its month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(index: Column | str) -> Column:
    """Format a month index as a ``yyyyMM`` string."""
    index = as_column(index)
    return F.lpad((F.floor(index / 12) * 100 + index % 12 + 1).cast("string"), 6, "0")


def last_day_of_month(index: Column | str) -> Column:
    """Return the month-end date for a month index."""
    index = as_column(index)
    return F.last_day(
        F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))
    )


@dataclass(frozen=True)
class Period:
    """An inclusive range of month indexes from ``first`` to ``last``."""

    first: int
    last: int

    @classmethod
    def between(cls, first_month: int, last_month: int) -> Period:
        """Create a period from two ``yyyyMM`` integers."""
        months = (first_month, last_month)
        if first_month > last_month or not all(
            1 <= month % 100 <= 12 for month in months
        ):
            raise InvalidOptionError(
                f"{first_month} to {last_month} is not a range of yyyyMM months"
            )
        return cls(*(month // 100 * 12 + month % 100 - 1 for month in months))

    @classmethod
    def year(cls, year: int) -> Period:
        """Create a period covering January to December of a year."""
        return cls(year * 12, year * 12 + 11)

    @classmethod
    def year_end(cls, year: int) -> Period:
        """Create a period covering only December of a year."""
        return cls(year * 12 + 11, year * 12 + 11)

    def has_index(self, index: Column | str) -> Column:
        """Check whether a month index falls within the period."""
        return as_column(index).between(self.first, self.last)

    def has_month(self, month: Column | str) -> Column:
        """Check whether a ``yyyyMM`` string is a valid month within the period."""
        first, last = (
            f"{index // 12:04d}{index % 12 + 1:02d}"
            for index in (self.first, self.last)
        )
        return as_column(month).between(first, last) & is_valid_month(month)

    def has_year(self, year: Column | str) -> Column:
        """Check whether all twelve months of a year fall within the period."""
        return as_column(year).between((self.first + 11) // 12, (self.last - 11) // 12)
