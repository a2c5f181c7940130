"""User-facing exceptions for invalid job input."""

from collections.abc import Mapping, Sequence


class InputError(Exception):
    """Raised when invalid input or arguments prevent a job from starting."""


class MissingTableError(InputError, FileNotFoundError):
    """Raised when a table or file does not exist."""


class MissingColumnsError(InputError, ValueError):
    """Raised when required columns are missing. ``missing`` maps each table to all of its missing columns."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = {table: list(columns) for table, columns in missing.items()}
        super().__init__(
            "; ".join(
                f"{table} lacks columns: {', '.join(columns)}"
                for table, columns in missing.items()
            )
        )


class InvalidOptionError(InputError, ValueError):
    """Raised when an option has a value that the job does not support."""


class UnsafeOutputError(InputError, ValueError):
    """Raised when a write would overwrite something other than a previous output."""
