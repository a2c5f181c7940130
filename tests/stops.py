"""Test helpers for injecting job failures and detecting which files a retry rewrites."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from stocklane.sources.storage import Location


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stop_before_record(path_part: str) -> Iterator[None]:
    """Fail just before a JSON record is created under ``path_part``, after its data files have been written."""
    original_create_json = Location.create_json

    def create_json_or_fail(location: Location, record: dict) -> None:
        if f"/{path_part}/" in str(location):
            raise SimulatedClusterFailure(f"stopped before {location}")
        original_create_json(location, record)

    with patch.object(Location, "create_json", create_json_or_fail):
        yield


def list_data_files(directory: Path) -> set[Path]:
    """Return all part files under a directory. Spark generates new file names on every write."""
    return set(directory.rglob("part-*"))
