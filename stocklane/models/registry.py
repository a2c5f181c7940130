"""Model registry. Each training run adds a version to the model's folder, and scoring uses the latest."""

import uuid
from collections.abc import Callable

from stocklane.errors import MissingTableError
from stocklane.sources.storage import Location, RecordLog


def publish_model(folder: Location, save: Callable[[Location], None]) -> None:
    """Save a new model version and register it as current only after it is fully written."""
    version = uuid.uuid4().hex
    save(folder / version)
    RecordLog(folder / "versions").add({"folder": version})


def get_current_model_location(folder: Location) -> Location:
    """Return the location of the current model version."""
    record = RecordLog(folder / "versions").latest()
    if record is None:
        raise MissingTableError(f"no model has been saved in {folder}")
    return folder / record["folder"]
