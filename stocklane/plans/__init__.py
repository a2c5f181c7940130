"""Jobs and queries: functions that take a SparkSession and a directory of raw tables and return a DataFrame.

Jobs that write also take an output directory, defaulting to a scratch directory.
Most queries have an adjacent ``.sql`` file with the equivalent DuckDB query; see ``statements``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in this package that take ``spark`` as the first parameter and return a DataFrame."""
    plans = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            ):
                signature = inspect.signature(member)
                if (
                    list(signature.parameters)[:1] == ["spark"]
                    and signature.return_annotation is DataFrame
                ):
                    plans[name] = member
    return plans
