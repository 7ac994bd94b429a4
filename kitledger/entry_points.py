"""Discovery of the jobs, streams, reports, models and steps that need only a data directory to run."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "streaming", "reports", "models", "steps")


def _is_entry_point(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function with the signature `(spark, data_dir, ...) -> DataFrame`, keyed by name."""
    entry_points = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"kitledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_entry_point(function)
                ):
                    entry_points[name] = function
    return entry_points
