"""Discover the library's entry points: public functions that take a Spark session and an input data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fillgauge import jobs, models, plans


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    entry_points = {}
    for package in (jobs, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and parameters[:2] == ["spark", "data_dir"]:
                    entry_points[name] = function
    return entry_points
