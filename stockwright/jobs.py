"""Job registry: the public functions in `plans` and `streaming` that take (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from stockwright import plans, streaming

Job = Callable[..., DataFrame]


def find_module_jobs(module: ModuleType) -> Iterator[tuple[str, Job]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        leading_params = list(inspect.signature(function).parameters)[:2]
        if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
            yield name, function


def _find_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield from find_module_jobs(importlib.import_module(module_info.name))


JOBS: dict[str, Job] = dict(_find_jobs())
