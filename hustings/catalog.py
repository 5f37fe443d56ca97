"""Registry of built-in queries by name. Each takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_SUBJECTS = ("geography", "contacts", "members", "handles", "posts", "capacity")


def _discover_functions(*module_names: str) -> dict[str, Query]:
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = _discover_functions(
    *(f"hustings.plans.{name}.queries" for name in (*_SUBJECTS, "upkeep"))
)
STREAMS = _discover_functions("hustings.streaming.queries")
STEPS = _discover_functions(
    *(f"hustings.plans.{subject}.steps" for subject in _SUBJECTS)
)
QUERIES = REPORTS | STREAMS | STEPS
