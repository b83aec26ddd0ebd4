"""Predefined jobs and reports over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables write
to a new namespace under the cluster's shared directory and read their results back from it.

Where a result can be expressed in SQL, the ``..._SQL`` constant after the function is an
independent DuckDB reference query over the same inputs. Tests check that the results match.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return queries keyed by name: the public functions of every submodule except ``common``."""
    queries = {}
    for _, module_name, _ in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_def = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_def and module_name != "common":
                queries[name] = function
    return dict(sorted(queries.items()))
