"""Catalog of the named queries that run on a directory of lake tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hoodscope import jobs, models, plans, streaming


def get_table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``<name>_query(spark, folder, ...)`` function in the library, keyed by ``<name>``."""
    queries = {}
    for package in (plans, models, jobs, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name.removesuffix("_query"): query
                for name, query in functions
                if name.endswith("_query")
            }
    return dict(sorted(queries.items()))
