"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spokehouse.queries import (
    analyses,
    deletions,
    dimensions,
    facts,
    ingest,
    predictions,
    quality,
    reports,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    stages,
    quality,
    dimensions,
    facts,
    deletions,
    reports,
    analyses,
    predictions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in _get_module_queries(module).items()
    }


def describe_queries() -> str:
    """Format each query's name and summary, grouped under one heading per module."""
    lines = []
    for module in QUERY_MODULES:
        lines += ["", _get_docstring_summary(module)]
        lines += [
            f"  {name:<30}{_get_docstring_summary(query)}"
            for name, query in _get_module_queries(module).items()
        ]
    return "\n".join(lines)


def _get_module_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
