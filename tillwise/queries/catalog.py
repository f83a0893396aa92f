"""Query discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.queries import (
    clusters,
    density,
    exports,
    features,
    jobs,
    profiles,
    sales,
    scores,
    segments,
    streams,
)

QUERY_MODULES = (
    jobs,
    exports,
    sales,
    profiles,
    features,
    clusters,
    density,
    scores,
    segments,
    streams,
)


def discover_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
