"""Discover the built-in queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartspark.plans import (
    artists,
    charts,
    extraction,
    extraction_steps,
    loading,
    names,
    predictions,
    quality,
    streams,
    view_steps,
    views,
)

_QUERY_MODULES = (
    views,
    extraction,
    loading,
    streams,
    charts,
    artists,
    names,
    quality,
    predictions,
    view_steps,
    extraction_steps,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
