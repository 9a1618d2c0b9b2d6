"""Discovery of the predefined queries, indexed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    baskets,
    channels,
    graph,
    incremental,
    loading,
    mining,
    models,
    quality,
    store,
    web,
)

QUERY_MODULES = (
    loading,
    quality,
    store,
    web,
    channels,
    baskets,
    mining,
    graph,
    incremental,
    models,
)


@dataclass(frozen=True)
class Query:
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, each with its `<NAME>_SQL` constant if defined."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
