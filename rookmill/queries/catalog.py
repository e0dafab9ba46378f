"""Look up the predefined queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from rookmill.queries import (
    corpus,
    games,
    graph,
    index,
    linear_algebra,
    search,
    streams,
    web,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            games,
            linear_algebra,
            web,
            corpus,
            index,
            search,
            graph,
            streams,
        )
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
