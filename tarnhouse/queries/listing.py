"""Discovery of query entry points."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tarnhouse.queries import crossings, loading, quality, streams, warehouse, works


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, warehouse, crossings, works, quality, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
