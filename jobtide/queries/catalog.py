"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.queries import (
    dashboard,
    ingest,
    learned,
    market,
    matching,
    models,
    quality,
    skills,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        models,
        dashboard,
        quality,
        market,
        skills,
        matching,
        learned,
        updates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
