"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsight.plans import (
    acquisition,
    catalog,
    crawl,
    learned,
    market,
    replies,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        warehouse,
        crawl,
        replies,
        catalog,
        acquisition,
        market,
        streams,
        learned,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
