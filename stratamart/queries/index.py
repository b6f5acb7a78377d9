"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratamart.queries import (
    bronze,
    gold,
    history,
    landing,
    models,
    reports,
    runs,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: member
        for package in (
            runs,
            landing,
            bronze,
            silver,
            history,
            gold,
            reports,
            streams,
            models,
        )
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
