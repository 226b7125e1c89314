"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakestar.queries import (
    builds,
    estimates,
    history,
    ingestion,
    lineage,
    marts,
    quality,
    reports,
    staging,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingestion,
        staging,
        marts,
        history,
        quality,
        builds,
        upkeep,
        reports,
        lineage,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
