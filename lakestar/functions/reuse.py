"""Memoization of column expressions. Every step in building an expression is a call into the JVM."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize ``builder``, keyed by its arguments and the active SparkContext."""

    @cache
    def build_cached(_: SparkContext, *args: Hashable, **kwargs: Hashable) -> Column:
        return builder(*args, **kwargs)

    @wraps(builder)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Column:
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
