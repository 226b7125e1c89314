"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.sizing import is_broadcastable
from lakestar.sources.scratch import checkpoint

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    rows: DataFrame, table: DataFrame, join_key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if it is small enough. Otherwise each hot key in ``rows``, including null, is salted
    with the hash of the ``spread_by`` column, and the matching rows of ``table`` are replicated for every
    salt. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), join_key, how)
    return salted_join(
        rows, table, join_key, spread_by, how, find_hot_keys(rows, join_key)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_key: str,
    spread_by: str,
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Run the shuffle variant of ``lookup_join``. ``hot`` comes from ``find_hot_keys``, so loops can compute it once."""
    if hot is None:
        return rows.join(table, join_key, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(hot), F.col(join_key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
            "_hot_key"
        )

    salted = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_salts")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def split_hot_rows(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a hot key and the rest. The latter are safe to shuffle by ``key``."""
    hot_keys = find_hot_keys(rows, key)
    if hot_keys is None:
        return rows.limit(0), rows
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    return rows.join(F.broadcast(hot_keys), is_hot, "left_semi"), rows.join(
        F.broadcast(hot_keys), is_hot, "left_anti"
    )


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the most frequent keys and their salt counts, or ``None`` if no key needs salting.

    The result only affects partitioning, so sampled counts are sufficient. A key that exceeds the list's limit is
    still joined correctly, and accounts for less than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    if is_broadcastable(rows):
        return None
    sample_fraction = min(1.0, 1000 / ROWS_PER_SALT)
    key_counts = (
        rows.select(F.col(key).alias("_hot_key"))
        .sample(sample_fraction, seed=0)
        .groupBy("_hot_key")
        .count()
    )
    salt_counts = key_counts.select(
        "_hot_key",
        F.ceil(F.col("count") / (sample_fraction * ROWS_PER_SALT)).alias("_salts"),
    )
    hot_keys = checkpoint(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    return None if hot_keys.isEmpty() else hot_keys
