"""Compute differences between two DataFrames. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Compare two DataFrames as multisets, using a single shuffle.

    Returns each combination of values in ``columns`` whose row counts differ, with the ``side`` that has more rows and
    the difference as ``surplus_rows``.
    """
    signed_rows = left.select(*columns, F.lit(1).alias("_vote")).unionByName(
        right.select(*columns, F.lit(-1).alias("_vote"))
    )
    count_diff = F.col("_balance")
    mismatches = (
        signed_rows.groupBy(*columns)
        .agg(F.sum("_vote").alias("_balance"))
        .filter(count_diff != 0)
    )
    side = F.when(count_diff > 0, sides[0]).otherwise(sides[1])
    return mismatches.select(
        side.alias("side"), *columns, F.abs(count_diff).alias("surplus_rows")
    )


def compare_by_key(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join two DataFrames on a unique key and return the keys whose values in ``columns`` differ.

    ``change_type`` is ``added``, ``removed`` or ``changed``. For changed rows, ``changed_columns`` is a comma-separated
    list of the columns that differ. The ``old`` and ``new`` structs contain the values from each side.
    """
    old, new = F.col("old"), F.col("new")
    joined = before.select(key, F.struct(*columns).alias("old")).join(
        after.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in columns)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        key,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old,
        new,
    )
