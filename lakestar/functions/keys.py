"""Surrogate and date keys for the star schema.

Each key is a pure function of its natural key. Fact rows can therefore derive their foreign keys without a
dimension join, avoiding a shuffle on a skewed column such as the author.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: Column | str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined with ``-``; null if any is null.

    ``concat_ws`` is avoided because it skips nulls and would give incomplete rows a key.
    """
    concat_args = []
    for column in columns:
        concat_args += [
            F.lit("-"),
            (F.col(column) if isinstance(column, str) else column).cast("string"),
        ]
    return F.md5(F.concat(*concat_args[1:]))


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in ``YYYYMMDD`` format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
