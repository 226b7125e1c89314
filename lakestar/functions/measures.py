"""Derived measures. Rounded ratios use decimal arithmetic so that halfway values are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a decimal wide enough for products of 64-bit counts."""
    return value.cast("decimal(38,0)")


def per_thousand(numerator: Column, denominator: Column) -> Column:
    """Round the ratio to six decimals (half away from zero) and multiply by 1,000; null if ``denominator`` is 0."""
    ratio = F.try_divide(to_wide_decimal(numerator), to_wide_decimal(denominator)).cast(
        "decimal(25,6)"
    )
    return (ratio * 1000).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to the nearest integer, half away from zero."""
    abs_mean = F.call_function(
        "div", F.abs(to_wide_decimal(total)) * 2 + count, to_wide_decimal(count) * 2
    )
    return F.signum(total) * abs_mean


def age_in_days(start_time: Column, as_of_date: Column) -> Column:
    """Return the calendar days from ``start_time`` to ``as_of_date``; negative if the start date is later."""
    return F.datediff(as_of_date, start_time.cast("date"))


def label_with_max_score(label: str, score: str) -> Column:
    """Aggregate to the ``label`` of the row with the highest ``score``, breaking ties by smallest label."""
    return F.min(F.struct(F.bitwise_not(score).alias("descending"), F.col(label)))[
        label
    ]
