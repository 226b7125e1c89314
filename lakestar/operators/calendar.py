"""Generate date spines and date ranges."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.times import date_literal

MAX_SPINE_DAYS = 10_000


def is_in_date_spine(day: Column, start_date: date, end_date: date) -> Column:
    """Return whether ``day`` falls within the ``date_spine`` from ``start_date`` to ``end_date``."""
    return F.datediff(day, date_literal(start_date)).between(
        0, _spine_length(start_date, end_date) - 1
    )


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per ``day`` from ``start_date`` to ``end_date`` inclusive, capped at ``MAX_SPINE_DAYS`` rows."""
    offsets = spark.range(_spine_length(start_date, end_date), numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("day")
    )


def explode_date_range(start_date: Column, end_date: Column, step: int = 1) -> Column:
    """Explode an inclusive date range into one row every ``step`` days, or no rows if ``end_date < start_date``."""
    return F.explode(
        F.when(
            start_date <= end_date,
            F.sequence(start_date, end_date, F.make_dt_interval(F.lit(step))),
        )
    )


def _spine_length(start_date: date, end_date: date) -> int:
    return max(0, min((end_date - start_date).days + 1, MAX_SPINE_DAYS))
