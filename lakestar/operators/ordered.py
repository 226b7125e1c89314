"""Running totals, ranks, lead values and exact quantiles over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the table into slices
of similar size, apply the window within each slice, and correct the result using the group's other slices. Only groups
at a slice boundary can span slices, so the corrections are at most two rows per slice and safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.sources.scratch import checkpoint

_GROUP_SLICE_KEY = ["_group", "_slice"]


def _with_range_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``_group`` and ``_slice``. Range bounds are sampled, so checkpoint to keep them the same for all readers."""
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = df.repartitionByRange(*by, *order_by)
    return checkpoint(
        partitioned.withColumns({"_group": group_key, "_slice": F.spark_partition_id()})
    )


def _aggregate_split_groups(sliced: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute per-slice aggregates for the groups that span multiple slices."""
    slice_aggregates = sliced.groupBy(*_GROUP_SLICE_KEY).agg(*aggregates)
    counted = slice_aggregates.withColumn(
        "_pieces", F.count("*").over(Window.partitionBy("_group"))
    )
    return counted.filter(F.col("_pieces") > 1)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    amount_columns: Sequence[str],
) -> DataFrame:
    """Add a running total and a group total for each of ``amount_columns``, which must be non-null.

    ``<amount>_before`` sums the rows that sort strictly earlier, so ties get the same value, and
    ``<amount>_overall`` sums the whole group. Tied rows share a slice, so pre-aggregate large ties to avoid skew.
    """
    sliced = _with_range_slices(df, by, order_by)
    group_window = Window.partitionBy("_group")
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    corrections = _aggregate_split_groups(
        sliced, *(F.sum(name).alias(name) for name in amount_columns)
    ).select(
        *_GROUP_SLICE_KEY,
        F.struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in amount_columns)
        ).alias("_earlier"),
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in amount_columns)
        ).alias("_overall"),
    )

    slice_window = Window.partitionBy(*_GROUP_SLICE_KEY)
    preceding_rows = slice_window.orderBy("_rank").rangeBetween(
        Window.unboundedPreceding, -1
    )
    totals = {}
    for name in amount_columns:
        running_total = F.zeroifnull(F.sum(name).over(preceding_rows)) + F.zeroifnull(
            F.col("_earlier")[name]
        )
        totals[f"{name}_before"] = running_total
        totals[f"{name}_overall"] = F.coalesce(
            F.col("_overall")[name], F.sum(name).over(slice_window)
        )
    joined = sliced.join(F.broadcast(corrections), _GROUP_SLICE_KEY, "left")
    ranked = joined.withColumn("_rank", F.rank().over(slice_window.orderBy(*order_by)))
    return ranked.withColumns(totals).drop(
        *_GROUP_SLICE_KEY, "_rank", "_earlier", "_overall"
    )


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    amount_column: str,
    rank_column: str,
    share_column: str,
) -> DataFrame:
    """Add each row's rank in its group by descending amount, and its share of the group total. Ties rank equally."""
    totals = with_running_totals(
        df.withColumn("_row", F.lit(1)),
        by,
        [F.desc(amount_column)],
        ["_row", amount_column],
    )
    return totals.select(
        *df.columns,
        (F.col("_row_before") + 1).cast("int").alias(rank_column),
        F.try_divide(amount_column, f"{amount_column}_overall").alias(share_column),
    )


def with_next_value(
    df: DataFrame, by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the next greater value of ``column`` in each row's group. Values must be unique within a group."""
    sliced = _with_range_slices(df, by, [F.asc(column)])
    next_start = F.lead("_start").over(Window.partitionBy("_group").orderBy("_slice"))
    next_slice_starts = _aggregate_split_groups(
        sliced, F.min(column).alias("_start")
    ).select(*_GROUP_SLICE_KEY, next_start.alias("_next_start"))
    next_in_slice = F.lead(column).over(
        Window.partitionBy(*_GROUP_SLICE_KEY).orderBy(column)
    )
    joined = sliced.join(F.broadcast(next_slice_starts), _GROUP_SLICE_KEY, "left")
    return joined.withColumn(
        output_column, F.coalesce(next_in_slice, "_next_start")
    ).drop(*_GROUP_SLICE_KEY, "_next_start")


def compute_cumulative_distribution(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct non-null values of ``column`` as ``value``, with cumulative counts.

    ``rows`` counts the rows with that value, ``rows_before`` those with a smaller one, and ``rows_overall`` all of them.
    """
    grouped = df.filter(F.col(column).isNotNull()).groupBy(
        *by, F.col(column).alias("value")
    )
    return with_running_totals(
        grouped.agg(F.count("*").alias("rows")), by, [F.asc("value")], ["rows"]
    )


def quantile(fraction: float) -> Column:
    """Build an exact, linearly interpolated quantile aggregate over ``compute_cumulative_distribution`` output."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("rows_before") <= index, F.col("value"))).cast(
            "double"
        )

    position = (F.col("rows_overall") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
