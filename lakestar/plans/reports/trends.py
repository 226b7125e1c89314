"""Trend reports for domains, libraries, tasks and popularity tiers. ``daily`` is the daily fact table.

Download counts are snapshots, not increments, so only each model's latest row in a period is counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.classify import COMMUNITY, OTHER_DOMAIN
from lakestar.functions.text import normalize_label
from lakestar.functions.times import month_start, week_start, year_month
from lakestar.operators.calendar import explode_date_range
from lakestar.operators.joins import lookup_join
from lakestar.operators.ordered import with_rank
from lakestar.operators.ranking import first_per_key, top_per_group
from lakestar.sources.scratch import checkpoint
from lakestar.sources.tables import TableProvider
from lakestar.sources.warehouse import FACT_TABLE

ABSENT = "Absent"


def last_in_period(
    daily: DataFrame, period_start_fn: Callable[[str], Column]
) -> DataFrame:
    """Return the latest row per model and period, adding the period's start date as ``period``."""
    df = daily.withColumn("period", period_start_fn("activity_date"))
    # Partition by model only, so downstream period-over-period windows can reuse this shuffle.
    next_period = F.lead("period").over(
        Window.partitionBy("model_id").orderBy("activity_date")
    )
    return (
        df.withColumn("_is_last", ~next_period.eqNullSafe(F.col("period")))
        .filter("_is_last")
        .drop("_is_last")
    )


def _value_at_month_offset(offset: int, column: str, *partition_cols: str) -> Column:
    """Return the partition's ``column`` for the month before (-1) or after (1) ``period``, or null if missing."""
    window = Window.partitionBy(*partition_cols).orderBy("period")
    is_adjacent = F.lead("period", offset).over(window) == F.add_months(
        "period", offset
    )
    return F.when(is_adjacent, F.lead(column, offset).over(window))


def _model_totals() -> list[Column]:
    return [
        F.count("*").alias("model_count"),
        F.sum("downloads_count").alias("total_downloads"),
    ]


def monthly_domain_trend(star: TableProvider) -> DataFrame:
    """Aggregate the star schema by month, domain and author type, with month-over-month download growth."""
    months = (
        star["dim_date"]
        .select("date_key", month_start("full_date"))
        .toDF("activity_date_key", "period")
    )
    with_period = lookup_join(
        star[FACT_TABLE], months, "activity_date_key", "model_id", "inner"
    )
    monthly = (
        first_per_key(with_period, ["model_id", "period"], [F.desc("ingested_at")])
        .groupBy("period", "task_key", "author_key")
        .agg(*_model_totals(), F.sum("likes_count").alias("total_likes"))
    )
    with_domain = lookup_join(
        monthly,
        star["dim_tasks"].select("task_key", "domain_group"),
        "task_key",
        "author_key",
    )
    enriched = with_domain.join(
        star["dim_authors"].select("author_key", "author_type"), "author_key", "left"
    )

    group_cols = ["domain_group", "author_type"]
    metric_cols = ["model_count", "total_downloads", "total_likes"]
    totals = (
        enriched.fillna({"domain_group": OTHER_DOMAIN, "author_type": COMMUNITY})
        .groupBy("period", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    prev_downloads = _value_at_month_offset(-1, "total_downloads", *group_cols)
    return totals.select(
        year_month("period").alias("year_month"),
        *group_cols,
        *metric_cols,
        prev_downloads.alias("previous_downloads"),
        F.try_divide(F.col("total_downloads") - prev_downloads, prev_downloads).alias(
            "growth"
        ),
    )


def monthly_library_share(daily: DataFrame) -> DataFrame:
    """Return each library's monthly download share and rank, along with its share in the previous month."""
    monthly = last_in_period(daily, month_start)
    totals = monthly.groupBy(
        "period", normalize_label("library_name").alias("library")
    ).agg(*_model_totals())
    return with_rank(
        totals, ["period"], "total_downloads", "download_rank", "download_share"
    ).select(
        year_month("period").alias("year_month"),
        "library",
        "model_count",
        "total_downloads",
        "download_share",
        "download_rank",
        _value_at_month_offset(-1, "download_share", "library").alias("previous_share"),
    )


def monthly_task_leaders(daily: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most downloaded models per month and task, with their share of the task's total downloads."""
    keys = ["period", "pipeline_tag"]
    models_with_task = last_in_period(daily, month_start).filter(
        F.col("pipeline_tag").isNotNull()
    )
    monthly = checkpoint(
        models_with_task.select(*keys, "model_id", "author", "downloads_count")
    )
    top_models = top_per_group(
        monthly, keys, [F.desc("downloads_count"), F.asc("model_id")], limit
    )
    return top_models.join(
        monthly.groupBy(*keys).agg(F.sum("downloads_count").alias("task_downloads")),
        keys,
    ).select(
        year_month("period").alias("year_month"),
        "pipeline_tag",
        "list_position",
        "model_id",
        "author",
        "downloads_count",
        F.try_divide("downloads_count", "task_downloads").alias("task_share"),
    )


def weekly_generative_share(daily: DataFrame, task_categories: DataFrame) -> DataFrame:
    """Compute weekly model and download shares for generative, non-generative and unknown tasks."""
    task_totals = (
        last_in_period(daily, week_start)
        .groupBy("period", "pipeline_tag")
        .agg(*_model_totals())
    )
    is_generative = F.col("is_generative")
    task_kind = (
        F.when(is_generative, "generative")
        .when(~is_generative, "non_generative")
        .otherwise("unknown")
    )
    totals_by_kind = (
        task_totals.join(task_categories, "pipeline_tag", "left")
        .groupBy(F.col("period").alias("week_start"), task_kind.alias("task_kind"))
        .agg(
            F.sum("model_count").alias("model_count"),
            F.sum("total_downloads").alias("total_downloads"),
        )
    )

    def compute_share(column: str) -> Column:
        return F.try_divide(
            column, F.sum(column).over(Window.partitionBy("week_start"))
        )

    return totals_by_kind.withColumns(
        {
            "model_share": compute_share("model_count"),
            "download_share": compute_share("total_downloads"),
        }
    )


def weekly_risers(daily: DataFrame, limit: int = 10) -> DataFrame:
    """Return the models with the highest week-over-week download growth rate per week and domain."""
    window = Window.partitionBy("model_id").orderBy("activity_date")
    has_prev_week = F.lag("period").over(window) == F.date_sub("period", 7)
    downloads = F.col("downloads_count")
    previous = F.col("previous_downloads")
    growing = (
        last_in_period(daily, week_start)
        .withColumn(
            "previous_downloads", F.when(has_prev_week, F.lag(downloads).over(window))
        )
        .filter(downloads > previous)
        .withColumn("growth", F.try_divide(downloads - previous, previous))
    )
    return top_per_group(
        growing,
        ["period", "domain_group"],
        [F.desc("growth"), F.asc("model_id")],
        limit,
    ).select(
        F.col("period").alias("week_start"),
        "domain_group",
        "list_position",
        "model_id",
        downloads,
        previous,
        "growth",
    )


def daily_task_adoption(daily: DataFrame, carry_days: int = 6) -> DataFrame:
    """Compute daily model counts and downloads per task, with a seven-day moving average of downloads.

    Each model's latest row is forward-filled for up to ``carry_days``, so a missed load does not appear as a
    drop. Rows with the same validity interval are aggregated before the interval is exploded into dates.
    """
    day = F.col("activity_date")
    next_day = F.lead(day).over(Window.partitionBy("model_id").orderBy(day))
    intervals = checkpoint(
        daily.withColumn(
            "until", F.least(F.date_add(day, carry_days), F.date_sub(next_day, 1))
        )
        .groupBy("pipeline_tag", day, "until")
        .agg(*_model_totals())
    )
    date_bounds = intervals.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    task_intervals = intervals.filter(F.col("pipeline_tag").isNotNull()).withColumn(
        "period", date_bounds
    )
    forward_filled = task_intervals.withColumn(
        "report_date", explode_date_range(day, F.least("until", "period.last"))
    )
    all_dates = explode_date_range(F.col("period.first"), F.col("period.last"))
    date_spine = (
        task_intervals.select("pipeline_tag", "period")
        .distinct()
        .withColumn("report_date", all_dates)
    )
    totals = (
        forward_filled.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("pipeline_tag", "report_date")
        .agg(
            F.sum("model_count").alias("model_count"),
            F.sum(F.when(day < F.col("report_date"), F.col("model_count"))).alias(
                "carried_models"
            ),
            F.sum("total_downloads").alias("total_downloads"),
        )
        .fillna(0)
    )
    rolling_window = (
        Window.partitionBy("pipeline_tag").orderBy("report_date").rowsBetween(-6, 0)
    )
    return totals.withColumn(
        "avg_downloads_7d", F.avg("total_downloads").over(rolling_window)
    )


def monthly_tier_moves(daily: DataFrame) -> DataFrame:
    """Count month-over-month model transitions between popularity tiers, including to and from ``Absent``."""
    tier = F.col("popularity_tier")
    month = F.col("month")
    monthly = last_in_period(daily, month_start).withColumns(
        {
            "tier_before": _value_at_month_offset(-1, "popularity_tier", "model_id"),
            "tier_after": _value_at_month_offset(1, "popularity_tier", "model_id"),
        }
    )

    def build_transition(
        report_month: Column, from_tier: Column, to_tier: Column
    ) -> Column:
        return F.struct(
            report_month.alias("month"),
            from_tier.alias("from_tier"),
            to_tier.alias("to_tier"),
        )

    incoming = build_transition(
        F.col("period"), F.coalesce("tier_before", F.lit(ABSENT)), tier
    )
    outgoing = build_transition(F.add_months("period", 1), tier, F.lit(ABSENT))
    transition_array = F.when(
        F.col("tier_after").isNull(), F.array(incoming, outgoing)
    ).otherwise(F.array(incoming))
    transitions = monthly.select(F.inline(transition_array))
    counts = checkpoint(
        transitions.groupBy(transitions.columns).agg(F.count("*").alias("model_count"))
    )
    from_tier_total = F.sum("model_count").over(Window.partitionBy(month, "from_tier"))
    return _drop_boundary_changes(counts).select(
        year_month(month).alias("year_month"),
        "from_tier",
        "to_tier",
        "model_count",
        (F.col("model_count") / from_tier_total).alias("from_share"),
    )


def monthly_task_growth(daily: DataFrame) -> DataFrame:
    """Break down each task's month-over-month download change by models that entered, left, switched task or stayed.

    Each model's row contributes to both its own month's total and the next month's previous downloads. This ensures
    the components always reconcile the two totals, and avoids a self-join to pair consecutive months.
    """
    downloads = F.col("downloads_count")
    month = F.col("month")
    task = F.col("pipeline_tag")
    before, after = F.col("before"), F.col("after")
    monthly = (
        last_in_period(daily, month_start)
        .withColumn("state", F.struct(task, downloads))
        .withColumns(
            {
                "before": _value_at_month_offset(-1, "state", "model_id"),
                "after": _value_at_month_offset(1, "state", "model_id"),
            }
        )
    )

    def build_record(
        report_month: Column, is_current: bool, other_state: Column
    ) -> Column:
        return F.struct(
            report_month.alias("month"),
            F.lit(is_current).alias("is_later"),
            other_state.alias("other"),
        )

    rows = F.array(
        build_record(F.col("period"), True, before),
        build_record(F.add_months("period", 1), False, after),
    )
    is_current = F.col("is_later")
    is_unmatched = F.col("other").isNull()
    is_same_task = task.eqNullSafe(F.col("other.pipeline_tag"))
    metrics = {
        "previous_downloads": F.when(~is_current, downloads),
        "entered_downloads": F.when(is_current & is_unmatched, downloads),
        "left_downloads": F.when(~is_current & is_unmatched, downloads),
        "moved_in_downloads": F.when(
            is_current & ~is_unmatched & ~is_same_task, downloads
        ),
        "moved_out_downloads": F.when(
            ~is_current & ~is_unmatched & ~is_same_task, downloads
        ),
        "staying_change": F.when(
            is_current & is_same_task, downloads - F.col("other.downloads_count")
        ),
        "total_downloads": F.when(is_current, downloads),
    }
    agg_exprs = (F.sum(expr.otherwise(0)).alias(name) for name, expr in metrics.items())
    totals = checkpoint(
        monthly.select(task, downloads, F.inline(rows))
        .groupBy(month, task)
        .agg(*agg_exprs)
    )
    return (
        _drop_boundary_changes(totals)
        .filter(task.isNotNull())
        .select(year_month(month).alias("year_month"), task, *metrics)
    )


def _drop_boundary_changes(changes: DataFrame) -> DataFrame:
    """Drop entries in the first ``month`` and exits after the last, which are artifacts of the data's date range."""
    month = F.col("month")
    return changes.filter(
        (month > changes.agg(F.min(month)).scalar())
        & (month < changes.agg(F.max(month)).scalar())
    )
