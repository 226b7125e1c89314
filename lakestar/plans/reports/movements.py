"""Reports on day-over-day changes for individual models.

``daily`` is the daily fact table. It has at most one row per model and day, so the size of a model's window
partition is bounded by the number of days, regardless of how often the model was loaded.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakestar.functions.text import normalize_label
from lakestar.operators.ranking import top_per_group
from lakestar.sources.scratch import checkpoint


def _model_date_window() -> WindowSpec:
    return Window.partitionBy("model_id").orderBy("activity_date")


def _build_day_index(df: DataFrame) -> DataFrame:
    """Return the distinct dates in ``df`` with a sequence number (``day_no``) and the next load date (``next_day``).

    The result has only one row per date, so it is small enough to broadcast.
    """
    window = Window.orderBy("activity_date")
    days = df.select("activity_date").distinct()
    return F.broadcast(
        days.withColumns(
            {
                "day_no": F.row_number().over(window),
                "next_day": F.lead("activity_date").over(window),
            }
        )
    )


def level_changes(daily: DataFrame) -> DataFrame:
    """Compute download and like deltas from each model's previous row, regardless of the gap between dates."""
    window = _model_date_window()
    changes = daily.select(
        "model_id",
        "activity_date",
        "downloads_count",
        F.datediff("activity_date", F.lag("activity_date").over(window)).alias(
            "gap_days"
        ),
        (F.col("downloads_count") - F.lag("downloads_count").over(window)).alias(
            "download_change"
        ),
        (F.col("likes_count") - F.lag("likes_count").over(window)).alias("like_change"),
    )
    return changes.withColumn(
        "change_per_day", F.col("download_change") / F.col("gap_days")
    )


def library_moves(daily: DataFrame) -> DataFrame:
    """Count model migrations between each pair of libraries. Names are normalized to ignore spelling variants."""
    library = F.col("to_library")
    cleaned = daily.withColumn(
        "to_library", normalize_label("library_name", default=None)
    ).filter(library.isNotNull())
    with_previous = cleaned.withColumn(
        "from_library", F.lag(library).over(_model_date_window())
    )
    migrations = with_previous.filter(F.col("from_library") != library).groupBy(
        "from_library", "to_library"
    )
    return migrations.agg(
        F.count("*").alias("move_count"),
        F.count_distinct("model_id").alias("model_count"),
        F.sum("downloads_count").alias("moved_downloads"),
        F.min("activity_date").alias("first_move"),
        F.max("activity_date").alias("last_move"),
    )


def streaks(daily: DataFrame) -> DataFrame:
    """Find each model's streaks of consecutive load days. Days with no load at all do not break a streak."""
    listings = checkpoint(daily.select("model_id", "activity_date", "downloads_count"))
    # Gaps and islands: the load day number minus the model's row number is constant within a streak.
    missed_days = F.col("day_no") - F.row_number().over(_model_date_window())
    streak_rows = listings.join(_build_day_index(listings), "activity_date").withColumn(
        "missed_days", missed_days
    )
    totals = streak_rows.groupBy("model_id", "missed_days").agg(
        F.min("activity_date").alias("start_date"),
        F.max("activity_date").alias("end_date"),
        F.count("*").cast("int").alias("load_days"),
        F.max("downloads_count").alias("peak_downloads"),
        F.bool_or(F.col("next_day").isNull()).alias("is_ongoing"),
    )
    return totals.drop("missed_days")


def leaderboard(daily: DataFrame, size: int = 20) -> DataFrame:
    """Return the top models by downloads per load day, with entries, exits and rank changes since the previous one."""
    top_models = top_per_group(
        daily, ["activity_date"], [F.desc("downloads_count"), F.asc("model_id")], size
    )
    rankings = checkpoint(
        top_models.select("activity_date", "model_id", "list_position")
    )
    prev_rankings = (
        rankings.join(_build_day_index(rankings), "activity_date")
        .filter(F.col("next_day").isNotNull())
        .selectExpr(
            "next_day as activity_date",
            "model_id",
            "list_position as previous_position",
        )
    )
    current_rank = F.col("list_position")
    prev_rank = F.col("previous_position")
    movement = (
        F.when(prev_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < prev_rank, "up")
        .when(current_rank > prev_rank, "down")
        .otherwise("same")
    )
    return rankings.join(
        prev_rankings, ["activity_date", "model_id"], "full"
    ).withColumn("movement", movement)


def spikes(
    daily: DataFrame,
    factor: float = 3,
    baseline_days: int = 14,
    min_baseline_rows: int = 3,
) -> DataFrame:
    """Find days when a model's downloads are at least ``factor`` times its median over the prior ``baseline_days``."""
    window = (
        Window.partitionBy("model_id")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-baseline_days, -1)
    )
    row_count = F.size("recent")
    baseline = F.col("baseline_downloads")
    lower_median, upper_median = (
        F.get("recent", (n / 2).cast("int")) for n in (row_count - 1, row_count)
    )
    with_baseline = daily.withColumn(
        "recent", F.sort_array(F.collect_list("downloads_count").over(window))
    ).select(
        "model_id",
        "activity_date",
        "downloads_count",
        row_count.alias("baseline_days"),
        (lower_median / 2 + upper_median / 2).alias("baseline_downloads"),
    )
    is_spike = (F.col("baseline_days") >= min_baseline_rows) & (
        F.col("downloads_count") >= factor * baseline
    )
    return with_baseline.filter(is_spike).withColumn(
        "spike_ratio", F.try_divide("downloads_count", baseline)
    )
