"""Forecasting each model's downloads from its own history.

Log downloads are modelled as a constant drift plus occasional spikes lasting a few days. All estimates use
medians to be robust to those spikes.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.times import date_literal
from lakestar.sources.scratch import checkpoint

MIN_TRAINING_ROWS = 5
DRIFT_SPAN_ROWS = 4
# Drift is shrunk towards zero because short histories give noisy estimates. At this row count it is halved.
DRIFT_PRIOR_ROWS = 10
RECENT_ROWS = 21
# The latest value is treated as a transient spike if it deviates from the recent level by more than this (natural log).
SPIKE_THRESHOLD = 0.3
SPIKE_DAILY_DECAY_FACTOR = 0.75
MAX_LOG_DOWNLOADS = 44.0


def fit_trends(history_df: DataFrame) -> DataFrame:
    """Estimate the daily ``drift`` and the last day's ``level`` and ``spike`` for each model with enough rows."""
    activity_date = F.col("activity_date")
    log_downloads = F.log1p("downloads_count")
    recency_window = Window.partitionBy("model_id").orderBy(activity_date.desc())
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    log_change = log_downloads - F.lead(log_downloads, DRIFT_SPAN_ROWS).over(
        recency_window
    )
    slope = log_change / F.datediff(
        activity_date, F.lead(activity_date, DRIFT_SPAN_ROWS).over(recency_window)
    )
    slopes_df = history_df.withColumns(
        {
            "slope": slope,
            "recency": F.row_number().over(recency_window),
            "rows": F.count("*").over(full_window),
        }
    )
    shrinkage_factor = F.col("rows") / (F.col("rows") + DRIFT_PRIOR_ROWS)
    drift_df = slopes_df.filter(F.col("rows") >= MIN_TRAINING_ROWS).withColumns(
        {
            "drift": shrinkage_factor * F.percentile("slope", 0.5).over(full_window),
            "last_day": F.max(activity_date).over(full_window),
        }
    )

    drift_adjusted_level = log_downloads + F.col("drift") * F.datediff(
        "last_day", activity_date
    )
    trends_df = (
        drift_df.filter(F.col("recency") <= RECENT_ROWS)
        .groupBy("model_id", "drift", "last_day")
        .agg(
            F.max_by("downloads_count", activity_date).alias("last_downloads"),
            F.median(drift_adjusted_level).alias("usual"),
        )
    )
    last_log_downloads = F.log1p("last_downloads")
    spike = F.when(
        F.abs(last_log_downloads - F.col("usual")) > SPIKE_THRESHOLD,
        last_log_downloads - F.col("usual"),
    ).otherwise(0.0)
    return trends_df.withColumns(
        {"level": last_log_downloads - spike, "spike": spike}
    ).drop("usual")


def with_forecast(model_dates_df: DataFrame, trends_df: DataFrame) -> DataFrame:
    """Add ``predicted_downloads`` to each (``model_id``, ``activity_date``) row, dropping models without a trend."""
    horizon_days = F.datediff("activity_date", "last_day")
    log_prediction = (
        F.col("level")
        + F.col("drift") * horizon_days
        + F.col("spike") * F.pow(F.lit(SPIKE_DAILY_DECAY_FACTOR), horizon_days)
    )
    clamped_prediction = F.least(
        F.greatest(log_prediction, F.lit(0.0)), F.lit(MAX_LOG_DOWNLOADS)
    )
    return model_dates_df.join(trends_df, "model_id").withColumn(
        "predicted_downloads", F.expm1(clamped_prediction)
    )


def backtest(daily_df: DataFrame, test_start_date: date) -> DataFrame:
    """Train on rows before ``test_start_date`` and forecast the rest, alongside actuals and a last-value baseline."""
    history_df = checkpoint(
        daily_df.select("model_id", "activity_date", "downloads_count")
    )
    is_training = F.col("activity_date") < date_literal(test_start_date)
    return with_forecast(
        history_df.filter(~is_training), fit_trends(history_df.filter(is_training))
    ).select(
        "model_id",
        "activity_date",
        F.col("downloads_count").alias("actual_downloads"),
        F.col("last_downloads").alias("baseline_downloads"),
        "predicted_downloads",
    )
