"""Regression of likes on downloads, and detection of outlier models.

Each regression is computed as a per-domain aggregate. There are only seven domains, so the coefficients are broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.classify import domain_group
from lakestar.sources.scratch import checkpoint

MIN_DISTINCT_DOWNLOADS = 3
MIN_DOMAIN_MODELS = 30
OUTLIER_SCORE_THRESHOLD = 3.5
# The interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Keep the regression defined when age or downloads have zero variance, and the score finite for a perfect fit.
_RIDGE_PENALTY = 1e-6
_MIN_SPREAD = 0.05


def expected_likes(models: DataFrame) -> DataFrame:
    """Regress ``ln(1 + likes)`` on ``ln(downloads)`` per domain by least squares and compare each model to the fit."""
    valid_df = models.filter(
        (F.col("likes_count") >= 0) & (F.col("downloads_count") > 0)
    )
    domain = domain_group().alias("domain_group")
    training_df = checkpoint(
        valid_df.select("model_id", domain, "downloads_count", "likes_count")
    )
    x = F.log("downloads_count")
    y = F.log1p("likes_count")
    coefficients_df = training_df.groupBy("domain_group").agg(
        F.count("*").alias("training_models"),
        (F.count_distinct("downloads_count") >= MIN_DISTINCT_DOWNLOADS).alias(
            "has_line"
        ),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    prediction = F.when(
        F.col("has_line"), F.exp(F.col("intercept") + F.col("slope") * x)
    )
    return training_df.join(F.broadcast(coefficients_df), "domain_group").select(
        *training_df.columns,
        "training_models",
        prediction.alias("fitted_likes_plus_one"),
        F.try_divide(F.col("likes_count") + 1.0, prediction).alias("like_ratio"),
    )


def inflation_scores(
    tagged: DataFrame, suspect_score: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Score each model by how far its likes fall below the value predicted from its downloads and age.

    Downloads are easy to automate and likes are not. Log likes are regressed on log downloads and log age per
    domain; ``inflation_score`` is the robust z-score of a model's shortfall, scaled by the IQR so that outliers
    do not inflate the scale estimate. Missing log ages are imputed with the mean. Models with a negative like
    count get a null score.

    Use ``plausible_downloads`` for ranking: for a suspect model, it is the download count implied by its likes.
    """
    output_columns = [
        "model_id",
        "author",
        "domain_group",
        "downloads_count",
        "likes_count",
        "model_age_days",
    ]
    log_likes = F.col("likes")
    log_downloads = F.col("downloads")
    log_age = F.col("age")
    coefficients = F.col("fit")
    log_columns = {
        "likes": "likes_count",
        "downloads": "downloads_count",
        "age": "model_age_days",
    }
    features_df = checkpoint(
        tagged.select(*output_columns).withColumns(
            {name: F.log1p(source) for name, source in log_columns.items()}
        )
    )
    features_df = features_df.fillna(
        {"age": features_df.agg(F.avg(log_age)).first()[0] or 0.0}
    )

    log_prediction = (
        coefficients["intercept"]
        + coefficients["first"] * log_downloads
        + coefficients["second"] * log_age
    )
    fitted_df = _with_domain_or_global_aggregate(
        features_df, "fit", _fit_linear_regression(log_likes, log_downloads, log_age)
    ).withColumn("short", log_prediction - log_likes)

    with_quartiles_df = _with_domain_or_global_aggregate(
        fitted_df, "quartiles", F.percentile_approx("short", [0.25, 0.5, 0.75])
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    score = (F.col("short") - median) / F.greatest(
        (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
    )
    is_suspect = F.coalesce(score >= suspect_score, F.lit(False))
    excess_log_downloads = F.when(
        is_suspect & (coefficients["first"] > 0) & (F.col("short") > 0),
        F.col("short") / coefficients["first"],
    )
    adjusted_downloads = F.round(
        F.col("downloads_count") * F.exp(-excess_log_downloads)
    ).cast("bigint")
    return with_quartiles_df.select(
        *output_columns,
        F.greatest(F.expm1(log_prediction), F.lit(0.0)).alias("expected_likes"),
        score.alias("inflation_score"),
        is_suspect.alias("is_suspect"),
        F.coalesce(adjusted_downloads, "downloads_count").alias("plausible_downloads"),
    )


def _with_domain_or_global_aggregate(
    models: DataFrame, name: str, aggregate: Column
) -> DataFrame:
    """Add a per-domain aggregate column, falling back to the global aggregate for domains with too few models."""
    aggregates_df = checkpoint(
        models.rollup("domain_group").agg(
            F.count("*").alias("models"), aggregate.alias(name)
        )
    )
    global_value = (
        aggregates_df.filter(F.col("domain_group").isNull()).select(name).scalar()
    )
    resolved_value = F.when(
        F.col("models") >= MIN_DOMAIN_MODELS, F.col(name)
    ).otherwise(global_value)
    return models.join(
        F.broadcast(aggregates_df.select("domain_group", resolved_value.alias(name))),
        "domain_group",
    )


def _fit_linear_regression(y: Column, x1: Column, x2: Column) -> Column:
    """Return a least-squares aggregate for ``y``: ``intercept`` and slopes ``first`` (``x1``), ``second`` (``x2``)."""
    u, v = (F.when(y.isNotNull(), x) for x in (x1, x2))
    var_u = F.var_pop(u) + _RIDGE_PENALTY
    var_v = F.var_pop(v) + _RIDGE_PENALTY
    cov_uv = F.covar_pop(u, v)
    cov_uy = F.covar_pop(u, y)
    cov_vy = F.covar_pop(v, y)
    determinant = var_u * var_v - cov_uv * cov_uv
    slope_u = (cov_uy * var_v - cov_vy * cov_uv) / determinant
    slope_v = (cov_vy * var_u - cov_uy * cov_uv) / determinant
    intercept = F.avg(y) - slope_u * F.avg(u) - slope_v * F.avg(v)
    return F.struct(
        intercept.alias("intercept"), slope_u.alias("first"), slope_v.alias("second")
    )
