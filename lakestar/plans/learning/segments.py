"""Clustering authors by model count, downloads and likes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.session import run_concurrently
from lakestar.sources.scratch import checkpoint

TOTAL_COLUMNS = ("total_models", "total_downloads", "total_likes")


def segment_authors(
    authors: DataFrame, segments: int = 4, starts: int = 3
) -> DataFrame:
    """Assign each row of the author dimension a ``segment`` using k-means on its standardised log totals.

    K-means can converge to a poor local optimum, so it runs with ``starts`` different seeds and the lowest-cost fit
    is kept. Segments are numbered from the smallest authors to the largest.
    """
    totals_df = checkpoint(authors.select("author_name", *TOTAL_COLUMNS))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in TOTAL_COLUMNS]
    feature_stats = totals_df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return totals_df.withColumn("segment", F.lit(0))

    features_df = totals_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fit_jobs = [
        partial(KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit, features_df)
        for seed in range(starts)
    ]
    best_model = min(
        run_concurrently(authors.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )

    centroid_sums = [float(centroid.sum()) for centroid in best_model.clusterCenters()]
    cluster_ranks = [
        sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__).index(cluster)
        for cluster in range(len(centroid_sums))
    ]
    return best_model.transform(features_df).select(
        *totals_df.columns, F.get(F.lit(cluster_ranks), "prediction").alias("segment")
    )
