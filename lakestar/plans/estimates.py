"""Approximate aggregations that merge bounded-size sketches instead of shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.classify import domain_group
from lakestar.functions.documents import Field
from lakestar.functions.text import distinct_tags
from lakestar.functions.times import month_start, year_month
from lakestar.operators.joins import lookup_join
from lakestar.plans import staging
from lakestar.sources.scratch import materialize

# 2**14 registers give a standard error of about 0.8 percent in at most 16 KB.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000
TAG_BUCKETS = 2**18


def _parse_dated_records(raw: DataFrame, *fields: Field) -> DataFrame:
    dated = staging.with_activity_date(raw).withColumnRenamed(
        "activity_date", "load_date"
    )
    return staging.parse_keyed_rows(dated, [staging.MODEL_ID], fields)


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of models and authors per load date and domain."""

    def build_sketch(column: str) -> Column:
        # The sketch ignores empty strings as well as nulls, so add a prefix to make empty strings count.
        return F.hll_sketch_agg(F.concat(F.lit("="), column), HLL_REGISTER_BITS)

    records = _parse_dated_records(raw, staging.AUTHOR, staging.TASK)
    return records.groupBy("load_date", domain_group().alias("domain_group")).agg(
        F.count("*").alias("record_count"),
        build_sketch("model_id").alias("models"),
        build_sketch("author").alias("authors"),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct model and author counts per domain for each day, each month and all time (``all``)."""
    periods = F.array(
        F.col("load_date").cast("string"), year_month("load_date"), F.lit("all")
    )
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy(
        "period", "domain_group"
    )
    return by_period.agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("models")).alias("approx_models"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
    )


def download_percentiles(
    daily: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate download percentiles per month and domain, with relative rank error up to ``1 / QUANTILE_ACCURACY``."""
    values = F.percentile_approx(
        "downloads_count",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    monthly_stats = daily.groupBy(
        month_start("activity_date").alias("month"), "domain_group"
    ).agg(
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(list(percentiles)), values).alias("by_percentile"),
    )
    exploded = monthly_stats.select(
        "*", F.explode("by_percentile").alias("percentile", "approx_downloads")
    )
    return exploded.select(
        year_month("month").alias("year_month"),
        "domain_group",
        "percentile",
        "row_count",
        "approx_downloads",
    )


def find_frequent_tags(
    raw: DataFrame, min_support: float = 0.01, buckets: int = TAG_BUCKETS
) -> DataFrame:
    """Find the tags that appear in at least a ``min_support`` fraction of each month's records.

    Tags are first counted in ``buckets`` hash buckets per month, and only those whose bucket meets the threshold are
    then counted exactly. A bucket's count is an upper bound for each of its tags, so there are no false negatives.
    """
    columns = {
        "month": month_start("load_date"),
        "tags": distinct_tags("tags_raw"),
        "row": F.monotonically_increasing_id(),
    }
    records = materialize(
        _parse_dated_records(raw, staging.TAGS).withColumns(columns).select(*columns)
    )
    monthly_totals = F.broadcast(
        records.groupBy("month").agg(F.count("*").alias("month_records"))
    )
    bucket_key = F.struct(
        "month", F.pmod(F.xxhash64("tag"), F.lit(buckets)).alias("bucket")
    )
    record_tags = records.select(
        "month", "row", F.explode("tags").alias("tag")
    ).withColumn("counter", bucket_key)

    def find_frequent_values(df: DataFrame, column: str) -> DataFrame:
        counts = df.groupBy("month", column).count().join(monthly_totals, "month")
        return counts.filter(F.col("count") / F.col("month_records") >= min_support)

    frequent_buckets = materialize(
        find_frequent_values(record_tags, "counter").select("counter")
    )
    return find_frequent_values(
        lookup_join(record_tags, frequent_buckets, "counter", "row", "left_semi"), "tag"
    ).select(
        year_month("month").alias("year_month"),
        "tag",
        "month_records",
        F.col("count").alias("approx_records"),
    )
