"""Data quality checks for the staging layer and star schema, plus reports for diagnosing failures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.measures import label_with_max_score
from lakestar.functions.text import normalize_label
from lakestar.operators.checks import (
    ERROR,
    PASS,
    WARN,
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Recency,
    Relationship,
    Unique,
)
from lakestar.operators.joins import union_all
from lakestar.operators.labels import decode_labels
from lakestar.sources.tables import TableProvider
from lakestar.sources.warehouse import FACT_TABLE

MAX_FACT_AGE_DAYS = 2

# Task tags that staging accepts without a warning, grouped by domain. The last three have no domain.
ACCEPTED_TASKS = (
    "text-generation",
    "text-classification",
    "token-classification",
    "question-answering",
    "summarization",
    "translation",
    "fill-mask",
    "zero-shot-classification",
    "sentence-similarity",
    "image-classification",
    "object-detection",
    "image-segmentation",
    "image-to-text",
    "text-to-image",
    "automatic-speech-recognition",
    "audio-classification",
    "reinforcement-learning",
    "robotics",
    "tabular-classification",
    "feature-extraction",
    "text-to-video",
    "multimodal",
    "audio-text-to-text",
)

ACCEPTED_TASK_CHECK = AcceptedValues(
    "stg_models", "pipeline_tag", values=ACCEPTED_TASKS, severity=WARN
)

STAGING_CHECKS = (
    NotNull("stg_models", "model_id"),
    Unique("stg_models", "model_id"),
    NotNull("stg_models", "downloads_count"),
    AcceptedRange("stg_models", "downloads_count", least=0),
    ACCEPTED_TASK_CHECK,
)


def _build_foreign_key_check(
    dimension: str, foreign_key: str, parent_table: str
) -> Relationship:
    return Relationship(
        FACT_TABLE,
        foreign_key,
        parent=parent_table,
        parent_column=f"{dimension}_key",
        spread_by="activity_id",
        name=f"has_{dimension}_dimension",
        reason=f"Missing {dimension} dimension key",
    )


DIMENSION_CHECKS = {
    "model": _build_foreign_key_check("model", "model_key", "dim_models"),
    "author": _build_foreign_key_check("author", "author_key", "dim_authors"),
    "task": _build_foreign_key_check("task", "task_key", "dim_tasks"),
    "date": _build_foreign_key_check("date", "activity_date_key", "dim_date"),
}


def get_star_schema_checks(run_date: date, all_dimensions: bool = False) -> list[Check]:
    """Return the key, referential integrity, range and recency checks for a build on ``run_date``.

    Referential integrity is checked only against the model dimension unless ``all_dimensions`` is set.
    """
    unique_keys = (
        (FACT_TABLE, "activity_id"),
        ("dim_models", "model_key"),
        ("dim_models", "model_id"),
        ("dim_authors", "author_key"),
        ("dim_date", "date_key"),
    )
    return [
        *(
            check_cls(table, column)
            for table, column in unique_keys
            for check_cls in (NotNull, Unique)
        ),
        NotNull(FACT_TABLE, "downloads_count"),
        AcceptedRange(FACT_TABLE, "downloads_count", least=0),
        AcceptedRange(
            FACT_TABLE,
            "downloads_count",
            least=0,
            name="no_negative_downloads",
            reason="Negative downloads detected",
        ),
        Relationship(
            FACT_TABLE,
            "model_key",
            parent="dim_models",
            parent_column="model_key",
            spread_by="activity_id",
        ),
        *(
            check
            for dimension, check in DIMENSION_CHECKS.items()
            if all_dimensions or dimension == "model"
        ),
        Recency(
            FACT_TABLE, "activity_date", on_day=run_date, max_age_days=MAX_FACT_AGE_DAYS
        ),
    ]


def summarize_referential_integrity(star: TableProvider) -> DataFrame:
    """Count checked rows, orphan rows and distinct missing keys for each of the fact table's four foreign keys.

    The fact table is scanned once, and map-side aggregation prevents skew from hot author or date keys.
    Null keys are ignored. Use ``orphans`` to list the failing rows.
    """
    checks = list(DIMENSION_CHECKS.values())
    fact = star[FACT_TABLE]
    foreign_keys = F.posexplode(
        F.array(*(F.col(check.column).cast("string") for check in checks))
    )
    key_dfs = [
        fact.select(foreign_keys.alias("number", "key"), F.lit(True)).dropna(),
        *(
            star[check.parent].select(
                F.lit(index), F.col(check.parent_column).cast("string"), F.lit(False)
            )
            for index, check in enumerate(checks)
        ),
        # Placeholder rows ensure every check has a result, even with no key values. They do not affect the counts.
        fact.sparkSession.range(len(checks), numPartitions=1).selectExpr(
            "int(id)", "string(NULL)", "false"
        ),
    ]
    key_counts = (
        union_all(df.toDF("number", "key", "is_use") for df in key_dfs)
        .groupBy("number", "key")
        .agg(
            F.count_if("is_use").alias("uses"), F.bool_and("is_use").alias("is_missing")
        )
    )
    totals = key_counts.groupBy("number").agg(
        F.sum("uses").alias("checked_rows"),
        F.expr("sum(IF(is_missing, uses, 0)) AS failures"),
        F.count_if("is_missing").alias("missing_keys"),
    )
    summary = decode_labels(
        totals, ["column_name"], [(check.column,) for check in checks]
    )
    return summary.withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(ERROR)
    )


def orphans(star: TableProvider) -> DataFrame:
    """Return one row per fact row and missing dimension key, e.g. after a model is removed from staging."""
    return union_all(
        check.violations(star).select(
            "activity_id",
            F.lit(dimension).alias("dimension_name"),
            "model_id",
            F.col(check.column).cast("string").alias("missing_key"),
            "failure_reason",
        )
        for dimension, check in DIMENSION_CHECKS.items()
    )


def unaccepted_tasks(staged: DataFrame) -> DataFrame:
    """Summarize task tags that fail the accepted-values check and flag those that normalization would fix."""
    task_totals = (
        staged.filter(ACCEPTED_TASK_CHECK.fails())
        .groupBy("pipeline_tag")
        .agg(
            F.count("*").alias("model_count"),
            F.sum("downloads_count").alias("total_downloads"),
            label_with_max_score("model_id", "downloads_count").alias("top_model_id"),
        )
    )
    return task_totals.withColumn(
        "fixable", normalize_label("pipeline_tag").isin(*ACCEPTED_TASKS)
    )
