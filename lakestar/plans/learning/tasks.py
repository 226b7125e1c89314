"""Inferring a model's task from its library, architecture and tags, with naive Bayes.

The classifier is a sparse table with one row per observed feature (``clue``) and task pair, so it scales to any number
of both. A feature's frequency within a task is smoothed with its frequency across all models. The feature then has the
same likelihood under every task it was never observed with, so only the stored rows affect a prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.measures import label_with_max_score
from lakestar.functions.text import normalize_label, distinct_tags
from lakestar.operators.joins import lookup_join
from lakestar.sources.scratch import materialize, materialize_with_metrics

TRAINING = "training"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"
# The weight of a feature's global frequency in its smoothed probability.
SMOOTHING = 0.1
# Every model has this feature. It maps to the most frequent task with zero weight, so there is always a candidate.
_BIAS_FEATURE = ""


def row_role() -> Column:
    """Assign each row to a split, holding out 3/16 of the labelled models by id hash so the split is deterministic."""
    is_holdout = F.substring(F.md5("id"), 1, 1).isin("0", "1", "2")
    return (
        F.when(F.col("pipeline_tag").isNull(), UNLABELLED)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAINING)
    )


def build_task_examples(catalog_df: DataFrame) -> DataFrame:
    """Return the ``id``, ``row_role``, ``actual_task`` and features (``clues``) of each catalogue model.

    Tags that match any task name are excluded to prevent label leakage.
    """
    tags_df = catalog_df.select("id", F.explode(distinct_tags("tags")).alias("tag"))
    task_names_df = materialize(
        catalog_df.select(F.col("pipeline_tag").alias("tag")).distinct()
    )
    label_tags_df = (
        lookup_join(tags_df, task_names_df, "tag", "id", "left_semi")
        .groupBy("id")
        .agg(F.array_agg("tag").alias("telling"))
    )

    def build_features(prefix: str, values: Column) -> Column:
        return F.transform(
            F.coalesce(values, F.array()),
            lambda value: F.concat(F.lit(f"{prefix}="), value),
        )

    features = F.concat(
        build_features("library", F.array(normalize_label("library_name"))),
        build_features("type", F.array("config.model_type")),
        build_features("architecture", F.col("config.architectures")),
        build_features(
            "tag",
            F.array_except(distinct_tags("tags"), F.coalesce("telling", F.array())),
        ),
    )
    return catalog_df.join(label_tags_df, "id", "left").select(
        "id",
        row_role().alias("row_role"),
        F.col("pipeline_tag").alias("actual_task"),
        F.array_compact(features).alias("clues"),
    )


def train_task_classifier(training_df: DataFrame, path: str) -> None:
    """Fit the classifier on at least one labelled example and save it to ``path``, which must not already exist.

    A row's ``weight`` is the log-likelihood ratio of its feature (``clue``) under its ``task`` versus a task the
    feature was never observed with.
    """
    labelled_df = training_df.select(
        F.col("actual_task").alias("task"), F.array_distinct("clues").alias("clues")
    )
    task_counts_df, total_models = materialize_with_metrics(
        labelled_df.groupBy("task").agg(F.count("*").alias("models")), F.sum("models")
    )
    pair_counts_df = materialize(
        labelled_df.select("task", F.explode("clues").alias("clue"))
        .groupBy("task", "clue")
        .count()
    )
    feature_counts_df = pair_counts_df.groupBy("clue").agg(
        F.sum("count").alias("with_clue")
    )

    lift = (F.col("count") / F.col("models")) / (F.col("with_clue") / total_models)
    counts_df = lookup_join(
        lookup_join(pair_counts_df, task_counts_df, "task", "clue"),
        feature_counts_df,
        "clue",
        "task",
    )
    weights_df = counts_df.select(
        "clue",
        "task",
        F.col("models") / total_models,
        F.log1p(lift * (1 - SMOOTHING) / SMOOTHING),
    )
    fallback_df = task_counts_df.agg(
        F.lit(_BIAS_FEATURE),
        label_with_max_score("task", "models"),
        F.max("models") / total_models,
        F.lit(0.0),
    )
    weights_df.union(fallback_df).toDF("clue", "task", "prior", "weight").write.parquet(
        str(path)
    )


def predict_tasks(examples_df: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_task`` and its ``confidence`` from the classifier saved at ``path``."""
    features_df = examples_df.select(
        "id",
        F.explode(F.array_union("clues", F.array(F.lit(_BIAS_FEATURE)))).alias("clue"),
    )
    weights_df = lookup_join(
        features_df,
        examples_df.sparkSession.read.parquet(str(path)),
        "clue",
        "id",
        "inner",
    ).repartition("id")
    scores_df = weights_df.groupBy("id", "task", "prior").agg(
        (F.log("prior") + F.sum("weight")).alias("score")
    )
    with_max_score_df = scores_df.withColumn(
        "best", F.max("score").over(Window.partitionBy("id"))
    )
    unmatched_task_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(
        -F.max("best")
    )
    predictions_df = with_max_score_df.groupBy("id").agg(
        F.min_by("task", F.struct(-F.col("score"), "task")).alias("predicted_task"),
        (
            1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_task_mass)
        ).alias("confidence"),
    )
    return examples_df.join(predictions_df, "id")


def infer_tasks(examples_df: DataFrame, path: str) -> DataFrame:
    """Train on the training examples and predict all others. Without training examples, predictions are null."""
    is_training = F.col("row_role") == TRAINING
    training_df = examples_df.filter(is_training)
    inference_df = examples_df.filter(~is_training)
    if training_df.isEmpty():
        null_predictions = {
            "predicted_task": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return inference_df.withColumns(null_predictions).drop("clues")
    train_task_classifier(training_df, path)
    return predict_tasks(inference_df, path).drop("clues")
