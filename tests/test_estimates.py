"""Tests that compare sketches with exact counts, and ML models with holdout or synthetic ground truth."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar.functions.classify import domain_group
from lakestar.plans.estimates import TAG_BUCKETS, find_frequent_tags
from lakestar.plans.facts import build_daily_activity
from lakestar.plans.learning import engagement, forecast, segments, tasks
from lakestar.plans.staging import parse_models
from lakestar.queries import estimates
from lakestar.sources.inputs import Inputs
from tests.support import (
    multiset,
    create_df,
    jan,
    collect_as_dict,
    raw_table,
    make_raw_record,
    values,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


def collect_valid_records(spark, data_dir, *columns):
    valid_df = parse_models(Inputs(spark, data_dir)["raw_models"]).dropna(
        subset=["model_id", "ingested_at"]
    )
    return valid_df.select("ingested_at", *columns).collect()


def test_active_model_estimates_are_within_five_percent(spark, large_dir):
    groups = defaultdict(list)
    for row in collect_valid_records(
        spark, large_dir, "model_id", "author", domain_group().alias("domain")
    ):
        for period in (
            f"{row.ingested_at:%Y-%m-%d}",
            f"{row.ingested_at:%Y-%m}",
            "all",
        ):
            groups[period, row.domain].append(row)
    results = estimates.approx_active_models(spark, large_dir).collect()
    assert len(results) == len(groups)
    for period, domain, record_count, model_count, author_count in results:
        rows = groups[period, domain]
        assert record_count == len(rows)
        assert model_count == pytest.approx(
            len({row.model_id for row in rows}), rel=0.05
        )
        assert author_count == pytest.approx(
            len({row.author for row in rows} - {None}), rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    daily_df = build_daily_activity(Inputs(spark, large_dir)["raw_models"])
    groups = daily_df.groupBy(F.date_format("activity_date", "yyyy-MM"), "domain_group")
    downloads_by_group = {
        row[:2]: np.array(row[2])
        for row in groups.agg(F.collect_list("downloads_count")).collect()
    }
    results = estimates.approx_download_quantiles(spark, large_dir).collect()
    assert len(results) == 4 * len(downloads_by_group)
    for month, domain, percentile, count, value in results:
        downloads = downloads_by_group[month, domain]
        tolerance = 0.002 * count + 1
        assert count == len(downloads) and value in downloads
        assert (
            (downloads < value).sum() + 1 - tolerance
            <= count * percentile / 100
            <= (downloads <= value).sum() + tolerance
        )


@pytest.mark.parametrize(
    "buckets", [TAG_BUCKETS, 16], ids=["sketch", "sketch too small"]
)
def test_finds_all_frequent_tags_and_excludes_rare_tags(spark, sample_dir, buckets):
    records = collect_valid_records(spark, sample_dir, "tags_raw")
    monthly_counts = Counter(f"{row.ingested_at:%Y-%m}" for row in records)
    exact_counts = Counter(
        (f"{row.ingested_at:%Y-%m}", tag)
        for row in records
        for tag in set(row.tags_raw or [])
        if tag
    )
    results = find_frequent_tags(
        Inputs(spark, sample_dir)["raw_models"], buckets=buckets
    ).collect()
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_counts[key[0]]
    } <= {row[:2] for row in results}
    for month, tag, record_count, count in results:
        assert record_count == monthly_counts[month]
        assert (
            abs(count - exact_counts[month, tag])
            <= 0.005 * record_count
            <= exact_counts[month, tag]
        )


@pytest.mark.parametrize("rare_tags", [1, 300])
def test_frequent_tags_are_independent_of_tag_list_length(spark, rare_tags):
    def make_tags(index):
        return [
            *(f"{index}-{n}" for n in range(rare_tags)),
            *(f"first {n}" for n in (3, 7, 700) if index < n),
        ]

    raw_df = raw_table(
        spark,
        *(
            make_raw_record(f"m{index}", jan(1), tags=make_tags(index))
            for index in range(700)
        ),
    )
    assert values(find_frequent_tags(raw_df)) == multiset(
        ("2025-01", "first 7", 700, 7), ("2025-01", "first 700", 700, 700)
    )


def test_task_classifier_retains_all_labels_and_features(spark, tmp_path):
    def make_features(task):
        return [f"{task}-{n}" for n in range(100)]

    rows = [(f"usual{n}", tasks.TRAINING, "usual", ["shared"]) for n in range(2000)]
    rows += [
        (f"rare{task}", tasks.TRAINING, str(task), ["shared", *make_features(task)])
        for task in range(400)
    ]
    rows += [
        (
            f"new{task}",
            tasks.HOLDOUT,
            str(task),
            ["shared", "unseen", make_features(task)[-1]],
        )
        for task in range(400)
    ]
    rows += [("bare", tasks.HOLDOUT, "usual", [])]
    examples_df = create_df(
        spark,
        rows,
        "id string, row_role string, actual_task string, clues array<string>",
    )
    predictions = {
        row.id: row
        for row in tasks.infer_tasks(examples_df, tmp_path / "saved").collect()
    }
    assert len(predictions) == 401 and all(
        row.predicted_task == row.actual_task for row in predictions.values()
    )
    assert predictions["bare"].confidence == pytest.approx(2000 / 2400)


def test_task_classifier_beats_majority_class_baseline_on_holdout(spark, large_dir):
    labels = collect_as_dict(
        Inputs(spark, large_dir)["catalog_models"], "id", "pipeline_tag"
    )
    holdout_ids = {
        key for key in labels if hashlib.md5(key.encode()).hexdigest()[0] in "012"
    }
    train_counts = Counter(
        label
        for key, label in labels.items()
        if label is not None and key not in holdout_ids
    )
    predictions = estimates.predict_missing_task(spark, large_dir).collect()
    assert len(predictions) == len(labels) - train_counts.total()
    assert all(
        row.predicted_task in train_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    holdout_rows = [row for row in predictions if row.row_role == tasks.HOLDOUT]
    accuracy = np.mean([row.predicted_task == row.actual_task for row in holdout_rows])
    assert (
        accuracy
        >= np.mean(
            [
                row.actual_task == max(train_counts, key=train_counts.get)
                for row in holdout_rows
            ]
        )
        + 0.15
    )


def test_features_exclude_task_labels(spark, awkward_dir):
    examples_df = tasks.build_task_examples(
        Inputs(spark, awkward_dir)["catalog_models"]
    )
    features = {feature for (feature,) in values(examples_df, F.explode("clues"))}
    assert "tag=en" in features and "tag=fill-mask" not in features


def test_task_classifier_handles_single_label_and_empty_training_set(spark, tmp_path):
    rows = [("a", tasks.UNLABELLED, None, []), ("b", tasks.TRAINING, "only", ["x"])]
    examples_df = create_df(
        spark,
        rows,
        "id string, row_role string, actual_task string, clues array<string>",
    )
    single_label_df, no_label_df = (
        tasks.infer_tasks(df, tmp_path / "saved")
        for df in (examples_df, examples_df.limit(1))
    )
    assert values(single_label_df, "predicted_task", "confidence") == multiset(
        ("only", 1.0)
    )
    assert values(no_label_df, "predicted_task", "confidence") == multiset((None, None))


def test_forecast_beats_last_value_baseline(spark, large_dir):
    forecast_df = estimates.forecast_downloads(spark, large_dir).drop(
        "model_id", "activity_date"
    )
    actual, baseline, predicted = np.log1p(
        np.array(forecast_df.collect(), dtype=float)
    ).T
    assert (
        len(actual) >= 500 and np.isfinite(predicted).all() and (predicted >= 0).all()
    )
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(baseline - actual).mean()


def test_forecast_extrapolates_growth_without_test_data_leakage(spark):
    def run_backtest(holdout_downloads):
        rows = [
            ("grows", jan(day).date(), round(1000 * 1.02**day)) for day in range(1, 31)
        ]
        rows += [("short", jan(day).date(), 500) for day in range(1, 5)]
        rows += [
            (model, jan(40).date(), holdout_downloads) for model in ("grows", "short")
        ]
        daily_df = create_df(
            spark, rows, "model_id string, activity_date date, downloads_count bigint"
        )
        return collect_as_dict(
            forecast.backtest(daily_df, jan(35).date()),
            "model_id",
            "predicted_downloads",
        )

    assert (
        run_backtest(100)
        == run_backtest(10**9)
        == {"grows": pytest.approx(1000 * 1.02**40, rel=0.1)}
    )


def test_segments_have_low_variance_and_assign_authors_to_nearest_centroid(
    spark, sample_dir
):
    results = estimates.author_segments(spark, sample_dir).collect()
    log_totals = np.log1p(
        np.maximum(
            [[row[name] for name in segments.TOTAL_COLUMNS] for row in results], 0
        )
    )
    points = (log_totals - log_totals.mean(0)) / log_totals.std(0)
    assignments = np.array([row.segment for row in results])
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[assignments == segment].mean(0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == assignments
    ).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_injected_download_inflation_is_flagged_with_few_false_positives(spark):
    rng, rows = random.Random(4), []
    for index in range(1000):
        organic_downloads = math.exp(rng.uniform(7, 13))
        likes = round(organic_downloads**0.7 / 20 * math.exp(rng.gauss(0, 0.3)))
        downloads = round(organic_downloads * (300 if index < 15 else 1))
        rows.append(
            (
                str(index),
                "x",
                rng.choice(["NLP", "Audio"]),
                downloads,
                likes,
                rng.choice([9, 90, None]),
            )
        )
    base_schema = "model_id string, author string, domain_group string"
    models_df = create_df(
        spark,
        rows,
        f"{base_schema}, downloads_count bigint, likes_count bigint, model_age_days int",
    )
    scored_df = engagement.inflation_scores(models_df)
    flagged_ids = {
        int(model)
        for model, is_suspect in collect_as_dict(
            scored_df, "model_id", "is_suspect"
        ).items()
        if is_suspect
    }
    assert set(range(15)) <= flagged_ids and len(flagged_ids) <= 18

    factors = collect_as_dict(
        scored_df,
        F.col("model_id").cast("int"),
        F.col("downloads_count") / F.col("plausible_downloads"),
    )
    assert 150 <= np.median([factors[model] for model in range(15)]) <= 600
    assert {factors[model] for model in factors.keys() - flagged_ids} == {1}
