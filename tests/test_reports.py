"""Tests for each report on small inputs, against manually calculated expected values."""

from datetime import date, datetime

import pytest

from lakestar.plans import dimensions, facts, staging
from lakestar.plans.reports import market, movements, trends
from lakestar.plans.tagging import tag_models
from lakestar.sources.inputs import TASK_CATEGORIES_SCHEMA
from lakestar.sources.scratch import materialize
from lakestar.sources.warehouse import FACT_TABLE
from tests.support import assert_df_rows, create_df, jan, raw_table, make_raw_record

MASK = "fill-mask"
TEXT = "text-generation"
ROBOT = "robotics"


def day(day_of_year):
    return jan(day_of_year).date()


@pytest.fixture(scope="module")
def categories(spark):
    return create_df(
        spark,
        [(MASK, "Fill", None, False), (TEXT, "Write", None, True)],
        TASK_CATEGORIES_SCHEMA,
    )


@pytest.fixture(scope="module")
def tagged(spark):
    """Return five tagged models with one million downloads in total."""
    models = [
        ("a", "x", MASK, 400_000, 400, datetime(2024, 1, 5)),
        ("b", "x", MASK, 100_000, 300, datetime(2024, 3, 31)),
        ("c", "y", TEXT, 400_000, 0, datetime(2024, 7, 1)),
        ("d", "z", TEXT, 99_000, 0, datetime(2024, 9, 9)),
        ("e", None, ROBOT, 1000, 7, None),
    ]
    records = (
        make_raw_record(
            model_id,
            jan(1),
            downloads,
            author=author,
            pipeline_tag=task,
            likes=likes,
            createdAt=created_at,
        )
        for model_id, author, task, downloads, likes, created_at in models
    )
    return materialize(
        tag_models(staging.stage_models(raw_table(spark, *records), jan(2)), day(2))
    )


@pytest.fixture(scope="module")
def daily(spark):
    """Return daily activity for loads on 6-8 January (Monday to Wednesday), Monday 13 January and 1 February."""
    rows = [
        *(("a", 6, 100, "torch"), ("a", 7, 200, " Torch"), ("a", 8, 400, None)),
        *(("a", 13, 600, "jax"), ("a", 32, 20_000, "jax")),
        *(("b", 6, 300, "torch"), ("b", 8, 200, "torch")),
    ]
    task_by_model = {"a": MASK, "b": TEXT}
    records = (
        make_raw_record(
            model_id,
            jan(day_of_year),
            downloads,
            pipeline_tag=task_by_model[model_id],
            library_name=library,
            likes=day_of_year,
        )
        for model_id, day_of_year, downloads, library in rows
    )
    return materialize(facts.build_daily_activity(raw_table(spark, *records)))


def test_totals_cube(tagged):
    tier_totals_df = market.totals_cube(tagged).filter(
        "domain_group = 'All' AND author_type = 'All'"
    )
    assert_df_rows(
        tier_totals_df.select(
            "popularity_tier",
            "model_count",
            "author_count",
            "total_likes",
            "download_share",
        ),
        *(("All", 5, 3, 707, 1.0), ("Popular", 3, 2, 700, 0.9)),
        *(("Growing", 1, 1, 0, 0.099), ("Emerging", 1, 0, 7, 0.001)),
    )


def test_leading_author_share_denominator_includes_null_authors(tagged):
    leaders_df = market.leading_authors(tagged, limit=2).drop(
        "author_type", "author_tier"
    )
    assert_df_rows(
        leaders_df,
        ("x", 1, 2, 500_000, 0.5, "a", 0.8),
        ("y", 2, 1, 400_000, 0.4, "c", 1.0),
    )


def test_ranked_tasks(tagged, categories):
    ranked_df = market.ranked_tasks(
        dimensions.task_dimension(tagged, categories), tagged
    )
    assert_df_rows(
        ranked_df.drop(
            "task_display_name", "domain_group", "model_count", "total_downloads"
        ),
        (MASK, 1, 1, 500 / 999, 2.0, 2.8),
        (TEXT, 2, 2, 499 / 999, 0.0, 0.0),
        (ROBOT, 3, 1, 1.0, 7.0, 7.0),
    )


def test_concentration(tagged):
    herfindahl = (500**2 + 400**2 + 99**2) / 999**2
    gini = (2 * 500 - 2 * 99) / (3 * 999)
    assert_df_rows(
        market.concentration(tagged), ("NLP", 3, 999_000, 1.0, herfindahl, gini)
    )


def test_quarterly_cohorts(tagged):
    assert_df_rows(
        market.quarterly_cohorts(tagged),
        ("NLP", date(2024, 1, 1), "Q1-2024", 2, 2, 500_000, 250_000.0, 1.0),
        ("NLP", date(2024, 7, 1), "Q3-2024", 2, 4, 499_000, 249_500.0, 0.5),
    )


def test_pareto_head_ends_at_exactly_80_percent(tagged):
    assert_df_rows(
        market.pareto_curve(tagged).select(
            "model_id", "list_position", "cumulative_share", "in_head"
        ),
        *(
            ("a", 1, 0.4, True),
            ("c", 2, 0.8, True),
            ("b", 3, 0.9, False),
            ("d", 4, 0.999, False),
            ("e", 5, 1.0, False),
        ),
    )


def test_monthly_domain_trend_counts_each_model_once(spark, daily, tagged, categories):
    star_schema = {
        FACT_TABLE: daily.drop("domain_group"),
        "dim_date": dimensions.date_dimension(spark, day(40), day(1)),
        "dim_tasks": dimensions.task_dimension(tagged, categories),
        "dim_authors": dimensions.author_dimension(tagged),
    }
    assert_df_rows(
        trends.monthly_domain_trend(star_schema),
        ("2025-01", "NLP", "Community", 2, 800, 21, None, None),
        ("2025-02", "NLP", "Community", 1, 20_000, 32, 800, 24.0),
    )


def test_monthly_library_share(daily):
    assert_df_rows(
        trends.monthly_library_share(daily),
        ("2025-01", "jax", 1, 600, 0.75, 1, None),
        ("2025-01", "torch", 1, 200, 0.25, 2, None),
        ("2025-02", "jax", 1, 20_000, 1.0, 1, 0.75),
    )


def test_task_leader_share_is_relative_to_task_total(daily):
    leaders_df = trends.monthly_task_leaders(
        daily.replace(TEXT, MASK, "pipeline_tag"), limit=1
    )
    assert_df_rows(
        leaders_df,
        ("2025-01", MASK, 1, "a", None, 600, 0.75),
        ("2025-02", MASK, 1, "a", None, 20_000, 1.0),
    )


def test_weekly_generative_share(daily, categories):
    assert_df_rows(
        trends.weekly_generative_share(daily, categories),
        (day(6), "generative", 1, 200, 0.5, 1 / 3),
        (day(6), "non_generative", 1, 400, 0.5, 2 / 3),
        (day(13), "non_generative", 1, 600, 1.0, 1.0),
        (day(27), "non_generative", 1, 20_000, 1.0, 1.0),
    )


def test_weekly_risers_require_consecutive_weeks(daily):
    assert_df_rows(trends.weekly_risers(daily), (day(13), "NLP", 1, "a", 600, 400, 0.5))


def test_task_adoption_forward_fills_models_for_six_days(daily):
    adoption_df = (
        trends.daily_task_adoption(daily)
        .filter(f"pipeline_tag = '{TEXT}'")
        .drop("pipeline_tag")
    )
    assert_df_rows(
        adoption_df.filter("day(report_date) IN (7, 14, 15)"),
        *(
            (day(7), 1, 1, 300, 300.0),
            (day(14), 1, 1, 200, 200.0),
            (day(15), 0, 0, 0, 1200 / 7),
        ),
    )


def test_monthly_tier_transitions(daily):
    transitions_df = trends.monthly_tier_moves(daily)
    assert_df_rows(
        transitions_df,
        ("2025-02", "Emerging", "Growing", 1, 0.5),
        ("2025-02", "Emerging", "Absent", 1, 0.5),
    )


def test_task_growth_is_decomposed_by_model_change_type(spark):
    history_by_model = {
        "stays": [(1, MASK, 9000), (9, MASK, 500), (40, MASK, 300)],
        "leaves": [(1, MASK, 1000)],
        "enters": [(40, MASK, 2000)],
        "switches": [(1, MASK, 110), (40, TEXT, 120)],
        "gains a task": [(1, None, 700), (40, TEXT, 800)],
        "skips two months": [(1, ROBOT, 100), (100, ROBOT, 400)],
    }
    records = (
        make_raw_record(model_id, jan(day_of_year), downloads, pipeline_tag=task)
        for model_id in history_by_model
        for day_of_year, task, downloads in history_by_model[model_id]
    )
    assert_df_rows(
        trends.monthly_task_growth(
            facts.build_daily_activity(raw_table(spark, *records))
        ),
        ("2025-02", MASK, 1610, 2000, 1000, 0, 110, -200, 2300),
        ("2025-02", TEXT, 0, 0, 0, 920, 0, 0, 920),
        ("2025-02", ROBOT, 100, 0, 100, 0, 0, 0, 0),
        ("2025-03", MASK, 2300, 0, 2300, 0, 0, 0, 0),
        ("2025-03", TEXT, 920, 0, 920, 0, 0, 0, 0),
        ("2025-04", ROBOT, 0, 400, 0, 0, 0, 0, 400),
    )


def test_level_changes(daily):
    changes_df = movements.level_changes(daily).filter("model_id = 'b'")
    assert_df_rows(
        changes_df,
        ("b", day(6), 300, None, None, None, None),
        ("b", day(8), 200, 2, -100, 2, -50.0),
    )


def test_library_migrations_ignore_case_whitespace_and_nulls(daily):
    assert_df_rows(
        movements.library_moves(daily), ("torch", "jax", 1, 1, 600, day(13), day(13))
    )


def test_streak_breaks_only_when_model_is_absent_on_a_load_date(daily):
    assert_df_rows(
        movements.streaks(daily),
        ("a", day(6), day(32), 5, 20_000, True),
        ("b", day(6), day(6), 1, 300, False),
        ("b", day(8), day(8), 1, 200, False),
    )


def test_leaderboard(daily):
    rank_changes_df = movements.leaderboard(daily).selectExpr(
        "dayofyear(activity_date)", "model_id", "movement"
    )
    assert_df_rows(
        rank_changes_df,
        *(
            (6, "a", "entered"),
            (7, "a", "up"),
            (8, "a", "same"),
            (13, "a", "same"),
            (32, "a", "same"),
        ),
        *(
            (6, "b", "entered"),
            (7, "b", "left"),
            (8, "b", "entered"),
            (13, "b", "left"),
        ),
    )


def test_exactly_three_times_the_median_is_a_spike(daily):
    assert_df_rows(movements.spikes(daily), ("a", day(13), 600, 3, 200.0, 3.0))
