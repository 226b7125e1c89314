"""End-to-end build tests covering idempotency, failure recovery and publishing."""

import shutil
from dataclasses import replace
from functools import partial

import pytest

from lakestar.operators.checks import ERROR, PASS
from lakestar.plans import build
from lakestar.plans.quality import summarize_referential_integrity, orphans
from lakestar.sources.inputs import FEEDS, TASK_CATEGORIES_SCHEMA
from lakestar.sources.warehouse import (
    FACT_TABLE,
    LiveWarehouse,
    Warehouse,
    open_warehouse,
)
from tests.support import (
    multiset,
    create_df,
    jan,
    raw_table,
    make_raw_record,
    stopping_before,
    values,
)

pytestmark = pytest.mark.slow

DAY_ONE_RECORDS = [
    make_raw_record(
        "a", jan(1), 500, author="x", pipeline_tag="fill-mask", lastModified=jan(1)
    ),
    make_raw_record("b", jan(1), 500, author="y", lastModified=jan(1)),
]
DAY_TWO_RECORDS = [
    *DAY_ONE_RECORDS,
    make_raw_record("a", jan(2), 900, author="x", lastModified=jan(2)),
    make_raw_record("c", jan(2)),
]


@pytest.fixture(scope="module")
def rules(spark):
    return build.BuildConfig(
        create_df(spark, [("fill-mask", "Fill", None, False)], TASK_CATEGORIES_SCHEMA)
    )


def run(warehouse, rules, records, run_time, **options):
    raw_dfs = dict.fromkeys(FEEDS, raw_table(warehouse.spark, *records))
    build.build_tables(warehouse, raw_dfs, rules, run_time, **options)
    return warehouse


def collect_tables(warehouse, table_names=build.BUILT_TABLES):
    return {name: values(warehouse[name]) for name in table_names}


def copy_warehouse(warehouse, folder):
    return Warehouse(warehouse.spark, shutil.copytree(warehouse.root, folder / "copy"))


@pytest.fixture(scope="module")
def after_day_one(spark, rules, tmp_path_factory):
    return run(
        Warehouse(spark, tmp_path_factory.mktemp("one")), rules, DAY_ONE_RECORDS, jan(2)
    )


@pytest.fixture(scope="module")
def after_day_two(after_day_one, rules, tmp_path_factory):
    return run(
        copy_warehouse(after_day_one, tmp_path_factory.mktemp("two")),
        rules,
        DAY_TWO_RECORDS,
        jan(3),
    )


def test_build_is_idempotent(after_day_two, rules, tmp_path):
    assert collect_tables(
        run(copy_warehouse(after_day_two, tmp_path), rules, DAY_TWO_RECORDS, jan(3))
    ) == collect_tables(after_day_two)


@pytest.mark.parametrize(
    "table",
    ["stg_models", "int_models_tagged", "scd_dim_models", "dim_models", FACT_TABLE],
)
def test_restart_after_failure_produces_same_tables(
    after_day_one, after_day_two, rules, tmp_path, table
):
    warehouse = copy_warehouse(after_day_one, tmp_path)
    with stopping_before(table):
        run(warehouse, rules, DAY_TWO_RECORDS, jan(3))
    assert collect_tables(warehouse, [table, FACT_TABLE]) == collect_tables(
        after_day_one, [table, FACT_TABLE]
    )
    assert collect_tables(
        run(warehouse, rules, DAY_TWO_RECORDS, jan(3))
    ) == collect_tables(after_day_two)


def test_full_refresh_rebuilds_fact_table_and_preserves_scd_history(
    after_day_two, rules, tmp_path
):
    warehouse = run(
        copy_warehouse(after_day_two, tmp_path),
        rules,
        DAY_TWO_RECORDS,
        jan(3),
        full_refresh=True,
    )
    assert after_day_two[FACT_TABLE].count() == 4
    assert values(warehouse[FACT_TABLE], "model_id", "downloads_count") == multiset(
        ("a", 900), ("b", 500), ("c", 100)
    )
    assert values(warehouse["scd_dim_models"]) == values(
        after_day_two["scd_dim_models"]
    )
    assert values(orphans(after_day_two), "failure_reason") == multiset(
        ("Missing task dimension key",)
    )
    assert orphans(warehouse).isEmpty()


def test_retaining_inactive_dimension_members_prevents_orphaned_facts(
    after_day_one, rules, tmp_path
):
    records = [*DAY_TWO_RECORDS, make_raw_record("b", jan(2), 50)]
    warehouse = run(
        copy_warehouse(after_day_one, tmp_path),
        replace(rules, keeps_departed=True),
        records,
        jan(3),
    )
    assert orphans(warehouse).isEmpty()
    assert values(warehouse["dim_authors"], "author_name", "is_active") == multiset(
        ("x", True), ("y", False)
    )


def test_selected_steps_rebuild_only_their_tables(after_day_one, rules, tmp_path):
    warehouse = run(
        copy_warehouse(after_day_one, tmp_path),
        rules,
        DAY_TWO_RECORDS,
        jan(3),
        steps=["dimensions"],
    )
    rebuilt_tables = {
        name for name in build.BUILT_TABLES if warehouse.table(name).version() > 1
    }
    assert rebuilt_tables == {"dim_authors", "dim_tasks", "dim_models", "dim_date"}
    with pytest.raises(ValueError, match="no build step named dims"):
        run(warehouse, rules, DAY_TWO_RECORDS, jan(3), steps=["dims"])


def test_check_results_are_stored_once_per_run(after_day_one, tmp_path):
    warehouse = copy_warehouse(after_day_one, tmp_path)
    assert [build.check_warehouse(warehouse, jan(day)).status for day in (2, 2, 9)] == [
        PASS,
        PASS,
        ERROR,
    ]
    assert values(warehouse["check_results"], "run_id") == {
        (20250102000000,): 21,
        (20250109000000,): 21,
    }


def test_daily_run_retries_do_not_lose_or_duplicate_rows(spark, warehouse, zone, rules):
    catalog_df = create_df(
        spark,
        [("a", "a", 500), ("b", "b", 700)],
        "id string, model_id string, downloads bigint",
    )
    schedule = build.DailySchedule(fetch=jan(1, 6), load=jan(1, 7), build=jan(1, 8))
    run_day = partial(
        build.run_day,
        warehouse,
        zone,
        dict.fromkeys(FEEDS, catalog_df),
        rules,
        schedule,
    )
    for table in ("raw_datasets", "check_results"):
        with stopping_before(table):
            run_day()
    assert [outcome.status for outcome in run_day()] == [PASS, PASS]
    row_counts_df = build.count_table_rows(
        warehouse,
        ["raw_models", "raw_datasets", "stg_datasets", "scd_dim_models", FACT_TABLE],
    )
    assert values(row_counts_df, "row_count") == {(2,): 5}


def test_publish_is_atomic_and_requires_passing_checks(
    spark, warehouse, rules, tmp_path
):
    def publish(records, run_time):
        live_warehouse = LiveWarehouse(spark, tmp_path / "live")
        return build.build_and_publish(
            warehouse, live_warehouse, raw_table(spark, *records), rules, run_time
        ).status

    def collect_published_tables():
        return collect_tables(
            open_warehouse(spark, tmp_path / "live"), build.STAR_SCHEMA
        )

    assert publish(DAY_ONE_RECORDS, jan(2)) == PASS
    first_release = collect_published_tables()
    with stopping_before("_releases"):
        publish(DAY_TWO_RECORDS, jan(3))
    assert collect_published_tables() == first_release

    assert (
        publish(DAY_TWO_RECORDS, jan(3))
        == publish([*DAY_TWO_RECORDS, make_raw_record("e", jan(3))], jan(4))
        == PASS
    )
    last_release = collect_published_tables()
    assert last_release == collect_tables(warehouse, build.STAR_SCHEMA)
    assert (
        publish(
            [
                *DAY_TWO_RECORDS,
                make_raw_record("e", jan(3)),
                make_raw_record("b", jan(4), 50),
            ],
            jan(5),
        )
        == ERROR
    )
    assert collect_published_tables() == last_release


def test_orphaned_author_key_blocks_release_when_all_dimensions_are_checked(
    spark, after_day_one, rules, tmp_path
):
    sandbox = copy_warehouse(after_day_one, tmp_path)
    live_warehouse = LiveWarehouse(spark, tmp_path / "live")
    raw_df = raw_table(
        spark, *DAY_ONE_RECORDS, make_raw_record("b", jan(2), 500, author="renamed")
    )
    strict_outcome = build.build_and_publish(
        sandbox,
        live_warehouse,
        raw_df,
        replace(rules, tests_all_dimensions=True),
        jan(3),
    )
    assert values(
        strict_outcome.results.filter(f"status = '{ERROR}'"), "check_name"
    ) == multiset(("has_author_dimension",))
    assert values(summarize_referential_integrity(sandbox)) == multiset(
        ("model_key", 3, 0, 0, PASS),
        ("author_key", 3, 1, 1, ERROR),
        ("task_key", 1, 0, 0, PASS),
        ("activity_date_key", 3, 0, 0, PASS),
    )
    assert live_warehouse.release == 0
    assert (
        build.build_and_publish(sandbox, live_warehouse, raw_df, rules, jan(3)).status
        == PASS
    )


def test_subsequent_build_reuses_stored_major_labs(spark, warehouse, rules):
    config_with_labs = replace(
        rules, major_labs=create_df(spark, [("x",)], "author string")
    )
    for config in (config_with_labs, rules):
        tagged_df = build.build_models(
            warehouse, raw_table(spark, *DAY_ONE_RECORDS), config, jan(2)
        )
        assert values(tagged_df, "author", "author_type") == multiset(
            ("x", "Major Lab"), ("y", "Community")
        )
