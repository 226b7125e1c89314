"""Tests that streaming results are unaffected by arrival order, crashes and batch replays."""

import pytest
from pyspark.sql import functions as F

from lakestar.queries.statements import statement
from lakestar.sources.files import create_file_stream_reader
from lakestar.sources.inputs import LANDING_LINES_SCHEMA, RAW_SCHEMA, Inputs
from lakestar.sources.scratch import get_scratch_root
from lakestar.streaming import changes
from lakestar.streaming.current import AuthorTotals, DailyFact, LatestModels
from lakestar.streaming.loading import LineLoader
from lakestar.streaming.monitors import DomainWindows, TierMilestones
from lakestar.streaming.versions import ModelVersions
from tests.support import (
    assert_same_rows,
    multiset,
    create_df,
    jan,
    list_parquet_files,
    raw_table,
    make_raw_record,
    count_parquet_rows,
    run_in_duckdb,
    stopping_before,
    values,
)

pytestmark = pytest.mark.slow

# SQL statement name -> (job class, last table the job writes). The crash is injected before that write.
JOBS = {
    "stream_load_once": (LineLoader, "rejected_lines"),
    "stream_latest_models": (LatestModels, "latest_models"),
    "stream_author_totals": (AuthorTotals, "author_totals"),
    "stream_daily_fact": (DailyFact, "fact_model_daily"),
    "stream_model_versions": (ModelVersions, "model_versions"),
    "stream_domain_windows": (DomainWindows, "daily_totals"),
    "stream_tier_milestones": (TierMilestones, "tier_alerts"),
}


def process_rows(job, df):
    input_dir = f"{job.root}/inbox"
    df.write.mode("append").parquet(input_dir)
    job.catch_up(job.spark.readStream.schema(df.schema).parquet(input_dir))
    return job.result()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, awkward_dir, tmp_path, name
):
    (job_class, last_table), inputs = JOBS[name], Inputs(spark, awkward_dir)
    source_df = inputs["landing_lines" if job_class is LineLoader else "raw_models"]
    batched_df = source_df.withColumn("part", F.monotonically_increasing_id() % 3)
    first_batch, second_batch, third_batch = (
        batched_df.filter(F.col("part") == i).drop("part") for i in range(3)
    )

    def create_job():
        return (
            job_class(spark, tmp_path, inputs["task_categories"])
            if job_class is DailyFact
            else job_class(spark, tmp_path)
        )

    process_rows(create_job(), first_batch)
    with stopping_before(last_table):
        process_rows(create_job(), second_batch)
    result_df = process_rows(create_job(), third_batch)

    columns, expected = run_in_duckdb(statement(name), awkward_dir)
    assert expected
    assert_same_rows(result_df.select(columns).collect(), expected)


@pytest.mark.parametrize(
    "kind", [LatestModels, AuthorTotals, ModelVersions, TierMilestones]
)
def test_small_batch_writes_few_rows_to_large_table(spark, tmp_path, kind):
    def make_batch(num_models, day, downloads):
        fields = f"'modelId', string(id), 'author', string(id div 3), 'downloads', {downloads}, 'lastModified', day"
        base_df = spark.range(num_models).withColumn("day", F.lit(f"2025-01-0{day}"))
        raw_df = base_df.selectExpr(
            f"to_json(named_struct({fields}))", "to_timestamp_ntz(day)", "'a.json'"
        )
        return raw_df.toDF("raw_data", "ingested_at", "source_file")

    job = kind(spark, tmp_path)
    process_rows(job, make_batch(150_000, 1, 20_000))
    files_before = list_parquet_files(tmp_path)
    scratch_files_before = list_parquet_files(get_scratch_root(spark))
    process_rows(job, make_batch(20, 2, 200_000))
    assert (
        20
        <= count_parquet_rows(
            list_parquet_files(tmp_path)
            - files_before
            - list_parquet_files(tmp_path / "inbox")
        )
        <= 40
    )
    assert list_parquet_files(get_scratch_root(spark)) <= scratch_files_before


def test_backlog_is_split_into_micro_batches_and_writes_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "WRITES_PER_MERGE", 2)
    for day in (3, 1, 5, 2, 4):
        batch_df = raw_table(
            spark,
            make_raw_record("a", jan(day), 100 * day),
            make_raw_record(f"m{day}", jan(day)),
        )
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    job = LatestModels(spark, tmp_path)
    job.catch_up(
        create_file_stream_reader(spark, RAW_SCHEMA, batch_bytes=1).parquet(
            f"{tmp_path}/inbox"
        )
    )
    assert values(job.result(), "downloads_count") == {(500,): 1, (100,): 5}
    assert {
        level: len(writes)
        for level, writes in job.models().table.partition_writes().items()
    } == {"0": 1, "2": 1}


def test_superseded_record_is_retracted_after_crash_between_totals_and_models_writes(
    spark, tmp_path
):
    job = AuthorTotals(spark, tmp_path)
    process_rows(job, raw_table(spark, make_raw_record("a", jan(1), author="x")))
    with stopping_before("latest_models"):
        process_rows(job, raw_table(spark, make_raw_record("a", jan(2), author="y")))
    totals_df = process_rows(
        job, raw_table(spark, make_raw_record("b", jan(1), author="y"))
    )
    assert values(totals_df, "author_name", "total_models") == multiset(("y", 2))


def test_counts_records_with_fetch_time_after_year_9999(spark, tmp_path):
    job = DomainWindows(spark, tmp_path)
    for model_id in "ab":
        windows_df = process_rows(
            job,
            raw_table(
                spark,
                make_raw_record(
                    model_id, jan(1), _ingested_at="9999-12-31T23:30:00-01:00"
                ),
            ),
        )
    assert values(windows_df, F.year("window_start"), "observation_count") == {
        (9999, 2): 6,
        (10_000, 2): 1,
    }


def test_line_loader_is_idempotent_on_restart_and_redelivery(spark, tmp_path):
    path = "bronze/models/year=2025/month=01/day=01/a.json"
    lines_df = create_df(
        spark, [(path, 1, "{}", jan(1)), (path, 2, "{}", jan(1))], LANDING_LINES_SCHEMA
    )
    job = LineLoader(spark, tmp_path)
    loaded_rows = values(process_rows(job, lines_df))
    job.catch_up(spark.readStream.schema(lines_df.schema).parquet(f"{job.root}/inbox"))
    assert (loaded_rows.total(), job.raw_table("models").version()) == (2, 1)
    assert values(process_rows(job, lines_df)) == loaded_rows


def test_author_totals_exclude_superseded_records(spark, tmp_path):
    job = AuthorTotals(spark, tmp_path)
    columns = ("author_name", "total_models", "max_model_downloads")
    initial_records = [
        make_raw_record("a", jan(1), 900, author="x"),
        make_raw_record("b", jan(1), author="x"),
        make_raw_record("c", jan(1), author="y"),
    ]
    assert values(
        process_rows(job, raw_table(spark, *initial_records)), *columns
    ) == multiset(("x", 2, 900), ("y", 1, 100))
    updates_df = raw_table(
        spark,
        make_raw_record("a", jan(2), 900),
        make_raw_record("c", jan(2), 99, author="y"),
    )
    assert values(process_rows(job, updates_df), *columns) == multiset(("x", 1, 100))


def test_late_record_retracts_alert(spark, tmp_path):
    job = TierMilestones(spark, tmp_path)
    alerts_df = process_rows(
        job,
        raw_table(
            spark, make_raw_record("a", jan(2)), make_raw_record("a", jan(3), 100_000)
        ),
    )
    assert values(alerts_df, "popularity_tier") == multiset(("Growing",), ("Popular",))
    alerts_df = process_rows(
        job, raw_table(spark, make_raw_record("a", jan(1), 10_000))
    )
    assert values(alerts_df, "popularity_tier", "first_seen") == multiset(
        ("Popular", jan(1))
    )


def test_late_records_are_quarantined_once_and_future_timestamp_drops_no_records(
    spark, tmp_path
):
    job = DomainWindows(spark, tmp_path)
    first_batch = raw_table(
        spark,
        make_raw_record("late", jan(9), _ingested_at=jan(1)),
        make_raw_record("early", jan(9), _ingested_at=jan(99)),
    )
    with stopping_before("daily_totals"):
        process_rows(job, first_batch)
    windows_df = process_rows(
        job,
        raw_table(spark, make_raw_record("just in time", jan(10), _ingested_at=jan(7))),
    )
    assert values(job.late_records().read(), "model_id") == multiset(("late",))
    assert values(windows_df, "window_start") == multiset(
        *((jan(event_day - offset),) for event_day in (7, 99) for offset in range(7))
    )
