"""CLI tests that run against a shared, module-scoped warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakestar.cli import main
from lakestar.plans.reports.dashboard import REPORTS
from lakestar.sources.inputs import Inputs
from lakestar.sources.warehouse import FACT_TABLE, Warehouse, open_warehouse
from tests.support import jan, collect_as_dict, raw_table, make_raw_record

pytestmark = pytest.mark.slow

RUN_TIME_ARG = "--at=2025-03-09T08:00"


@pytest.fixture(scope="module")
def lakestar(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def root(lakestar, awkward_dir, tmp_path_factory):
    """Directory containing the landing zone and warehouse after the first daily run."""
    root_dir = tmp_path_factory.mktemp("cli")
    (root_dir / "tasks.csv").write_text(
        "pipeline_tag,display_name,description,is_generative\nrobotics,Robots,,false\n"
    )
    path_args = [
        "--inputs",
        awkward_dir,
        "--landing",
        root_dir / "landing",
        "--warehouse",
        root_dir / "warehouse",
    ]
    assert (
        lakestar(
            "day",
            *path_args,
            RUN_TIME_ARG,
            "--task-categories",
            root_dir / "tasks.csv",
            "--min-downloads=0",
        )
        == 0
    )
    return root_dir


@pytest.fixture
def stored(root):
    return f"--warehouse={root}/warehouse"


def test_day_command_builds_marts_with_custom_task_lookup(spark, root):
    tasks_df = Warehouse(spark, root / "warehouse")["dim_tasks"]
    assert (
        collect_as_dict(tasks_df, "pipeline_tag", "task_display_name")["robotics"]
        == "Robots"
    )


def test_exit_status_reports_errors_but_not_warnings(lakestar, stored, capsys):
    assert lakestar("test", stored, RUN_TIME_ARG, "--layers", "staging") == 0
    assert "warn" in capsys.readouterr().out
    assert (
        lakestar(
            "test", stored, "--at=2025-04-01", "--kinds", "recency", "--violations"
        )
        == 1
    )
    assert '{"activity_date":"2025-03-09"}' in capsys.readouterr().out
    assert [
        lakestar("freshness", stored, f"--at=2025-03-{day}") for day in (11, 12)
    ] == [0, 1]


def test_missing_table_is_reported_by_name(lakestar, tmp_path, caplog):
    assert lakestar("report", "top_authors", "--warehouse", tmp_path) == 2
    assert "intermediate/int_models_tagged" in caplog.text


def test_daily_pipeline_can_run_step_by_step(spark, lakestar, awkward_dir, tmp_path):
    landing_arg = f"--landing={tmp_path}/landing"
    sandbox_arg = f"--warehouse={tmp_path}/sandbox"
    assert (
        lakestar(
            "ingest", "--inputs", awkward_dir, landing_arg, RUN_TIME_ARG, "--limit=3"
        )
        == 0
    )
    assert lakestar("load", landing_arg, sandbox_arg, RUN_TIME_ARG) == 0
    assert (
        lakestar("build", sandbox_arg, RUN_TIME_ARG, "--only", "staging", "snapshot")
        == 0
    )
    assert FACT_TABLE not in Warehouse(spark, tmp_path / "sandbox")
    assert (
        lakestar("publish", sandbox_arg, RUN_TIME_ARG, "--live", tmp_path / "live") == 0
    )
    assert open_warehouse(spark, tmp_path / "live")[FACT_TABLE].count() == 3
    assert lakestar("compact", FACT_TABLE, "--warehouse", tmp_path / "live") == 2


def test_every_report_runs_on_warehouse_tables(lakestar, stored):
    assert lakestar("daily-fact", stored) == lakestar("replay-history", stored) == 0
    with ThreadPoolExecutor(max_workers=6) as pool:
        assert not any(pool.map(lambda name: lakestar("report", name, stored), REPORTS))


def test_warehouse_tables_can_be_listed_queried_and_compacted(
    spark, lakestar, stored, tmp_path
):
    lakestar("tables", stored, "--output", tmp_path / "tables")
    lakestar("compact", stored, "raw_models")
    lakestar("sql", stored, "SELECT * FROM raw_models", "--output", tmp_path / "rows")
    row_counts = collect_as_dict(
        spark.read.parquet(str(tmp_path / "tables")), "table_name", "row_count"
    )
    assert (
        row_counts["raw_models"]
        == spark.read.parquet(str(tmp_path / "rows")).count()
        > 0
    )


def test_adopt_and_watch_commands_load_raw_tables(
    spark, lakestar, awkward_dir, root, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    lakestar("adopt", "--inputs", awkward_dir, "--warehouse", tmp_path / "adopted")
    lakestar(
        "watch", "--landing", root / "landing", "--warehouse", tmp_path / "watched"
    )
    assert (
        Warehouse(spark, tmp_path / "adopted")["raw_models"].count()
        == inputs["raw_models"].count()
    )
    assert (
        Warehouse(spark, tmp_path / "watched")["raw_models"].count()
        == inputs["catalog_models"].count()
    )


def test_history_can_be_archived_and_files_retracted(
    spark, lakestar, warehouse, capsys
):
    warehouse_arg = f"--warehouse={warehouse.root}"
    records = [
        make_raw_record("a", jan(day), 100 * day, f"{day}.json", author=f"owner {day}")
        for day in (1, 2, 3)
    ]
    for table in warehouse.raw_tables().values():
        table.append(raw_table(spark, *records))
    assert (
        lakestar("build", warehouse_arg, "--at=2025-01-04")
        == lakestar("integrity", warehouse_arg)
        == 0
    )
    assert (
        lakestar("archive", warehouse_arg, "--before=2025-02-01")
        == lakestar("daily-fact", warehouse_arg)
        == 0
    )
    assert (
        "2 rows archived" in capsys.readouterr().out
        and warehouse["fact_model_daily"].count() == 3
    )

    assert lakestar("retract", warehouse_arg, "3.json") == 0
    assert collect_as_dict(
        warehouse["dim_authors"], "author_name", "total_downloads"
    ) == {"owner 2": 200}
    assert lakestar("integrity", warehouse_arg, "--violations") == 1
    assert "Missing author dimension key" in capsys.readouterr().out
    assert (
        lakestar("build", warehouse_arg, "--at=2025-01-04", "--full-refresh")
        == lakestar("integrity", warehouse_arg)
        == 0
    )


def test_streaming_job_matches_batch_query(
    spark, lakestar, awkward_dir, stored, tmp_path
):
    Inputs(spark, awkward_dir)["raw_models"].write.parquet(str(tmp_path / "inbox"))
    lakestar(
        "stream",
        "daily_fact",
        stored,
        "--source",
        tmp_path / "inbox",
        "--output",
        tmp_path / "streamed",
    )
    lakestar(
        "query",
        "fact_daily_backfill",
        "--inputs",
        awkward_dir,
        "--output",
        tmp_path / "built",
    )
    streamed_df, batch_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("streamed", "built")
    )
    assert collect_as_dict(
        streamed_df, "activity_id", "downloads_count"
    ) == collect_as_dict(batch_df, "activity_id", "downloads_count")
