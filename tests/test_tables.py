"""Tests for table storage, scratch space and seed files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakestar.sources.files import Journal
from lakestar.sources.inputs import TASK_CATEGORIES_SCHEMA
from lakestar.sources.scratch import get_scratch_root, materialize
from lakestar.sources.seeds import read_seed
from lakestar.sources.tables import Table
from tests.support import multiset, create_df, stopping_before, values

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, tmp_path / "plain").overwrite(spark.range(2))


@pytest.fixture
def by_day(spark, tmp_path):
    df = create_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], "day date, n int")
    return Table(spark, tmp_path / "by_day", "day").overwrite(df)


def test_table_can_be_overwritten_from_itself(plain):
    original_df = plain.read()
    plain.overwrite(original_df.selectExpr("id + 10 AS id"))
    assert values(plain.read()) == multiset((10,), (11,))
    assert values(original_df) == values(plain.read(version=1)) == multiset((0,), (1,))


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, plain):
    with pytest.raises(Exception, match="bad row"):
        plain.overwrite(
            spark.range(4).filter(F.assert_true(F.col("id") < 3, "bad row").isNull())
        )
    with stopping_before("plain"):
        plain.append(spark.range(5))
    assert values(plain.read()) == multiset((0,), (1,))


def test_replace_partitions_does_not_rewrite_other_partitions(spark, by_day):
    tuesday_files = by_day.read([TUESDAY]).inputFiles()
    by_day.replace_partitions(
        create_df(spark, [(MONDAY, 9)], "day date, n int"), [MONDAY, None]
    )
    assert values(by_day.read()) == multiset((MONDAY, 9), (TUESDAY, 2))
    assert by_day.read([TUESDAY]).inputFiles() == tuesday_files


def test_append_allows_new_columns_but_rejects_type_changes(spark, plain):
    plain.append(spark.range(1).withColumn("note", F.lit("new")))
    assert values(plain.read()) == multiset((0, None), (1, None), (0, "new"))
    with pytest.raises(ValueError, match="stores id:bigint"):
        plain.append(spark.range(1).selectExpr("string(id)"))


def test_compaction_preserves_rows_commit_metadata_and_old_directories(spark, plain):
    plain.noting({"batch_id": 4}).append(spark.range(1))
    plain.compact()
    assert (values(plain.read()), plain.note()) == (
        multiset((0,), (0,), (1,)),
        {"batch_id": 4},
    )
    assert [Path(directory).exists() for directory in plain.unused_folders()] == [
        True,
        True,
    ]
    assert plain.unused_folders(keep_versions=2) == []


def test_read_raises_on_missing_table_or_partitioning_mismatch(spark, tmp_path, by_day):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()
    with pytest.raises(ValueError, match="partitioned by day"):
        Table(spark, by_day.path).read()


def test_journal_finds_latest_version_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    for version in range(1, 12):
        assert journal.latest() == version - 1
        journal.add(version, {"n": version})
    with pytest.raises(FileExistsError):
        journal.add(11, {})
    assert journal.read(11) == {"n": 11}


def test_table_path_includes_warehouse_layer(warehouse):
    assert warehouse.table("dim_models").path == f"{warehouse.root}/marts/dim_models"
    assert (
        warehouse.table("anything_else").path
        == f"{warehouse.root}/default/anything_else"
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_read_seed_applies_schema_and_rejects_malformed_values(spark, tmp_path):
    header = "pipeline_tag,display_name,description,is_generative\n"
    (tmp_path / "good.csv").write_text(header + 'a,"One, ""two""",,true\nb,"", c ,\n')
    (tmp_path / "bad.csv").write_text(header + "a,b,c,perhaps\n")
    valid_df = read_seed(spark, tmp_path / "good.csv", TASK_CATEGORIES_SCHEMA)
    assert values(valid_df) == multiset(
        ("a", 'One, "two"', None, True), ("b", "", " c ", None)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_seed(spark, tmp_path / "bad.csv", TASK_CATEGORIES_SCHEMA).collect()
