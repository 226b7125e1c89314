"""Test helpers for building small DataFrames, comparing results and injecting failures."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakestar.sources.files import Folder
from lakestar.sources.inputs import RAW_SCHEMA, SCHEMAS


def jan(day, hour=0):
    """Return a datetime in January 2025. Days after 31 roll over into February."""
    return datetime(2025, 1, 1) + timedelta(days=day - 1, hours=hour)


def make_raw_record(
    model_id, ingested_at, downloads=100, source_file="a.json", **fields
):
    """Build a raw row whose JSON payload can be parsed as either a model or a dataset."""
    payload = {"id": model_id, "modelId": model_id, "downloads": downloads, **fields}
    return json.dumps(payload, default=datetime.isoformat), ingested_at, source_file


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def raw_table(spark, *records):
    return create_df(spark, records, RAW_SCHEMA)


def values(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(
        _to_hashable(row) for row in df.select(*(columns or df.columns)).collect()
    )


def multiset(*rows):
    return Counter(rows)


def collect_as_dict(df, key, value):
    pairs = df.select(key, value).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return the total shuffle write bytes across its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        job()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


def run_in_duckdb(sql, data_dir):
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(_to_hashable, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_df_rows(df, *expected_rows):
    assert_same_rows(df.collect(), expected_rows)


def compute_bfs_distances(start, edges):
    """Return the minimum hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        depth += 1
    return distances


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def count_parquet_rows(files):
    return sum(parquet.read_metadata(file).num_rows for file in files)


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _row_sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


@contextmanager
def stopping_before(table_name):
    """Inject a failure between writing a table's data files and committing them, and expect the job to raise."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        if table_name in folder.path.split("/"):
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
