import os
from pathlib import Path

import pytest

from lakestar.session import build_local_session
from lakestar.sources.landing import LandingZone
from lakestar.sources.warehouse import Warehouse
from tests import awkward_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        min(os.cpu_count(), 8),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            # A half-hour UTC offset with daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # The test tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    return awkward_inputs.write(
        tmp_path_factory.mktemp("awkward"), awkward_inputs.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return awkward_inputs.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")
