import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import DataFolder
from topicmill.sources import storage

# The tests run thousands of tiny jobs, so query planning and codegen dominate the runtime.
QUICK_START = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=QUICK_START)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return DataFolder(
        awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return DataFolder(awkward.write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session", params=["sample", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def die_before_commit(monkeypatch):
    """Return a context manager that makes a job fail after writing its data but before committing."""
    original_write_text = storage.write_text

    def fail_on_commit_marker(spark, path, text):
        if "/_commits/" in path:
            raise OSError("simulated crash")
        original_write_text(spark, path, text)

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(storage, "write_text", fail_on_commit_marker)
            yield

    return simulate_crash
