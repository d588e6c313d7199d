from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import settings, write_tables
from tickloom.operators import ordered
from tickloom.operators.crowding import MIN_PART_ROWS, TASK_ROWS, split_crowded
from tickloom.sources import storage


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour UTC offset and DST to expose any session time zone dependence.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch):
    """Provide a directory for intermediate tables, isolated from other tests and processes."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


@pytest.fixture
def crowded(spark):
    """Lower the skew threshold so that groups of a few dozen rows are split across tasks."""
    skew_config = {MIN_PART_ROWS: 7, "spark.sql.shuffle.partitions": 256}
    with settings(spark, skew_config):
        yield


@pytest.fixture
def were_cut(spark, monkeypatch):
    """Split groups of over 100 rows, and record for each window whether any group was split."""
    split_flags = []

    def split_spy(*args):
        parts = split_crowded(*args)
        split_flags.append(parts is not None)
        return parts

    monkeypatch.setattr(ordered, "split_crowded", split_spy)
    with settings(spark, {MIN_PART_ROWS: 50, TASK_ROWS: 32}):
        yield split_flags
