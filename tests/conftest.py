"""Shared fixtures, including the Spark session and the sample, edge-case and empty input tables."""

import os
from functools import partial

import pytest

from millrace.folder import Folder
from millrace.session import build_session, overridden
from millrace.sources.stage import Stage
from millrace.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Exclude the working directory from the workers' Python path, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path):
    return Folder.at(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def upload(spark, tmp_path):
    """Provide a function that writes `{name: text}` files to the test's stage and returns the stage."""
    root = tmp_path / "stage"
    root.mkdir()

    def upload_files(files):
        for name, text in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(text.encode())
        return Stage.at(spark, str(root))

    return upload_files


@pytest.fixture
def settings(spark):
    """Provide a context manager that temporarily overrides the session configuration."""
    return partial(overridden, spark)


@pytest.fixture
def count_jobs(spark):
    """Provide a function that runs an action and returns the number of Spark jobs it triggered."""

    def get_total_jobs():
        spark.range(1).collect()
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    def count_triggered_jobs(action):
        jobs_before = get_total_jobs()
        action()
        return get_total_jobs() - jobs_before - 1

    return count_triggered_jobs
