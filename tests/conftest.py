import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support.awkward import write_edge_case_dataset
from tests.support.datasets import write_dataset
from tillhouse.plans.lake import Lake
from tillhouse.runtime.session import build_session

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with the JVM's optimizing compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow two attempts per task so that retries can be tested.
    session = build_session("tillhouse-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the generated datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def datasets(data_dir, awkward_dir, empty_dir):
    """Return the paths of a realistic dataset, a small edge-case dataset and an empty dataset."""
    return {
        "generated": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session", params=["generated", "awkward"])
def sf_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="session")
def finished_jobs(request, spark, datasets):
    """Run the jobs of all selected tests that use ``result``. They mostly wait, so run them concurrently."""

    def run_job(job, dataset_dir):
        return job(spark, dataset_dir).toArrow()

    test_params = (
        test.callspec.params
        for test in request.session.items
        if "result" in test.fixturenames
    )
    cases = dict.fromkeys(
        (case["job"], datasets[case["sf_dir"]]) for case in test_params
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.fixture
def result(finished_jobs, job, sf_dir):
    """Return the output of the test's ``job`` on its dataset as an Arrow table."""
    return finished_jobs[job, sf_dir].result()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path), f"test_{uuid4().hex}")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
