"""Fixtures for the Spark session, the shared test tables and generated edge-case tables."""

import inspect
import logging
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from arrivalcast.jobs.model_training import train_model
from arrivalcast.queries.training import training_table_job
from arrivalcast.session import start_session
from tests import awkward, brute_force

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(autouse=True)
def run_side_by_side(request):
    """Run a directory's ``side_by_side`` tests concurrently when the first of them starts.

    This saves time because query planning dominates Spark's runtime on small tables.
    """
    if (
        not request.node.get_closest_marker("side_by_side")
        or OUTCOME in request.node.stash
    ):
        return
    with ThreadPoolExecutor(8) as pool:
        for test in request.session.items:
            if (
                test.get_closest_marker("side_by_side")
                and test.path.parent == request.path.parent
            ):
                params = test.callspec.params if hasattr(test, "callspec") else {}
                fixture_names = (
                    inspect.signature(test.function).parameters.keys() - params.keys()
                )
                fixtures = {
                    name: request.getfixturevalue(name) for name in fixture_names
                }
                test.stash[OUTCOME] = pool.submit(test.function, **params, **fixtures)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a test that has already run instead of running it again."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = start_session("arrivalcast-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dirs(data_dir, awkward_dir, tmp_path_factory):
    """Return the data directories keyed by dataset variant."""
    dirs = {"shared": data_dir, "awkward": awkward_dir}
    for kind, transform in awkward.DEGENERATE_TRANSFORMS.items():
        output_dir = tmp_path_factory.mktemp(kind)
        awkward.write_tables(output_dir, transform)
        dirs[kind] = str(output_dir)
    return dirs


@pytest.fixture(scope="session")
def table_folder(spark, awkward_dir, tmp_path_factory):
    """Build the training table from the edge-case flights and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("table"))
    training_table_job(spark, awkward_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def model_folder(spark, table_folder, tmp_path_factory):
    """Train a ridge model on the edge-case training table and return the model directory."""
    output_dir = str(tmp_path_factory.mktemp("model"))
    train_model(spark, table_folder, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def dense_ridge(awkward_dir):
    """Fit the same ridge model as ``model_folder`` without Spark, for use as a reference."""
    return brute_force.DenseLinear(brute_force.training_rows(awkward_dir))


@pytest.fixture
def reports(caplog):
    """Capture the library's log messages at INFO level and above."""
    caplog.set_level(logging.INFO, "arrivalcast")
    return caplog


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_broadcast(configure):
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
