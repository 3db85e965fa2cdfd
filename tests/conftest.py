import os
from pathlib import Path

import pytest

from newsloom.session import build_session
from newsloom.small_tables import BROADCAST_ROWS_SETTING
from newsloom.sources.store import Store
from tests import awkward_tables
from tests.brute_force import ReferenceCorpus
from tests.support import settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="table folders to compare on, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables at a scale factor large enough to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with word lists and stored models, but no articles, labels, vectors, scores or fetches."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), awkward_tables.make_static_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def corpus(data_dir):
    return ReferenceCorpus(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["broadcast", "shuffled"])
def join_mode(request, spark):
    """Run a test twice: with default settings, and with broadcasting disabled to force shuffle joins."""
    no_broadcast_conf = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield request.param
