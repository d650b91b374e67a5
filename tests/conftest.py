import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from candlemill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import make_market_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from both UTC and Tokyo to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    """Return a directory of input tables covering the edge cases that the jobs must handle."""
    return make_market_data(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    ).folder


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a helper that runs ``task(name)`` concurrently for each selected test in the module.

    The helper returns futures keyed by name. Concurrency helps because queries on small tables
    spend most of their time in single-threaded planning.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a fresh output path for a job."""
    return str(tmp_path / "output")
