import os

import pytest

from netkiln.runtime import CHECKPOINT_SETTING, build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Small inputs would otherwise be coalesced into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("netkiln-tests", "local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir):
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(request):
    """Return the data directory for the test's parameter: ``sample``, ``odd`` (edge cases) or ``empty``."""
    return request.getfixturevalue(f"{request.param}_dir")
