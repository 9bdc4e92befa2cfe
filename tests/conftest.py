import os
from pathlib import Path

import pytest

from skysieve.session import build_local_session
from tests import fleet


@pytest.fixture(scope="session")
def spark():
    session = build_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a realistic fleet dataset of about 2,000 epochs."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def make_dir(tmp_path_factory):
    """Return a factory that writes a data directory from lists of rows keyed by table name."""

    def write_data_dir(**tables) -> str:
        return fleet.write_tables(tmp_path_factory.mktemp("data"), **tables)

    return write_data_dir


@pytest.fixture(scope="session")
def damaged_dir(make_dir) -> str:
    return make_dir(**fleet.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(make_dir) -> str:
    return make_dir()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
