import os
import tempfile

import pytest

from geoloom.session import build_session

TABLES = ["service_requests", "address_points", "places", "boundaries", "districts",
          "roads", "landmarks", "address_requests", "oneline_requests", "match_reviews"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    # The tests own their session, so they name its checkpoint folder.
    conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="geoloom-ckpt-")
    session = build_session("geoloom-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")
