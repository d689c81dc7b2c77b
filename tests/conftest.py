import os
import tempfile

import duckdb
import pytest

from salesflow.session import local_session

TABLES = [
    "phone_sales",
    "shoppers",
    "manual_entries",
    "sale_csv_lines",
    "prediction_log",
    "sales_loads",
    "model_runs",
    "stores",
    "phone_models",
]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="salesflow-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-test-ckpt-"))
    yield session
    session.stop()


def _duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = _duck_for(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_small(sf0001):
    con = _duck_for(sf0001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = _duck_for(odd_dir)
    yield con
    con.close()


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="salesflow-test-")
