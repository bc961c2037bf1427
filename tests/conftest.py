import os
import tempfile

import duckdb
import pytest

from txrisk.session import build_session

TABLES = ["card_tx", "tx_messages", "model_scores", "cardholders", "merchants", "alert_log", "detector_log", "feed_labels", "documents", "benchmark"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="txrisk-tests-")
    session = build_session(
        "txrisk-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(sf_dir("odd"))
