import os
import tempfile

import pytest

from ledgerspark.session import get_session

TABLES = ("companies", "branches", "operating_units", "app_users", "accounts", "journals", "currency_rates",
          "budget_lines", "moves", "move_lines", "partial_reconciles", "analytic_lines", "analytic_accounts")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app_name="ledgerspark-tests", shuffle_partitions=8,
                    conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerspark-test-ckpt-"),
                          "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) \
        else os.path.join(root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck(location: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con
