import os
from pathlib import Path

import pytest

from ledgerloom.session import start_session
from ledgerloom.sources.store import TableStore
from tests.dirty_bank import write_dirty_bank
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "a [store]"))


@pytest.fixture(scope="session")
def sample_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def dirty_bank(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("dirty") / "a bank"
    write_dirty_bank(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
