import os
import uuid

import pytest

from meterflow.session import build_session
from meterflow.sources.store import Store

# Enlarge the JVM code cache, since the tests generate code for thousands of query plans.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared session in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample fleet datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample fleets.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def new_store(spark, tmp_path):
    def create_store() -> Store:
        name = f"store_{uuid.uuid4().hex}"
        return Store(spark, name, str(tmp_path / name))

    return create_store


@pytest.fixture
def store(new_store) -> Store:
    return new_store()
