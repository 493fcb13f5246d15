from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from keelworks.session import local_session
from tests.awkward_data import write_tables
from tests.support import plans_of_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a DST time zone, since no result may depend on the session time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with plans_of_large_data(spark):
        yield
